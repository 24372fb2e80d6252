"""Test URL verdicts against a replay of each list as of the fetch time. All hosts are fictitious."""

import random
from datetime import datetime, timedelta

import pytest

from hourcast.frames import derive, create_local_df
from hourcast.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from hourcast.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.support import at_hour, column, to_records, setting

ENTRY_SCHEMA = {
    **dict.fromkeys(["list_name", "rule", "action"], "string"),
    **dict.fromkeys(["dated_at", "expires_at"], "timestamp_ntz"),
}


def make_entries_df(spark, entries):
    return create_local_df(
        spark, (dict(zip(ENTRY_SCHEMA, entry)) for entry in entries), ENTRY_SCHEMA
    )


def make_captures_df(spark, captures):
    rows = (
        {"n": n, "url": url, "fetched_at": fetched_at}
        for n, (url, fetched_at) in enumerate(captures)
    )
    return create_local_df(
        spark, rows, {"n": "int", "url": "string", "fetched_at": "timestamp_ntz"}
    )


def reference_url_verdict(
    entries, host: str, path: str, fetched_at: datetime
) -> tuple[str, str | None]:
    sorted_entries = sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or datetime.max),
    )
    latest_actions = {}
    for list_name, rule, action, dated_at, expires_at in sorted_entries:
        if dated_at <= fetched_at:
            latest_actions[list_name, rule] = (
                action if fetched_at < (expires_at or datetime.max) else "remove"
            )
    matches = []
    for (_, rule), action in latest_actions.items():
        rule_host, *segments = rule.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{rule_host}")
            and path.split("/")[: len(segments)] == segments
        ):
            matches.append((rule_host.count("."), len(segments), action, rule))
    return max(matches)[2:] if matches else ("unlisted", None)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_classifies_captures_using_rules_as_of_fetch_time(spark, broadcast_bytes):
    rng = random.Random(6)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.example"]
    paths = ["", "p", "p/q", "pq", "p/q/r"]

    def sample_timestamp() -> datetime:
        # Offsets range from microseconds to years, around a DST gap in the session time zone.
        step = timedelta(microseconds=10 ** rng.choice([0, 6, 9, 11, 13]))
        return datetime(2024, 3, 10, 2) + rng.randrange(-9, 9) * step

    rules = (
        [f"{host}/{path}".rstrip("/") for host in hosts for path in paths[:3]]
        + ["test"]
        + ["a.test"] * 8
    )
    entries = [
        tuple(
            map(
                rng.choice,
                [
                    ["spam", "legal", None],
                    rules,
                    ACTIONS,
                    [sample_timestamp()],
                    [None, sample_timestamp()],
                ],
            )
        )
        for _ in range(250)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), sample_timestamp()) for _ in range(600)
    ]
    captures_df = make_captures_df(
        spark,
        [(f"https://{host}/{path}", fetched_at) for host, path, fetched_at in fetches],
    )
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes), setting(
        spark, MAX_GROUP_ROWS, 50
    ):
        rows = to_records(
            classify_captures(
                captures_df, make_entries_df(spark, entries + entries[:40])
            ),
            "n",
        )
    assert [(row["verdict"], row["rule"]) for row in rows] == [
        reference_url_verdict(entries, *fetch) for fetch in fetches
    ]
    assert {row["verdict"] for row in rows} == {"allow", "block", "unlisted"}


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    entries = [
        ("spam", "A.test.", "block", at_hour(1), None),
        ("spam", "http://a.test/", "remove", at_hour(5), None),
        ("spam", "a.test", "block", at_hour(7), at_hour(9)),
        ("spam", "a.test", "allow", at_hour(20.5), None),
        *[
            ("spam", None, "block", at_hour(0)),
            ("spam", "b.test", "block", None),
            ("spam", "b.test", "shrug", at_hour(0)),
        ],
    ]
    rows = to_records(validity_intervals(make_entries_df(spark, entries)), "valid_from")
    assert [tuple(row.values())[1:] for row in rows] == [
        ("a.test", "block", at_hour(1), at_hour(5)),
        ("a.test", "block", at_hour(7), at_hour(9)),
        ("a.test", "allow", at_hour(20.5), None),
    ]


def test_url_variants_do_not_bypass_rules(spark):
    expected_verdicts = {
        "HTTP://User:pw@WWW.Bad.Test.:8080//x?y#z": "block",
        "bad.test": "block",
        "https://bad.test\\@good.test/": "block",
        "https://bad.test/" + "x/" * 50_000: "block",
        "http://[2001:db8::1]:80/": "block",
        "https://bad.test@good.test/bad.test?bad.test": "unlisted",
        "https://notbad.test/": "unlisted",
        "": "invalid",
        "https:///path": "invalid",
        None: "invalid",
    }
    entries_df = make_entries_df(
        spark,
        [("spam", rule, "block", at_hour(0)) for rule in ("bad.test", "[2001:DB8::1]")],
    )
    captures_df = make_captures_df(
        spark,
        [
            *((url, at_hour(48)) for url in expected_verdicts),
            ("https://good.test", None),
        ],
    )
    date_entries_df = derive(entries_df.drop("expires_at"), dated_at="date(dated_at)")
    classified_df = classify_captures(
        derive(captures_df, fetched_at="timestamp(fetched_at)"), date_entries_df
    )
    assert column(classified_df, "verdict", "n") == [
        *expected_verdicts.values(),
        "invalid",
    ]
    assert column(classified_df.filter("kept"), "n", "n") == [5, 6]


def test_normalizes_percent_encoding_and_dot_segments_before_matching(spark):
    expected_verdicts = {
        "https://a.test/open/../closed": "block",
        "https://a.test/open/%2e%2E/closed": "block",
        "https://%41\u3002test/": "block",
        "https://a.test/open%2Fx": "block",
        "https://a.test/c++": "block",
        "https://a.test/../x/y/../.././%6Fpen/100%": "allow",
        "https://a.test/caf%C3%A9/%zz%FF": "allow",
        "https://a.test/c%20%20": "allow",
    }
    allow_entries = [
        ("exempt", f"a.test/{path}", "allow", at_hour(0))
        for path in ("open", "café", "c%20%20")
    ]
    entries_df = make_entries_df(
        spark, [("spam", "a.test", "block", at_hour(0)), *allow_entries]
    )
    classified_df = classify_captures(
        make_captures_df(spark, [(url, at_hour(1)) for url in expected_verdicts]),
        entries_df,
    )
    assert column(classified_df, "verdict", "n") == list(expected_verdicts.values())


def test_host_matching_ignores_tabs_and_line_breaks(spark):
    captures_df = make_captures_df(
        spark,
        [("https://a.te\tst/", at_hour(1)), ("ht\ntps://www\r\n.a.test/", at_hour(1))],
    )
    classified_df = classify_captures(
        captures_df, make_entries_df(spark, [("spam", "a.test", "block", at_hour(0))])
    )
    assert column(classified_df, "verdict") == ["block", "block"]


def test_timestamp_parsing_respects_time_zones(spark):
    expected_utc = {
        "2024-03-09T20:30:00-06:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-03-10 03:30:00 Europe/Paris": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
    }
    timestamps_df = create_local_df(
        spark,
        [{"dated_at": ts} for ts in [*expected_utc, "9:30 soon"]],
        {"dated_at": "string"},
    )
    intervals_df = validity_intervals(
        derive(timestamps_df, list_name="dated_at", rule="'a.test'", action="'block'")
    )
    assert {
        row["list_name"]: row["valid_from"] for row in to_records(intervals_df)
    } == expected_utc
