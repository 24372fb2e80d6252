"""Test cleaning, train/test splitting and fold assignment on series that can be verified by hand."""

import random

import pytest

from hourcast.frames import aggregate, derive
from hourcast.operators.cleaning import distinct_reports
from hourcast.operators.inspection import paginate_reports
from hourcast.operators.layout import BlockedLayout, Sliced, SingleTaskLayout
from hourcast.operators.splits import assign_folds, list_split_rows
from hourcast.operators.targets import with_targets
from hourcast.plans.history import History
from hourcast.queries.loading import validate_rental_hours
from hourcast.schema import SchemaError
from hourcast.settings import MAX_GROUP_ROWS
from hourcast.sources.versions import CommitLog
from tests.support import (
    assert_same_rows,
    at_hour,
    column,
    make_raw_df,
    read_rows,
    to_records,
    report,
    setting,
    write_tables,
)


def history(spark, rows) -> History:
    return History(make_raw_df(spark, rows))


def test_drops_low_coverage_dates_and_forward_fills_missing_dates(spark):
    hours_per_day = [24, 22, 21, 0, 24]
    reports = [
        report(24 * day + hr)
        for day, hours in enumerate(hours_per_day)
        for hr in range(hours)
    ]
    rows = to_records(history(spark, reports).cleaned.apply(with_targets), "pos")

    assert [row["ts"] for row in rows] == [
        at_hour(hour) for hour in [*range(48), *range(72, 120)]
    ]
    assert [row["guest_users"] for row in rows] == [
        *range(46),
        *[45] * 26,
        *range(96, 120),
    ]
    assert [row["pos"] for row in rows if row["is_filled"]] == list(range(47, 73))
    assert rows[48]["lag_ts"] == at_hour(24)


def test_drops_rows_before_first_non_null_value(spark):
    reports = [report(hour, psi=30.0 if hour == 5 else None) for hour in range(24)]
    rows = to_records(history(spark, reports).cleaned.rows(), "pos")
    expected = [(hour - 4, at_hour(hour), 30.0) for hour in range(5, 24)]
    assert [(row["pos"], row["ts"], row["psi"]) for row in rows] == expected


def test_deduplicates_reports_only_if_equal_after_clipping(spark):
    reports = [
        report(0, guest_users=-1),
        report(0, guest_users=-2),
        report(0, temperature=61.0),
    ]
    assert column(
        distinct_reports(history(spark, reports).reports), "copies", "temperature"
    ) == [2, 1]


def test_cleaning_is_unaffected_by_row_order_duplicates_and_other_series(
    spark, awkward_dir
):
    rows = read_rows(awkward_dir, "rental_hours")
    station_rows = [row for row in rows if row["station_id"] == 2]
    shuffled_history = history(
        spark, random.Random(1).sample(rows + station_rows, len(rows + station_rows))
    )
    assert_same_rows(
        shuffled_history.cleaned.rows().filter("station_id = 2"),
        history(spark, station_rows).cleaned.rows(),
    )


@pytest.mark.parametrize(
    ("limit", "layouts"),
    [
        (10_000, [SingleTaskLayout]),
        (530, [SingleTaskLayout, Sliced]),
        (130, [SingleTaskLayout, BlockedLayout]),
    ],
)
def test_selects_cheapest_layout_for_series_date_range(
    spark, awkward_dir, limit, layouts
):
    with setting(spark, MAX_GROUP_ROWS, limit):
        assert [
            type(layout) for _, layout in History.load(spark, awkward_dir).series.parts
        ] == layouts


def test_fills_multi_decade_gap_using_blocked_layout(spark):
    last_day_start = 24 * 365 * 30
    cleaned = history(
        spark,
        [
            report(hour)
            for hour in [*range(24), *range(last_day_start, last_day_start + 24)]
        ],
    ).cleaned
    assert type(cleaned.parts[-1][1]) is BlockedLayout
    (row,) = to_records(
        aggregate(
            cleaned.rows(),
            [],
            n="count(*)",
            hours="count(DISTINCT ts)",
            last="max_by(ts, pos)",
        )
    )
    assert row == {
        "n": last_day_start + 24,
        "hours": last_day_start + 24,
        "last": at_hour(last_day_start + 23),
    }


def test_test_split_starts_one_period_before_cutoff(spark):
    split_df = history(spark, [report(hour) for hour in range(200)]).split.apply(
        list_split_rows
    )
    assert to_records(
        aggregate(split_df, ["split"], first="min(raw_pos)", last="max(raw_pos)"),
        "first",
    ) == [
        {"split": "train", "first": 1, "last": 160},
        {"split": "test", "first": 137, "last": 200},
    ]


@pytest.mark.parametrize(
    ("n", "folds"), [(10, [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]), (3, [0, 0, 0])]
)
def test_assigns_equal_sized_folds_from_end_of_series(spark, n, folds):
    assert (
        column(assign_folds(spark.range(1, n + 1), 3, pos="id", n=str(n)), "fold", "id")
        == folds
    )


def test_pagination_handles_large_offset_within_duplicate_rows(spark):
    hours = sorted([*range(100), *[50] * 2000])
    page_df = paginate_reports(
        history(spark, map(report, hours)).reports, offset=2040, size=40
    )
    assert column(page_df, "ts", "pos") == [at_hour(hour) for hour in hours[2040:2080]]


def test_schema_error_lists_type_mismatches_and_missing_columns(spark):
    raw_df = derive(make_raw_df(spark, []), hr="string(hr)").drop("psi")
    with pytest.raises(SchemaError, match="hr is string, expected int; psi is missing"):
        History(raw_df).reports


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, tmp_path):
    rows = [
        report(0),
        report(1, hr=24),
        report(2, hr=None),
        report(3, rental_date="soon"),
        report(4, rental_date=None),
    ]
    validate_rental_hours(
        spark, write_tables(tmp_path, rental_hours=rows), f"{tmp_path}/out"
    )
    quarantined_df = spark.read.parquet(
        CommitLog(spark, f"{tmp_path}/out").current().path
    )
    assert column(quarantined_df, "verdict", "guest_users") == [
        "bad_hr",
        "missing_hr",
        "bad_date",
        "missing_date",
    ]
