"""Tests for upload parsing against a pure-Python reference parser, and for exactly-once file loading."""

import math
import random
import re
from datetime import datetime, timedelta

import pytest

from hourcast.frames import create_local_df, select_columns
from hourcast.plans.ingest import ACCEPTED_SCHEMA, UploadStore
from hourcast.queries.loading import file_quality_audit, ingest_rental_files
from hourcast.schema import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    SERIES_KEYS,
    SOURCE_HEADERS,
    TABLE_SCHEMAS,
)
from hourcast.sources.files import Location
from hourcast.sources.uploads import LINE_VERDICTS, validate_lines, read_upload_folder
from tests.support import (
    START,
    assert_same_rows,
    column,
    read_rows,
    to_records,
    stop_at_commit,
    write_tables,
)

HEADER = ",".join(SOURCE_HEADERS.values())
LINE = "2024-01-01,3,clear,60.5,61,50,0,20,4,-2"


def make_upload(file_id: int, csv_text: str | None) -> dict:
    metadata = {
        "file_id": file_id,
        "city_id": 1,
        "station_id": 1,
        "file_name": "usage.csv",
        "received_at": START,
    }
    return {**metadata, "csv_text": csv_text}


def make_uploads_df(spark, uploads):
    return create_local_df(spark, uploads, TABLE_SCHEMAS["rental_files"])


def split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif state == "closed":
            return None
        else:
            state, fields[-1] = "bare", fields[-1] + char
    return None if state == "quoted" else fields


def parse_line(header: list[str], line: str) -> tuple[str, dict | None]:
    fields = split_fields(line)
    if fields is None or len(fields) != len(header):
        return "bad_shape", None
    cells = {
        name: fields[header.index(source_name)]
        for name, source_name in SOURCE_HEADERS.items()
    }
    row = {
        name: None if cell in ("", "NA", "NaN") else cell
        for name, cell in cells.items()
    }
    for name in ("hr", *MEASURE_COLUMNS, *COUNT_COLUMNS):
        if row[name] is not None:
            if not re.fullmatch(
                r"-?[0-9]+(\.[0-9]+)?" if name in MEASURE_COLUMNS else "-?[0-9]+",
                row[name],
            ):
                return "bad_number", None
            row[name] = float(row[name]) if name in MEASURE_COLUMNS else int(row[name])
    if any(abs(row[name] or 0) >= 2**63 for name in COUNT_COLUMNS) or any(
        math.isinf(row[name] or 0) for name in MEASURE_COLUMNS
    ):
        return "bad_number", None
    date_str = row.pop("rental_date") or ""
    hr = row.pop("hr")
    if not re.fullmatch(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}", date_str
    ) or hr not in range(24):
        return "bad_time", None
    try:
        return "accepted", {
            **row,
            "ts": datetime.strptime(date_str.replace("-", ""), "%Y%m%d")
            + timedelta(hours=hr),
        }
    except ValueError:
        return "bad_time", None


def reference_ingest(uploads: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the expected accepted lines and per-file audit records, computed without Spark."""
    accepted, audits, first_id_by_content = [], [], {}
    for file in sorted(uploads, key=lambda upload: upload["file_id"]):
        file_keys = {name: file[name] for name in ("file_id", *SERIES_KEYS)}
        raw_lines = re.split("\r?\n", (file["csv_text"] or "").removeprefix("\ufeff"))
        lines = [
            (line_no, line) for line_no, line in enumerate(raw_lines, start=1) if line
        ]
        header = (split_fields(lines[0][1]) if lines else None) or []
        has_valid_header = all(
            header.count(source_name) == 1 for source_name in SOURCE_HEADERS.values()
        )
        counts = dict.fromkeys(LINE_VERDICTS, 0)
        for line_no, line in lines[1:] if has_valid_header else []:
            verdict, row = parse_line(header, line)
            counts[verdict] += 1
            accepted += [{**file_keys, "line_no": line_no, **row}] if row else []
        original_id = first_id_by_content.setdefault(
            (file["city_id"], file["station_id"], file["csv_text"]), file["file_id"]
        )
        audit = {
            "status": "ok" if has_valid_header else "bad_header" if lines else "empty",
            "data_lines": len(lines[1:]),
            "copy_of": (
                original_id if lines and original_id != file["file_id"] else None
            ),
        }
        audits.append({**file_keys, **counts, **audit})
    return accepted, audits


def make_corrupted_uploads() -> list[dict]:
    """Generate synthetic uploads with deliberately corrupted CSV content."""
    rng = random.Random(11)
    cells = [
        "",
        "NA",
        "NaN",
        '"NA"',
        '""',
        '"7"',
        '"a,""b"""',
        '""""',
        '"',
        'a"b',
        '"a"b',
        " 7",
        "7 ",
    ]
    cells += [
        "+7",
        "1e3",
        ".5",
        "5.",
        "-0",
        "007",
        "24",
        "9" * 25,
        "9" * 301,
        "-" + "9" * 309,
        'a""b',
        'a"',
        ' "a"',
    ]
    cells += ["٣", "1,2", "7\r", "20240230", "20240229", "小雨", "$1\\", "nan", " "]

    def make_random_line() -> str:
        return ",".join(
            rng.choice(cells) if rng.random() < 0.12 else cell
            for cell in LINE.split(",")
        )

    quoted_header = ",".join(f'"{source_name}"' for source_name in HEADER.split(","))
    headers = [HEADER, quoted_header, "\ufeff" + HEADER, "\n\r\n" + HEADER]
    headers += [HEADER + ",hr", HEADER.upper(), HEADER + ',"', LINE]
    texts = [None, "", "\ufeff", "\n\r\n", HEADER]
    texts += [f"{HEADER}\n{LINE}\r", f",{HEADER}\n0,{LINE}\n\n{LINE}", "\ufeff" * 2]
    texts += [
        rng.choice(["\n", "\r\n"]).join(
            [header, *(make_random_line() for _ in range(300))]
        )
        for header in headers
    ]
    texts += [f'{HEADER}\n{LINE.replace("clear", chr(34) * 100_000)}']
    return [
        make_upload(file_id, text) for file_id, text in enumerate(texts + texts[:10])
    ]


@pytest.fixture(params=["sample", "mangled"])
def data_dir(request, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "sample"
        else write_tables(tmp_path, rental_files=make_corrupted_uploads())
    )


def test_accepted_lines_and_audit_match_reference_parser(spark, data_dir):
    accepted, audits = reference_ingest(read_rows(data_dir, "rental_files"))
    assert_same_rows(ingest_rental_files(spark, data_dir), accepted, tolerance=0)
    assert_same_rows(file_quality_audit(spark, data_dir), audits)


def test_large_file_parsing_matches_reference_parser(spark):
    accepted_df = validate_lines(
        make_uploads_df(spark, make_corrupted_uploads()), large_file_bytes=500
    ).filter("verdict = 'accepted'")
    assert_same_rows(
        select_columns(accepted_df, *ACCEPTED_SCHEMA),
        reference_ingest(make_corrupted_uploads())[0],
    )


def test_load_is_idempotent_and_rejects_preserve_raw_text(spark, tmp_path):
    initial_uploads = [
        make_upload(1, f"{HEADER}\n{LINE}\n{LINE},surplus"),
        make_upload(2, "<html>"),
    ]
    all_uploads_df = make_uploads_df(
        spark, [*initial_uploads, make_upload(3, f"{HEADER}\n{LINE}")]
    )
    UploadStore(spark, str(tmp_path)).load(make_uploads_df(spark, initial_uploads))
    with stop_at_commit(str(tmp_path)), pytest.raises(InterruptedError):
        UploadStore(spark, str(tmp_path)).load(all_uploads_df)
    assert column(UploadStore(spark, str(tmp_path)).accepted(), "file_id") == [1]

    for _ in range(2):
        store = UploadStore(spark, str(tmp_path))
        store.load(all_uploads_df)
    assert column(store.accepted(), "file_id", "file_id") == [1, 3]
    assert len(store.loads) == 2
    (line,), (file,) = to_records(store.rejected_lines()), to_records(
        store.rejected_files()
    )
    assert (line["file_id"], line["line_no"], line["reason"], line["line"]) == (
        1,
        3,
        "bad_shape",
        f"{LINE},surplus",
    )
    assert (file["file_id"], file["status"], file["csv_text"]) == (
        2,
        "bad_header",
        "<html>",
    )


def test_reads_skip_existence_checks_even_if_a_load_has_no_rejects(
    spark, tmp_path, monkeypatch
):
    store = UploadStore(spark, str(tmp_path))
    for file_id, line in enumerate([LINE, "cut,short"]):
        store.load(make_uploads_df(spark, [make_upload(file_id, f"{HEADER}\n{line}")]))
    monkeypatch.delattr(Location, "exists")
    assert (
        column(store.accepted(), "file_id"),
        column(store.rejected_lines(), "file_id"),
    ) == ([0], [1])


def test_loads_uploads_from_partitioned_directory(spark, tmp_path):
    station_dir = tmp_path / "inbox" / "city_id=4" / "station_id=5000000000"
    station_dir.mkdir(parents=True)
    store = UploadStore(spark, f"{tmp_path}/store")
    for name in ("monday.csv", "tuesday.csv"):
        (station_dir / name).write_text(
            f"\ufeff{HEADER}\r\n{LINE}\r\n", encoding="utf-8"
        )
        store.load(read_upload_folder(spark, f"{tmp_path}/inbox"))
    assert column(store.ledger(), "file_name", "file_name") == [
        "monday.csv",
        "tuesday.csv",
    ]
    assert [
        (row["city_id"], row["station_id"]) for row in to_records(store.accepted())
    ] == [(4, 5_000_000_000)] * 2
