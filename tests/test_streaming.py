"""Tests that streaming tables converge regardless of arrival order, batch sizes, redeliveries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from hourcast.frames import create_local_df
from hourcast.schema import TABLE_SCHEMAS
from hourcast.settings import PARTITION_DAYS
from hourcast.sources.tables import stream_table
from hourcast.streaming import feed
from tests.support import (
    assert_same_rows,
    at_hour,
    column,
    make_message,
    partitions_opened,
    read_rows,
    run_sql,
    setting,
    stop_at_commit,
    write_rows,
    write_tables,
)

JOBS = {
    "stream_feed_ingest": feed.FeedIngest,
    "stream_latest_hours": feed.LatestHours,
    "stream_daily_demand": feed.DailyDemand,
    "stream_seasonal_profile": feed.SeasonalProfile,
    "stream_clean_series": feed.CleanSeries,
    "stream_forecast_errors": feed.ForecastErrors,
}


@pytest.fixture(autouse=True)
def short_partitions(spark):
    with setting(spark, PARTITION_DAYS, 2):
        yield


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(spark, awkward_dir, tmp_path, name):
    def write_feed_file(file_number, messages):
        write_rows(
            tmp_path / "rental_feed.parquet" / f"{file_number}.parquet",
            "rental_feed",
            messages,
        )

    def run_stream():
        job = JOBS[name](spark, f"{tmp_path}/out")
        job.catch_up(
            stream_table(spark, str(tmp_path), "rental_feed", files_per_batch=1)
        )
        return job

    messages = read_rows(awkward_dir, "rental_feed")
    write_feed_file(1, messages[200:])
    run_stream()
    write_feed_file(2, messages[4:220])
    last_table = "messages" if name == "stream_feed_ingest" else "table"
    with stop_at_commit(f"{tmp_path}/out/{last_table}"), pytest.raises(
        StreamingQueryException, match="for the test"
    ):
        run_stream()
    write_feed_file(3, messages[:6])
    job = run_stream()

    assert_same_rows(job.read(), run_sql(awkward_dir, name))
    assert column(job.quarantine.read(), "verdict", "message_id") == [
        "missing_date",
        "bad_hr",
    ]


@pytest.mark.parametrize(
    "name", ["stream_clean_series", "stream_forecast_errors", "stream_seasonal_profile"]
)
def test_late_messages_update_and_delete_stored_rows(spark, tmp_path, name):
    hours = [*range(46), *range(72, 96), 120]
    batches = [
        [make_message(hour, 200, hour) for hour in hours],
        # Correct the hour that is forward-filled across the gap, and retract another hour's count.
        [
            make_message(1000, 201, 45, guest_users=999),
            make_message(1001, 201, 95, guest_users=None),
        ],
        # A single report turns the fully imputed date into a sparse one, and is then retracted.
        [make_message(1002, 201, 50)],
        [make_message(1003, 202, 50, guest_users=None, registered_users=None)],
    ]
    job = JOBS[name](spark, f"{tmp_path}/out")
    messages = []
    for batch in batches:
        job.absorb(create_local_df(spark, batch, TABLE_SCHEMAS["rental_feed"]))
        messages += batch
        assert_same_rows(
            job.read(), run_sql(write_tables(tmp_path, rental_feed=messages), name)
        )


def test_corrections_read_only_nearby_date_partitions(spark, tmp_path):
    messages = [
        make_message(hour, 0, hour) for hour in range(24 * 30) if hour // 24 != 11
    ]
    corrections = [
        make_message(9000, 1, 24 * 11 - 1, guest_users=999),
        make_message(9001, 1, 24 * 25, psi=None),
    ]
    with setting(spark, PARTITION_DAYS, 1):
        job = feed.CleanSeries(spark, f"{tmp_path}/out")
    job.absorb(create_local_df(spark, messages, TABLE_SCHEMAS["rental_feed"]))
    with partitions_opened() as opened:
        job.absorb(create_local_df(spark, corrections, TABLE_SCHEMAS["rental_feed"]))

    nearby_dates_df = create_local_df(
        spark,
        ({"ts": at_hour(24 * day)} for day in (9, 10, 11, 12, 24, 25, 26)),
        {"ts": "timestamp_ntz"},
    )
    date_partitions = {
        name.split("/")[1] for name in opened if not name.startswith("dates/")
    }
    assert date_partitions == set(job.table.partitions_of(nearby_dates_df))
    assert_same_rows(
        job.read(),
        run_sql(
            write_tables(tmp_path, rental_feed=messages + corrections),
            "stream_clean_series",
        ),
    )


def test_correction_reads_only_moment_partitions_for_same_weekday(spark, tmp_path):
    messages = [make_message(day, 0, 24 * day, guest_users=day) for day in range(21)]
    corrections = [make_message(9000, 1, 24 * 9, guest_users=999)]
    with setting(spark, PARTITION_DAYS, 1):
        job = feed.SeasonalProfile(spark, f"{tmp_path}/out")
    job.absorb(create_local_df(spark, messages, TABLE_SCHEMAS["rental_feed"]))
    with partitions_opened() as opened:
        job.absorb(create_local_df(spark, corrections, TABLE_SCHEMAS["rental_feed"]))

    same_weekday_df = create_local_df(
        spark,
        ({"rental_date": at_hour(24 * day).date()} for day in (2, 9, 16)),
        {"rental_date": "date"},
    )
    moment_partitions = {
        name.split("/")[1] for name in opened if name.startswith("weekday_moments/")
    }
    assert (
        moment_partitions == set(job.moments.partitions_of(same_weekday_df))
        and len(moment_partitions) == 3
    )
    assert_same_rows(
        job.read(),
        run_sql(
            write_tables(tmp_path, rental_feed=messages + corrections),
            "stream_seasonal_profile",
        ),
    )
