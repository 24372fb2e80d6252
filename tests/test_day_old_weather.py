"""Test the as-of join of hourly rows to weather forecasts issued at least a day earlier."""

from hourcast.frames import create_local_df
from hourcast.operators.outlook import with_day_ahead_weather
from hourcast.schema import SERIES_SCHEMA, TABLE_SCHEMAS
from tests.support import at_hour, to_records, setting


def test_joins_latest_day_ahead_forecast_with_single_file_scan(spark, tmp_path):
    hourly_rows = [
        {"city_id": 1, "station_id": station_id, "pos": pos, "ts": at_hour(hour)}
        for station_id in (1, 2)
        for pos, hour in enumerate([29, 30, 30, 31, 32, 33], start=1)
    ]
    create_local_df(
        spark, hourly_rows, {**SERIES_SCHEMA, "pos": "bigint", "ts": "timestamp_ntz"}
    ).write.parquet(f"{tmp_path}/h")
    forecasts = [
        (1, 5, 30),
        (2, 6, 30),
        (3, 6, 30),
        (3, 6, 30),
        (4, 7, 30),
        (5, 8, 31),
        (6, 0, 32),
    ]
    base_row = {"city_id": 1, "station_id": 1, "weather": "lear", "psi": float("nan")}
    forecasts_df = create_local_df(
        spark,
        (
            {
                **base_row,
                "forecast_id": forecast_id,
                "issued_at": at_hour(issued),
                "target_ts": at_hour(target),
            }
            for forecast_id, issued, target in forecasts
        ),
        TABLE_SCHEMAS["weather_forecasts"],
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = with_day_ahead_weather(
            spark.read.parquet(f"{tmp_path}/h"), forecasts_df
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
            == 1
        )
    actual = [
        (row["pos"], row["forecast_id"], row["weather"], row["psi"])
        for row in to_records(joined_df, "pos")
    ]
    assert actual == [
        (2, 3, "CLEAR", None),
        (3, 3, "CLEAR", None),
        (5, 6, "CLEAR", None),
    ]
