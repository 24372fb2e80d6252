"""Tests that series partition counts scale with row count, regardless of the session's shuffle partition setting."""

import numpy as np
import pytest
from hourcast.plans.history import History
from hourcast.queries import catalogue
from hourcast.settings import MAX_GROUP_ROWS, TASK_ROWS
from tests.support import (
    assert_same_rows,
    column,
    make_raw_df,
    report,
    setting,
    write_tables,
)

# Each series counts as 48 rows, including the hours that gap filling could add.
REPORTS = [
    report(hour, station_id=station) for station in range(20) for hour in range(24)
]


@pytest.mark.parametrize(
    "long_series", [0, 240], ids=["alone", "beside_an_oversized_one"]
)
def test_regular_series_partitions_scale_with_row_count(spark, long_series):
    raw_df = make_raw_df(
        spark, [*REPORTS, *(report(hour, station_id=99) for hour in range(long_series))]
    )
    with setting(spark, TASK_ROWS, 48), setting(spark, MAX_GROUP_ROWS, 200):
        series = History(raw_df).series
    assert series.parts[0][0].rdd.getNumPartitions() >= 20
    assert_same_rows(series.rows(), History(raw_df).series.rows())


def test_city_hourly_demand_partitions_scale_with_row_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, rental_hours=REPORTS, cities=[])
    with setting(spark, TASK_ROWS, 48):
        hourly_df = catalogue()["city_hourly_demand"](spark, data_dir)
    assert hourly_df.rdd.getNumPartitions() >= 20
    assert column(hourly_df, "n_stations", "ts") == [20] * 24
