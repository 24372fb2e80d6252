"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from hourcast.operators.layout import SingleTaskLayout
from hourcast.plans.history import History
from hourcast.queries import catalogue
from hourcast.settings import MAX_GROUP_ROWS
from hourcast.sources.tables import only_series
from tests.support import setting


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str, condition: str = "true") -> str:
        catalogue()[name](spark, tiny_dir).filter(condition).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_sorts_once_and_pushes_down_series_filter(plan_of):
    plan = plan_of("clean_hourly_series", "city_id = 101")
    assert len(re.findall(r"\) Sort", plan)) == 1
    assert re.search(r"PushedFilters: .*EqualTo\(city_id,101\)", plan)


def test_series_filter_also_applies_to_group_size_scan(spark, awkward_dir):
    with setting(spark, MAX_GROUP_ROWS, 130), only_series("city_id = 3"):
        ((reports_df, layout),) = History.load(spark, awkward_dir).series.parts
    assert isinstance(layout, SingleTaskLayout) and reports_df.count() == 1


def test_scan_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<city_id:bigint,station_id:bigint,rental_date:string,hr:int>"
        in plan_of("gap_runs")
    )
