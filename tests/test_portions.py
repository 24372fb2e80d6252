"""Tests that preprocessing a large history in batches of complete series matches the unbatched output."""

from contextlib import contextmanager

import pytest

from hourcast.operators import layout
from hourcast.operators.validation import group_valid_series
from hourcast.plans.preprocess import prepare_features
from hourcast.settings import MAX_GROUP_ROWS
from tests.support import assert_same_rows, make_raw_df, report, setting

HOURS_BY_STATION = {1: 600, **dict.fromkeys(range(2, 9), 96)}


@pytest.fixture(scope="module")
def raw(spark):
    reports = (
        report(
            hour,
            station_id=station,
            guest_users=hour * station % 37,
            temperature=hour % (3.0 + station),
        )
        for station, hours in HOURS_BY_STATION.items()
        for hour in range(hours)
    )
    return make_raw_df(spark, reports)


@pytest.fixture(scope="module")
def at_once(raw, tmp_path_factory):
    return prepare_features(
        group_valid_series(raw), str(tmp_path_factory.mktemp("features"))
    )


@pytest.mark.parametrize(
    ("compact", "group_rows", "n_portions"), [(False, 5000, 2), (True, 1000, 3)]
)
def test_caches_one_batch_at_a_time(
    spark, raw, at_once, tmp_path, monkeypatch, compact, group_rows, n_portions
):
    batch_stations = []
    events = []
    original_computed = layout.computed

    @contextmanager
    def track_caching(df):
        events.append("held")
        with original_computed(df):
            batch_stations.append(
                {row.station_id for row in df.select("station_id").collect()}
            )
            yield df
        events.append("released")

    monkeypatch.setattr(layout, "computed", track_caching)
    monkeypatch.setattr(layout, "_PORTION_TASKS_PER_CORE", 1e-9)
    monkeypatch.setattr(layout, "_MAX_PORTIONS", 2)
    with setting(spark, MAX_GROUP_ROWS, group_rows):
        store = prepare_features(
            group_valid_series(raw), str(tmp_path), compact=compact
        )
    assert events == ["held", "released"] * n_portions
    assert all(batch_stations) and sorted(
        station for stations in batch_stations for station in stations
    ) == sorted(HOURS_BY_STATION)
    assert_same_rows(store.rows, at_once.rows)
    for name in ("scales", "profile", "vocabulary"):
        assert_same_rows(store.table(name), at_once.table(name))
