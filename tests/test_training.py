"""Tests for memory usage, caching and fit concurrency of training sets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pytest

from hourcast.models import training
from hourcast.models.grids import BOOSTING, Candidate
from hourcast.plans.preprocess import preprocess
from hourcast.queries import learning
from hourcast.schema import GUEST, USER_TYPES
from tests.support import make_raw_df, report

STUMP = Candidate(GUEST, BOOSTING, (("n_estimators", 1), ("max_depth", 1)))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    reports = [
        report(
            hour,
            station_id=station,
            guest_users=hour * station % 37,
            weather="snow" if hour % 5 else "clear",
        )
        for station, hours in ((1, 900), (2, 400), (3, 70))
        for hour in range(hours)
    ]
    return preprocess(
        make_raw_df(spark, reports), str(tmp_path_factory.mktemp("features"))
    )


@pytest.mark.parametrize(
    ("rows_per_core", "at_once"), [(1_000, 8), (500_000, 2), (5_000_000, 1)]
)
def test_fit_concurrency_decreases_as_row_count_grows(spark, rows_per_core, at_once):
    df = spark.range(1).selectExpr("1 AS fold")
    train_set = training.TrainingSet(
        df, (), {0: rows_per_core * spark.sparkContext.defaultParallelism}
    )
    fit_patch = patch.object(
        training.TrainingSet, "fit", return_value=training.Forecaster(STUMP, (), None)
    )
    with fit_patch, patch(
        "hourcast.concurrency.ThreadPoolExecutor", wraps=ThreadPoolExecutor
    ) as pool:
        assert len(train_set.fit_all([STUMP] * 3)) == 3
        assert (
            train_set.cross_validate({STUMP: {"n": "count(*)"}}, 1)[STUMP, 1]["n"] == 1
        )
    assert [call.args for call in pool.call_args_list] == [(at_once,), (at_once,)]


def test_large_training_set_is_partitioned_in_chunks_and_preserves_rows_and_features(
    store, monkeypatch
):
    def collect_training_rows() -> list[tuple]:
        with training.training_set(store) as train_set:
            return [
                (row.pos, tuple(row.features.toArray()), *row[2:])
                for row in train_set.rows.collect()
            ]

    baseline_rows = collect_training_rows()
    monkeypatch.setattr(training, "_MAX_SINGLY_DEALT_ROWS", 100)
    monkeypatch.setattr(training, "_MIN_TASK_ROWS", 100)
    monkeypatch.setattr(training, "_MAX_TASK_ROWS", 400)
    monkeypatch.setattr(training, "_RUN_ROWS", 400)
    chunked_rows = collect_training_rows()
    assert sorted(chunked_rows) == sorted(baseline_rows)
    weekly_step_count = sum(
        later[0] - earlier[0] == 168
        for earlier, later in zip(chunked_rows, chunked_rows[1:])
    )
    assert weekly_step_count > len(chunked_rows) / 3


def test_vectors_are_cached_in_serialized_form_and_unpersisted_on_exit(store):
    with training.training_set(store) as train_set:
        level = train_set.rows.storageLevel
        assert level.useMemory and level.useDisk and not level.deserialized
    assert not train_set.rows.storageLevel.useMemory


def test_sliced_features_match_directly_assembled_subset(store):
    names = store.feature_names[1::3]
    with training.training_set(store) as full_set, training.training_set(
        store, feature_names=names
    ) as subset:
        sliced, assembled = (
            train_set.rows.select("features").collect()
            for train_set in (full_set.with_only(names), subset)
        )
    assert sliced == assembled


def test_forecast_intervals_caches_one_training_set_at_a_time(
    spark, store, monkeypatch
):
    events, original_cached = [], training.cached

    @contextmanager
    def cached_spy(*args):
        events.append("held")
        with original_cached(*args) as df:
            yield df
        events.append("released")

    monkeypatch.setattr(training, "cached", cached_spy)
    monkeypatch.setattr(learning, "_features", lambda *_: store)
    monkeypatch.setattr(
        learning,
        "_defaults",
        lambda *_: [replace(STUMP, user=user) for user in USER_TYPES],
    )
    learning.forecast_intervals(spark, "")
    assert events == ["held", "released", "held", "released"]
