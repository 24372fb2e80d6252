"""Tests that a compact store, which packs runs of readings into arrays, yields the same features."""

import pytest

from hourcast.operators import runs
from hourcast.plans.history import History
from hourcast.plans.preprocess import prepare_features
from tests.support import assert_same_rows


@pytest.mark.parametrize("run_hours", [10, 100])
def test_features_are_independent_of_run_boundaries(
    spark, awkward_dir, awkward_features, tmp_path, monkeypatch, run_hours
):
    monkeypatch.setattr(runs, "_RUN_HOURS", run_hours)
    store = prepare_features(
        History.load(spark, awkward_dir).series, str(tmp_path), compact=True
    )
    assert (
        store.table("rows").selectExpr("max(size(temperature))").first()[0] == run_hours
    )
    assert "Exchange" not in store.rows._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(store.rows, awkward_features.rows)
    assert_same_rows(store.vocabulary, awkward_features.vocabulary)
