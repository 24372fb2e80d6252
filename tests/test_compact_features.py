"""Test that jobs using features only for training write a compact feature store without derivable columns."""

from unittest.mock import patch

import pytest

from hourcast.models.features import IMPLIED_COLUMNS, FeatureStore
from hourcast.operators import splits
from hourcast.queries import learning, live
from hourcast.sources.tables import read_table
from tests.support import assert_same_rows

TRAINING_JOBS = [
    "forest_forecast",
    "evaluate_models",
    "forecast_weather_impact",
    "holdout_city_scores",
    "reload_models_predict",
    "holdout_forecast",
    "tune_models",
]


def is_compact(store: FeatureStore) -> bool:
    return set(IMPLIED_COLUMNS).isdisjoint(
        store.spark.read.parquet((store.folder / "rows").path).columns
    )


@pytest.fixture(scope="module")
def store(spark, awkward_dir):
    return learning._features(spark, awkward_dir)


def test_compact_store_writes_fewer_columns_and_returns_same_rows(
    store, awkward_features
):
    assert is_compact(store) and not is_compact(awkward_features)
    assert store.rows.dtypes == awkward_features.rows.dtypes
    assert store.feature_names == awkward_features.feature_names
    assert_same_rows(store.rows, awkward_features.rows)


def test_streaming_forecasts_persist_compact_store(spark, tiny_dir, tmp_path):
    with patch.object(
        live, "fit_forecasters", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        live.stream_forecast_scoring(spark, tiny_dir, str(tmp_path))
    assert is_compact(FeatureStore.open(spark, f"{tmp_path}/features"))


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_job_requests_compact_store(spark, tiny_dir, name):
    prepare_patch = patch.object(
        learning, "prepare_features", side_effect=InterruptedError
    )
    with prepare_patch as mock_prepare, pytest.raises(InterruptedError):
        getattr(learning, name)(spark, tiny_dir)
    assert mock_prepare.call_args.kwargs["compact"]
