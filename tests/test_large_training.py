"""Tests that training jobs bypass MLlib's tree estimators on large training sets."""

from unittest.mock import Mock

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from hourcast.models import training
from hourcast.models.grids import BOOSTING, FOREST, LASSO, Grid
from hourcast.queries import catalogue, learning
from hourcast.schema import USER_TYPES

STUMP = {"n_estimators": [1], "max_depth": [1]}
GRIDS = [
    Grid(user, family, values)
    for user in USER_TYPES
    for family, values in {
        LASSO: {"alpha": [0.01]},
        FOREST: STUMP,
        BOOSTING: STUMP,
    }.items()
]

# Maps each query to an output column populated by its models.
RESULTS = {
    "day_ahead_forecast": "pred_target",
    "evaluate_models": "rmse",
    "forecast_end_to_end": "rmse",
    "forecast_weather_impact": "forecast_mse",
    "forest_forecast": "pred_users",
    "holdout_city_scores": "rmse",
    "reload_models_predict": "mse",
    "stream_forecast_scoring": "pred_target",
    "holdout_forecast": "pred_target",
    "narrow_search_grids": "mse",
    "retrain_and_promote": "rmse",
    "tune_models": "mse",
}


@pytest.fixture(scope="module")
def store(spark, tiny_dir):
    return learning._features(spark, tiny_dir)


@pytest.mark.parametrize("name", RESULTS)
def test_job_trains_on_binned_rows(spark, tiny_dir, store, monkeypatch, name):
    monkeypatch.setattr(training, "_MAX_UNBINNED_ROWS", 0)
    monkeypatch.setattr(learning, "_features", lambda *_: store)
    monkeypatch.setattr(learning, "_grids", lambda *_: GRIDS)
    for estimator in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            estimator,
            "fit",
            Mock(side_effect=AssertionError("This fit would copy all rows")),
        )
    result = catalogue()[name](spark, tiny_dir).toPandas()
    assert (result[RESULTS[name]] > 0).any()
    assert not any(result.get("n_changed", []))
