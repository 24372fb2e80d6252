"""Tests for forecasting models: holdout accuracy, cross-validation, tuning, model selection and persistence."""

import csv
import re
from pathlib import Path
from unittest.mock import PropertyMock, patch

import numpy as np
import pytest
from pyspark import SparkContext
from hourcast.models.forecasters import (
    ModelError,
    forecast,
    load_forecasters,
    saved_candidates,
)
from hourcast.models.grids import (
    BOOSTING,
    FAMILIES,
    FOREST,
    LASSO,
    THOROUGH_GRIDS,
    Candidate,
)
from hourcast.models.training import fit_forecasters
from hourcast.queries import learning
from hourcast.schema import COUNT_COLUMNS, GUEST, SERIES_KEYS, USER_TYPES
from hourcast.sources.versions import CommitLog
from tests.by_hand import (
    counts_from_log_change,
    lasso_objective,
    to_matrix,
    rmse,
    solve_lasso,
)
from tests.in_pandas import feature_table
from tests.support import assert_same_rows, to_records, setting


@pytest.fixture(autouse=True)
def shared_features(
    monkeypatch, sample_dir, sample_features, awkward_dir, awkward_features
):
    """Patch the queries under test to reuse precomputed features."""
    stores = {sample_dir: sample_features, awkward_dir: awkward_features}
    monkeypatch.setattr(learning, "_features", lambda spark, data_dir: stores[data_dir])


def read_csv_output(folder) -> list[dict]:
    (csv_path,) = Path(folder.path).glob("*.csv")
    return list(csv.DictReader(csv_path.read_text().splitlines()))


@pytest.mark.parametrize("query", [learning.forest_forecast, learning.boosted_forecast])
def test_tree_models_forecast_all_scored_rows_and_beat_naive_baseline(
    spark, sample_dir, query
):
    forecasts = query(spark, sample_dir).toPandas().sort_values([*SERIES_KEYS, "pos"])
    scored = feature_table(sample_dir).query("split == 'test' and pos > 24")
    assert (
        forecasts["pred_users"]
        == counts_from_log_change(forecasts["users_lag"], forecasts["pred_diff"])
    ).all()
    for user in USER_TYPES:
        user_rows = forecasts[forecasts["user_type"] == user.name]
        np.testing.assert_allclose(
            user_rows[["pos", "users", "label"]],
            scored[["pos", user.name, user.label]],
            atol=1e-9,
        )
        assert np.mean(
            (user_rows["pred_diff"] - user_rows["label"]) ** 2
        ) <= 0.85 * np.mean(user_rows["label"] ** 2)


def test_evaluation_reports_and_saves_best_models_that_beat_naive_baseline(
    spark, sample_dir, sample_features, tmp_path
):
    summary = learning.evaluate_models(
        spark, sample_dir, str(tmp_path), [LASSO, FOREST]
    ).toPandas()
    backtest, (holdout_scores,) = (
        summary.query("model != 'best'"),
        summary.query("model == 'best'").itertuples(),
    )
    best_rows = backtest.loc[backtest.groupby("user_type")["r2"].idxmax()]
    assert len(backtest) == 4 and set(backtest.query("is_best").index) == set(
        best_rows.index
    )

    output_dir = CommitLog(spark, str(tmp_path)).current()
    forecasters = load_forecasters(output_dir)
    assert [forecaster.candidate.family for forecaster in forecasters] == list(
        best_rows["model"]
    )
    holdout = forecast(
        sample_features.rows.where("split = 'test'"),
        sample_features.feature_names,
        forecasters,
    ).toPandas()
    assert holdout_scores.rmse == np.round(
        rmse(holdout["target"], holdout["pred_target"]), 2
    )
    assert holdout_scores.rmse < rmse(
        holdout["target"], holdout["gs_user_lag"] + holdout["reg_user_lag"]
    )
    assert holdout_scores.y_mean == np.round(holdout["target"].mean(), 2)

    sort_keys = [
        (row["user_type"], float(row["r2"]))
        for row in read_csv_output(output_dir / "backtest_summary")
    ]
    assert len(sort_keys) == 4 and sort_keys == sorted(sort_keys, reverse=True)
    assert (
        float(read_csv_output(output_dir / "holdout_scores")[0]["rmse"])
        == holdout_scores.rmse
    )


def test_holdout_forecast_sums_rounded_counts_and_skips_warm_up(spark, awkward_dir):
    forecasts = learning.holdout_forecast(spark, awkward_dir).toPandas()
    assert len(forecasts) == len(feature_table(awkward_dir).query("split == 'test'"))
    assert len(forecasts[["guest_model", "registered_model"]].drop_duplicates()) == 1
    for name in forecasts.filter(regex="^pred_|_lag$"):
        assert (forecasts[name].isna() == (forecasts["pos"] <= 24)).all()
    total = sum(
        counts_from_log_change(forecasts[user.lag], forecasts[user.predicted_change])
        for user in USER_TYPES
    )
    np.testing.assert_array_equal(forecasts["pred_target"], total)


def test_city_scores_match_boosted_forecast_errors(spark, awkward_dir):
    forecasts = learning.boosted_forecast(spark, awkward_dir).toPandas()
    totals = forecasts.groupby([*SERIES_KEYS, "pos"])[
        ["users", "users_lag", "pred_users"]
    ].sum()
    expected = [
        {
            "city_id": city_id,
            "rmse": np.round(rmse(city_rows["users"], city_rows["pred_users"]), 2),
            "naive_rmse": np.round(rmse(city_rows["users"], city_rows["users_lag"]), 2),
        }
        for city_id, city_rows in totals.groupby("city_id")
    ]
    scores_df = learning.holdout_city_scores(spark, awkward_dir)
    assert_same_rows(scores_df.where("n_scored > 0").select(*expected[0]), expected)


def test_tuning_saves_trial_with_lowest_mse(spark, awkward_dir, tmp_path):
    trials = learning.tune_models(spark, awkward_dir, str(tmp_path)).toPandas()
    train_rows = feature_table(awkward_dir).query("split == 'train' and pos > 24")
    pos_from_end = train_rows["n"] - train_rows["pos"]
    fold_size = (train_rows["n"] - 24) // 3
    assert (
        len(trials.drop_duplicates(["user_type", "model", "settings", "fold"]))
        == len(trials)
        == 24
    )
    for user in USER_TYPES:
        for trial in trials[trials["user_type"] == user.name].itertuples():
            val_rows = train_rows[
                (pos_from_end < (3 - trial.fold) * fold_size)
                & (pos_from_end >= (2 - trial.fold) * fold_size)
            ]
            assert (trial.n_fit, trial.n_val) == (
                (pos_from_end >= (3 - trial.fold) * fold_size).sum(),
                len(val_rows),
            )
            assert trial.zero_mse == pytest.approx(np.mean(val_rows[user.label] ** 2))

    saved = saved_candidates(CommitLog(spark, str(tmp_path)).current(), FAMILIES)
    for candidate in saved:
        family_trials = trials[
            (trials["user_type"] == candidate.user.name)
            & (trials["model"] == candidate.family)
        ]
        assert set(family_trials.query("is_best")["settings"]) == {candidate.describe()}
        assert (
            family_trials.groupby("settings")["mse"].mean().idxmin()
            == candidate.describe()
        )


def test_reloaded_models_return_same_predictions(spark, sample_dir):
    rows = to_records(learning.reload_models_predict(spark, sample_dir))
    assert {(row["user_type"], row["model"]) for row in rows} == {
        (u, m) for u in COUNT_COLUMNS for m in (LASSO, BOOSTING)
    }
    assert all(
        row["n_changed"] == 0 and row["mse"] <= 0.85 * row["zero_mse"] for row in rows
    )


def test_failed_fit_raises_error_naming_the_candidate(awkward_features):
    with pytest.raises(ModelError, match=r"rfr for guest_users \(max_depth=99\)"):
        fit_forecasters(
            awkward_features, [Candidate(GUEST, FOREST, (("max_depth", 99),))]
        )


def test_hyperparameters_are_passed_to_estimators(awkward_features):
    overrides = {
        FOREST: {"n_estimators": 2, "max_features": 0.25, "bootstrap": 0},
        BOOSTING: {"n_estimators": 1},
    }
    candidates = [
        Candidate(
            GUEST,
            grid.family,
            tuple((dict(grid.default().settings) | overrides[grid.family]).items()),
        )
        for grid in THOROUGH_GRIDS
        if grid.user == GUEST and grid.family in overrides
    ]
    forest, boosted = (
        forecaster.model for forecaster in fit_forecasters(awkward_features, candidates)
    )
    assert (forest.getBootstrap(), float(forest.getFeatureSubsetStrategy())) == (
        False,
        0.25,
    )
    assert (forest.getMinInstancesPerNode(), forest.getMinInfoGain()) == (2, 0.0008)
    assert (
        boosted.getMaxDepth(),
        boosted.getSubsamplingRate(),
        boosted.getMinInstancesPerNode(),
    ) == (8, 0.7, 14)


def test_forecast_weather_increases_error_but_beats_naive_baseline(spark, sample_dir):
    weather_df = spark.read.parquet(f"{sample_dir}/weather_forecasts.parquet")
    day_ahead_df = weather_df.where(
        "issued_at <= target_ts - INTERVAL 24 HOURS"
    ).selectExpr(*SERIES_KEYS, "target_ts AS ts")
    scored = (
        feature_table(sample_dir)
        .query("split == 'test' and pos > 24")
        .merge(day_ahead_df.distinct().toPandas())
    )
    for user, row in zip(
        USER_TYPES,
        to_records(learning.forecast_weather_impact(spark, sample_dir), "user_type"),
    ):
        assert (row["n_scored"], row["zero_mse"]) == (
            len(scored),
            pytest.approx(np.mean(scored[user.label] ** 2)),
        )
        assert row["observed_mse"] < row["forecast_mse"] < row["zero_mse"]


def test_tuning_respects_folds_and_draws_arguments(spark, awkward_dir):
    trials = learning.tune_models(spark, awkward_dir, folds=1, draws=1).toPandas()
    assert len(trials) == 6 and set(trials["fold"]) == set(trials["trial"]) == {1}


def test_random_forest_is_independent_of_cluster_parallelism(spark, sample_features):
    candidate = Candidate(
        GUEST, FOREST, (("n_estimators", 3), ("max_depth", 3), ("max_features", "log2"))
    )

    def fit_and_get_splits(cores: int) -> list[str]:
        parallelism_patch = patch.object(
            SparkContext, "defaultParallelism", PropertyMock(return_value=cores)
        )
        with parallelism_patch, setting(spark, "spark.sql.shuffle.partitions", cores):
            (forest,) = fit_forecasters(sample_features, [candidate])
        return [
            line for line in forest.model.toDebugString.splitlines() if "If" in line
        ]

    with patch("hourcast.models.training._MIN_TASK_ROWS", 5000):
        assert fit_and_get_splits(1) == fit_and_get_splits(16)


def test_prediction_intervals_have_near_nominal_coverage(spark, sample_dir):
    rows = learning.forecast_intervals(spark, sample_dir).toPandas()
    assert len(rows) == 2 * len(
        feature_table(sample_dir).query("split == 'test' and pos > 24")
    )
    for bound in ("low", "high"):
        assert (
            rows[f"{bound}_users"]
            == counts_from_log_change(
                rows["users_lag"], rows["pred_diff"] + rows[f"q_{bound}"]
            )
        ).all()
    assert (
        rows["is_covered"]
        == rows["users"].between(rows["low_users"], rows["high_users"])
    ).all()
    in_interval = (rows["label"] - rows["pred_diff"]).between(
        rows["q_low"], rows["q_high"]
    )
    assert in_interval.groupby(rows["user_type"]).mean().between(0.88, 0.99).all()


def test_ablation_refits_with_each_feature_group_dropped(
    spark, awkward_dir, awkward_features
):
    group_patterns = {
        "none": "$^",
        "profile": "^guest_|^register_",
        "lags": "_lag$",
        "weather": "^weather_|temperature|humidity|^wind|^psi|_humd$|_temp$",
        "calendar": "^(hr|day|month|daypart)_",
        "interactions": "^daypart_.*_",
    }
    train_rows = feature_table(awkward_dir).query("split == 'train' and pos > 24")
    result = learning.feature_group_ablation(spark, awkward_dir).toPandas()
    baseline_mse = result.query("dropped == 'none'").set_index(["user_type", "model"])[
        "mse"
    ]
    assert (
        len(result.drop_duplicates(["user_type", "model", "dropped"]))
        == len(result)
        == 24
    )
    for row in result.itertuples():
        feature_names = [
            name
            for name in awkward_features.feature_names
            if not re.search(group_patterns[row.dropped], name)
        ]
        assert (row.n_features, row.n_fit) == (len(feature_names), len(train_rows))
        assert row.mse_change == row.mse - baseline_mse[row.user_type, row.model]
        if row.model == LASSO:
            (label,) = (user.label for user in USER_TYPES if user.name == row.user_type)
            x = to_matrix(train_rows, feature_names)
            y = train_rows[label].to_numpy()
            assert row.objective == pytest.approx(
                lasso_objective(x, y, *solve_lasso(x, y, 0.001), 0.001), rel=1e-3
            )
