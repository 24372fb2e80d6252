"""Train, tune, compare and apply the forecasting models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import derive, explode_cases, select_columns, text
from hourcast.models.ablation import ablate
from hourcast.models.backtest import (
    backtest,
    backtest_set,
    forecast_test_rows,
    score_total,
    select_winners,
)
from hourcast.models.diagnostics import compare_reloaded, weather_impact
from hourcast.models.features import FeatureStore
from hourcast.models.forecasters import forecast, load_forecasters
from hourcast.models.grids import (
    BOOSTING,
    FAMILIES,
    FOREST,
    LASSO,
    Candidate,
    Grid,
    default_candidates,
    read_grids,
)
from hourcast.models.intervals import RANGE_COLUMNS, calibrate, with_ranges
from hourcast.models.lasso import (
    city_lassos,
    list_all_coefficients,
    list_coefficients,
    penalty_path,
    pooled_lassos,
)
from hourcast.models.ridge import RIDGE_ALPHAS, Ridge
from hourcast.models.search import (
    SEARCH_DRAWS,
    SEARCH_FOLDS,
    narrowing_search,
    random_search,
    search_set,
)
from hourcast.models.training import fit_forecasters
from hourcast.operators.outlook import LAG_COLUMNS
from hourcast.operators.scoring import PREDICTIONS
from hourcast.operators.splits import BACKTEST_FOLDS
from hourcast.plans.custom_model import assess_family
from hourcast.plans.day_ahead import Scorer, publish_day_ahead
from hourcast.plans.end_to_end import ForecastProject
from hourcast.plans.evaluate import evaluate
from hourcast.plans.history import History
from hourcast.plans.preprocess import prepare_features
from hourcast.plans.promotion import LiveModels
from hourcast.plans.tune import publish_models, tune
from hourcast.schema import (
    CITY_KEYS,
    COUNT_COLUMNS,
    GUEST,
    REGISTERED,
    SERIES_KEYS,
    USER_TYPES,
)
from hourcast.sources.scratch import scratch_path
from hourcast.sources.tables import read_table, ensure_min_parallelism
from hourcast.sources.versions import CommitLog


def _features(spark: SparkSession, data_dir: str) -> FeatureStore:
    return prepare_features(
        History.load(spark, data_dir).series, scratch_path(spark), compact=True
    )


def _grids(spark: SparkSession, data_dir: str) -> list[Grid]:
    return read_grids(read_table(spark, data_dir, "search_grids"))


def _defaults(
    spark: SparkSession, data_dir: str, families: Sequence[str] = FAMILIES
) -> list[Candidate]:
    return default_candidates(_grids(spark, data_dir), families)


def _forecast_by_user_type(
    candidates: Sequence[Candidate], store: FeatureStore
) -> DataFrame:
    projections = (
        {
            "user_type": text(user_type.name),
            "ts": "ts",
            "daypart": "daypart",
            "users": user_type.name,
            "users_lag": user_type.lag,
            "label": user_type.label,
            "pred_diff": user_type.predicted_change,
            "pred_users": user_type.predicted,
        }
        for user_type in USER_TYPES
    )
    forecasts = forecast(
        store.scored_rows, store.feature_names, fit_forecasters(store, candidates)
    )
    return explode_cases(forecasts, [*SERIES_KEYS, "pos"], projections)


def _family_forecast(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return _forecast_by_user_type(
        _defaults(spark, data_dir, [family]), _features(spark, data_dir)
    ).drop("daypart")


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one lasso model per user type across all stations, to show which features it selects."""
    store = _features(spark, data_dir)
    return list_all_coefficients(pooled_lassos(store), store)


def lasso_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path over seven powers of ten, to choose a range for finer tuning."""
    return penalty_path(_features(spark, data_dir))


def lasso_per_city(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and evaluate a lasso model per city and user type, and write the coefficients to a table.

    Weather indicators that are not listed for a city have an implicit coefficient of 0.
    """
    lasso_fits = city_lassos(_features(spark, data_dir))
    with CommitLog(spark, out or scratch_path(spark)).publish() as folder:
        list_coefficients(
            lasso_fits, "city_id", "user_type", "is_converged"
        ).write.parquet(folder.path)
    return select_columns(
        lasso_fits,
        "city_id",
        "user_type",
        "n_fit",
        "objective",
        "n_nonzero",
        "n_held_out AS n_scored",
        "mse",
        "zero_mse",
    )


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest per user type and return day-ahead forecasts for each station's test period."""
    return _family_forecast(spark, data_dir, FOREST)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees per user type and return day-ahead forecasts for each station's test period."""
    return _family_forecast(spark, data_dir, BOOSTING)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 95% prediction intervals to the boosted-tree forecasts, calibrated on backtest errors per daypart."""
    candidates = _defaults(spark, data_dir, [BOOSTING])
    store = _features(spark, data_dir)
    forecasts = _forecast_by_user_type(candidates, store)
    calibration = calibrate(store, candidates)
    return select_columns(
        with_ranges(forecasts, calibration), *forecasts.columns, *RANGE_COLUMNS
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature group's importance by refitting the lasso and the boosted trees without it."""
    candidates = _defaults(spark, data_dir, [LASSO, BOOSTING])
    return ablate(_features(spark, data_dir), candidates)


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all three model families on three expanding-window folds, scoring on the user count scale."""
    candidates = _defaults(spark, data_dir)
    with backtest_set(_features(spark, data_dir)) as training_set:
        return backtest(training_set, candidates)


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total users for the test period, using the model family with the best backtest score per user type."""
    candidates = _defaults(spark, data_dir)
    store = _features(spark, data_dir)
    selection = select_winners(store, candidates)
    model_columns = {
        "guest_model": text(selection.families[GUEST]),
        "registered_model": text(selection.families[REGISTERED]),
    }
    forecasts = derive(forecast_test_rows(store, selection.winners), **model_columns)
    return select_columns(
        forecasts,
        *SERIES_KEYS,
        "pos",
        "ts",
        *model_columns,
        *COUNT_COLUMNS,
        "target",
        *LAG_COLUMNS,
        *PREDICTIONS
    )


def holdout_city_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the boosted trees' total demand forecast per city against the seasonal naive (previous day) baseline."""
    candidates = _defaults(spark, data_dir, [BOOSTING])
    store = _features(spark, data_dir)
    return score_total(
        forecast_test_rows(store, fit_forecasters(store, candidates)), CITY_KEYS
    )


def tune_models(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folds: int = SEARCH_FOLDS,
    draws: int = SEARCH_DRAWS,
) -> DataFrame:
    """Run a random hyperparameter search with time series cross-validation, and save each family's best model."""
    grids = _grids(spark, data_dir)
    search_fn = partial(random_search, draws=draws)
    return tune(
        _features(spark, data_dir), grids, out or scratch_path(spark), search_fn, folds
    )


def narrow_search_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a coarse-to-fine search, narrowing each family's grid around the best candidates until it converges.

    Returns one row per user type, family, pass and candidate; ``is_settled`` marks the final hyperparameters.
    """
    grids = _grids(spark, data_dir)
    with search_set(_features(spark, data_dir)) as training_set:
        _, search_results = narrowing_search(training_set, grids)
    return search_results


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Backtest the model families, select the best per user type, and score their summed holdout forecast."""
    candidates = _defaults(spark, data_dir, families)
    return evaluate(
        _features(spark, data_dir), candidates, out or scratch_path(spark)
    ).summary()


def evaluate_custom_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    grids: Sequence[Grid] | None = None,
    folds: int = BACKTEST_FOLDS,
    draws: int | None = None,
) -> DataFrame:
    """Tune, backtest, save, reload and score a custom regressor (ridge regression by default).

    ``grids`` holds one entry per user type, with the regressor, its name and the hyperparameter values to search.
    """
    grids = grids or [
        Grid(user_type, "ridge", {"alpha": RIDGE_ALPHAS}, Ridge())
        for user_type in USER_TYPES
    ]
    return assess_family(
        _features(spark, data_dir), grids, out or scratch_path(spark), folds, draws
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retrain the boosted trees with the feed merged in, and promote each only if it outperforms the saved model."""
    raw, feed = (
        read_table(spark, data_dir, name) for name in ("rental_hours", "rental_feed")
    )
    return LiveModels(spark, out or scratch_path(spark)).retrain(
        raw, feed, _defaults(spark, data_dir, [BOOSTING])
    )


def reload_models_predict(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    families: Sequence[str] = (LASSO, BOOSTING),
) -> DataFrame:
    """Save all six models, reload the given families, and check that their predictions match the originals."""
    candidates = _defaults(spark, data_dir)
    store = _features(spark, data_dir)
    original_models = fit_forecasters(store, candidates)
    models_dir = publish_models(spark, original_models, out or scratch_path(spark))
    return compare_reloaded(
        store, original_models, load_forecasters(models_dir, families)
    )


def forecast_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost when models use day-ahead weather forecasts instead of the observed weather."""
    candidates = _defaults(spark, data_dir, [BOOSTING])
    store = _features(spark, data_dir)
    return weather_impact(
        store,
        fit_forecasters(store, candidates),
        read_table(spark, data_dir, "weather_forecasts"),
    )


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save boosted trees, then publish their forecast for each station's next 24 hours."""
    candidates = _defaults(spark, data_dir, [BOOSTING])
    history = History.load(spark, data_dir)
    store = prepare_features(history.series, scratch_path(spark), compact=True)
    models_dir = publish_models(
        spark, fit_forecasters(store, candidates), scratch_path(spark)
    )
    weather = read_table(spark, data_dir, "weather_forecasts")
    return publish_day_ahead(
        history.cleaned,
        weather,
        Scorer.load(store, models_dir),
        out or scratch_path(spark),
    ).read()


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Run CSV ingestion, tuning, model selection and holdout scoring, resuming any interrupted run."""
    uploads = ensure_min_parallelism(read_table(spark, data_dir, "rental_files"))
    return ForecastProject(spark, out or scratch_path(spark)).run(
        uploads, _grids(spark, data_dir), families
    )
