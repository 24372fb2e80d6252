"""Baseline forecasts and metrics used to benchmark the trained models."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import select_columns
from hourcast.operators.baselines import (
    backtest_baselines,
    forecast_holdout,
    score_best_baselines,
)
from hourcast.operators.scoring import (
    PREDICTIONS,
    measure_error_cancellation,
    rank_models,
    score_forecasts,
    summarize_total_errors,
)
from hourcast.plans.history import History
from hourcast.schema import CITY_KEYS, COUNT_COLUMNS, SERIES_KEYS
from hourcast.sources.reports import write_csv_report
from hourcast.sources.scratch import materialize, scratch_path
from hourcast.sources.versions import CommitLog


def _load_holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return History.load(spark, data_dir).labelled.apply(forecast_holdout)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with a daily seasonal naive baseline, with and without the slot's typical change."""
    return select_columns(
        _load_holdout_forecasts(spark, data_dir),
        *SERIES_KEYS,
        "model",
        "pos",
        "ts",
        *COUNT_COLUMNS,
        "target",
        *PREDICTIONS
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baselines per station: R-squared, RMSE, mean demand and RMSE relative to mean demand."""
    return score_forecasts(
        _load_holdout_forecasts(spark, data_dir), [*SERIES_KEYS, "model"]
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baselines on three expanding-window folds of the training data, per city and user type."""
    return backtest_baselines(History.load(spark, data_dir).labelled, CITY_KEYS)


def rank_baselines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank the baselines per city and user type by their mean fold scores, and write the ranking as CSV."""
    ranking = materialize(
        rank_models(baseline_backtest(spark, data_dir), [*CITY_KEYS, "user_type"])
    )
    with CommitLog(spark, out or scratch_path(spark)).publish() as folder:
        write_csv_report(ranking, folder, *CITY_KEYS, "user_type", "model_rank")
    return ranking


def best_baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the total demand forecast on the holdout set, using the best baseline per city and user type."""
    return score_best_baselines(History.load(spark, data_dir).labelled, CITY_KEYS)


def error_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether guest and registered errors offset each other, as they would if guests were signing up."""
    return measure_error_cancellation(
        _load_holdout_forecasts(spark, data_dir), [*CITY_KEYS, "model"]
    )


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise total demand forecast errors by model, weekday, daypart and weather condition."""
    return summarize_total_errors(
        _load_holdout_forecasts(spark, data_dir),
        ["model", "weekday", "daypart", "weather"],
    )
