"""Run each streaming job until all available input is processed, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.models.grids import BOOSTING, default_candidates, read_grids
from hourcast.models.training import fit_forecasters
from hourcast.plans.history import History
from hourcast.plans.preprocess import prepare_features
from hourcast.plans.tune import publish_models
from hourcast.sources.scratch import scratch_path
from hourcast.sources.tables import read_table, stream_table
from hourcast.streaming import feed
from hourcast.streaming.job import StreamingJob
from hourcast.streaming.scoring import LiveForecasts


def _process_available_feed(
    job: type[StreamingJob], spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    return job(spark, out or scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "rental_feed")
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate and clean incoming reports, and append each message to a table exactly once."""
    return _process_available_feed(feed.FeedIngest, spark, data_dir, out)


def stream_latest_hours(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the latest report per station and hour, handling out-of-order corrections."""
    return _process_available_feed(feed.LatestHours, spark, data_dir, out)


def stream_daily_demand(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain daily demand and reporting coverage per city, with corrections superseding earlier reports."""
    return _process_available_feed(feed.DailyDemand, spark, data_dir, out)


def stream_seasonal_profile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each city's demand profile by weekday and hour."""
    return _process_available_feed(feed.SeasonalProfile, spark, data_dir, out)


def stream_clean_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a gap-filled hourly series per station, updating filled hours when late reports arrive."""
    return _process_available_feed(feed.CleanSeries, spark, data_dir, out)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor the seasonal naive (same hour, previous day) forecast error of total demand, per city and date."""
    return _process_available_feed(feed.ForecastErrors, spark, data_dir, out)


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh each station's day-ahead forecast whenever a newer weather forecast arrives.

    The first run trains and saves boosted trees; later runs with the same output directory reuse them.
    """
    root = out or scratch_path(spark)
    if not LiveForecasts.is_set_up(spark, root):
        candidates = default_candidates(
            read_grids(read_table(spark, data_dir, "search_grids")), [BOOSTING]
        )
        history = History.load(spark, data_dir)
        store = prepare_features(history.series, f"{root}/features", compact=True)
        models_dir = publish_models(
            spark, fit_forecasters(store, candidates), f"{root}/models"
        )
        LiveForecasts.set_up(root, history.cleaned, store, models_dir)
    return LiveForecasts(spark, root).catch_up(
        stream_table(spark, data_dir, "weather_forecasts")
    )
