"""Exploratory data analysis: audit and clean historical data, and publish all diagnostic tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hourcast.concurrency import map_concurrently
from hourcast.operators import (
    audits,
    distributions,
    relationships,
    sequences,
    stationarity,
)
from hourcast.operators.cleaning import clip_counts, plan_repairs
from hourcast.plans.history import History
from hourcast.schema import CITY_KEYS, NUMERIC_COLUMNS, SOURCE_SCHEMA
from hourcast.sources.scratch import scratch_scope
from hourcast.sources.tables import write_table
from hourcast.sources.versions import CommitLog


def _table_builders(history: History) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each table. Tables are named after the queries that return the same rows."""
    raw = history.raw
    series = history.series
    cleaned = history.cleaned
    daily = history.daily
    hourly = cleaned.rows()
    slots = cleaned.pipe(relationships.slot_log_demand)
    demand = distributions.count_demand_values(raw, CITY_KEYS)
    return {
        "hourly_rolling_stats": lambda: cleaned.apply(sequences.hourly_rolling),
        "adf_hourly": lambda: cleaned.apply(stationarity.hourly_unit_roots),
        "autocorrelation": lambda: cleaned.apply(sequences.demand_autocorrelation),
        "describe_columns": lambda: distributions.describe(
            raw, CITY_KEYS, NUMERIC_COLUMNS
        ),
        "demand_box_stats": lambda: distributions.demand_boxes(hourly, CITY_KEYS),
        "temperature_box_stats": lambda: distributions.temperature_boxes(
            hourly, CITY_KEYS
        ),
        "weather_pair_distribution": lambda: distributions.compute_pairwise_histograms(
            hourly, CITY_KEYS
        ),
        "temperature_histogram": lambda: distributions.temperature_bins(
            hourly, CITY_KEYS
        ),
        "demand_histogram": lambda: demand.apply(distributions.adaptive_histogram),
        "demand_density": lambda: demand.apply(distributions.kernel_density),
        "feels_like_gap_summary": lambda: distributions.summarize_feels_like_gaps(
            hourly, CITY_KEYS
        ),
        "correlation_matrix": lambda: relationships.correlate_columns(
            clip_counts(raw), CITY_KEYS, NUMERIC_COLUMNS
        ),
        "hour_weekday_means": lambda: relationships.compute_mean_demand(
            hourly, CITY_KEYS, ["weekday", "hr"]
        ),
        "daypart_weather_means": lambda: relationships.compute_mean_demand(
            hourly, CITY_KEYS, ["daypart", "weather"]
        ),
        "wind_effect_means": lambda: relationships.compute_mean_demand(
            hourly, CITY_KEYS, ["wind"]
        ),
        "weather_demand_trends": lambda: relationships.fit_weather_trends(
            hourly, CITY_KEYS
        ),
        "mean_volatility_trend": lambda: slots.apply(relationships.volatility_trends),
        "cleaning_account": lambda: audits.cleaning_account(
            raw, series.apply(plan_repairs)
        ),
        "clean_hourly_series": lambda: hourly,
        "daily_demand": daily.rows,
        "daily_rolling_stats": lambda: daily.apply(sequences.daily_rolling),
        "adf_daily": lambda: daily.apply(stationarity.daily_unit_roots),
        "stationarity_verdicts": lambda: daily.apply(stationarity.judge_stationarity),
        "coverage_distribution": lambda: audits.coverage_shares(
            series.apply(audits.count_daily_reports), CITY_KEYS
        ),
        "null_audit": lambda: audits.count_missing(raw, CITY_KEYS, list(SOURCE_SCHEMA)),
        "negative_audit": lambda: audits.count_negatives(raw),
        "weather_label_repair": lambda: audits.count_labels(raw),
    }


def explore(raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the diagnostic tables, replacing any previous version, and return the stored tables by name.

    The history is shuffled and cleaned once, and the downstream tables are written concurrently.
    """
    spark, history = raw.sparkSession, History(raw)
    with CommitLog(
        spark, root
    ).publish() as output_dir, scratch_scope(), history.series.cached(), history.cleaned.cached():
        builders = _table_builders(history)
        tables = map_concurrently(
            spark,
            lambda name: write_table(builders[name](), (output_dir / name).path),
            builders,
        )
    return dict(zip(builders, tables))
