"""Time series analysis of demand: rollups, volatility, autocorrelation and stationarity."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import (
    anomalies,
    distributions,
    relationships,
    rollups,
    sequences,
    stationarity,
)
from hourcast.plans.history import History
from hourcast.schema import SERIES_KEYS, USER_TYPES
from hourcast.sources.tables import read_table


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's cleaned hours to daily totals, with log values and day-over-day differences."""
    return History.load(spark, data_dir).daily.rows()


def daily_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's daily log demand, to check its range before testing for a trend."""
    return distributions.describe(
        daily_demand(spark, data_dir),
        SERIES_KEYS,
        [user_type.log for user_type in USER_TYPES],
    )


def city_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned station series into one hourly series per city."""
    station_hours = History.load(spark, data_dir).cleaned.pipe(rollups.last_per_hour)
    return rollups.aggregate_city_hours(
        station_hours.rows(),
        read_table(spark, data_dir, "cities"),
        station_hours.n_rows,
    )


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates on which a city's demand is anomalous for the weekday, such as holidays."""
    station_hours = History.load(spark, data_dir).cleaned.pipe(rollups.last_per_hour)
    return anomalies.flag_anomalous_city_days(
        station_hours.apply(anomalies.usual_totals)
    )


def event_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a raw event log into gap-free hourly series of active users, labelled for forecasting."""
    return rollups.count_hourly_active_users(read_table(spark, data_dir, "events"))


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of log demand for each station, weekday and hour."""
    return History.load(spark, data_dir).cleaned.apply(relationships.slot_log_demand)


def attach_slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned hour's log demand with the statistics for its station, weekday and hour."""
    return History.load(spark, data_dir).cleaned.apply(
        relationships.beside_slot_log_demand
    )


def mean_volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether volatility decreases as mean demand increases, per station and daypart."""
    slot_stats = History.load(spark, data_dir).cleaned.pipe(
        relationships.slot_log_demand
    )
    return slot_stats.apply(relationships.volatility_trends)


def daily_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly rolling mean and standard deviation of daily log demand and its differences, to show trend."""
    return History.load(spark, data_dir).daily.apply(sequences.daily_rolling)


def hourly_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of hourly log demand, before and after lag-24 differencing."""
    return History.load(spark, data_dir).cleaned.apply(sequences.hourly_rolling)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each station's log demand at lags up to two days, to motivate lag features."""
    return History.load(spark, data_dir).cleaned.apply(sequences.demand_autocorrelation)


def adf_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF unit root test on each station's hourly log demand and its lag-24 difference."""
    return History.load(spark, data_dir).cleaned.apply(stationarity.hourly_unit_roots)


def adf_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF unit root test on each station's daily log demand and its first difference."""
    return History.load(spark, data_dir).daily.apply(stationarity.daily_unit_roots)


def stationarity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's daily demand as stationary, stationary after differencing, or non-stationary."""
    return History.load(spark, data_dir).daily.apply(stationarity.judge_stationarity)
