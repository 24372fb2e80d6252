"""Exploratory analysis of per-city distributions and of calendar and weather effects on demand."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import distributions, relationships
from hourcast.operators.approximate import sketch_columns, sketch_profile
from hourcast.operators.bootstrap import bootstrap_demand
from hourcast.operators.cleaning import clip_counts
from hourcast.plans.explore import explore
from hourcast.plans.history import History
from hourcast.schema import CITY_KEYS, NUMERIC_COLUMNS
from hourcast.sources.scratch import scratch_path
from hourcast.sources.tables import read_table, ensure_min_parallelism


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_hours")


def _load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return History.load(spark, data_dir).cleaned.rows()


def explore_demand(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all exploratory analysis tables and return a row count reconciliation per city.

    Clean rows equal raw rows minus invalid, duplicate, sparse-date and incomplete rows, plus gap-filled hours.
    """
    return explore(_load_raw(spark, data_dir), out or scratch_path(spark))[
        "cleaning_account"
    ]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every raw numeric column per city: count, mean, standard deviation, min, max and exact quartiles."""
    return distributions.describe(
        _load_raw(spark, data_dir), CITY_KEYS, NUMERIC_COLUMNS
    )


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the whole raw table in one pass, with approximate quartiles and distinct counts."""
    return sketch_columns(
        ensure_min_parallelism(_load_raw(spark, data_dir)), NUMERIC_COLUMNS
    )


def approx_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate city-level demand quartiles by weekday and hour, within a rank error of 1%."""
    return sketch_profile(
        History(ensure_min_parallelism(_load_raw(spark, data_dir))).reports, CITY_KEYS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the hour, weather variables and both clipped counts, per city."""
    return relationships.correlate_columns(
        clip_counts(ensure_min_parallelism(_load_raw(spark, data_dir))),
        CITY_KEYS,
        NUMERIC_COLUMNS,
    )


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and log demand per city, to show the right skew that the log transform removes."""
    return distributions.count_demand_values(
        _load_raw(spark, data_dir), CITY_KEYS
    ).apply(distributions.adaptive_histogram)


def demand_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of raw and log demand per city and user type."""
    return distributions.count_demand_values(
        _load_raw(spark, data_dir), CITY_KEYS
    ).apply(distributions.kernel_density)


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of cleaned temperatures per city, to check whether the high readings are outliers."""
    return distributions.temperature_bins(_load_cleaned(spark, data_dir), CITY_KEYS)


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of demand by month, weekday and hour, per city and user type."""
    return distributions.demand_boxes(_load_cleaned(spark, data_dir), CITY_KEYS)


def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of temperature by weather and month, to show what coincides with cold hours."""
    return distributions.temperature_boxes(_load_cleaned(spark, data_dir), CITY_KEYS)


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-hours whose demand is outside the IQR fences for their city and hour of day."""
    return distributions.find_outlier_hours(_load_cleaned(spark, data_dir), CITY_KEYS)


def feels_like_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weather in hours with a large gap between feels-like and measured temperature against other hours."""
    return distributions.summarize_feels_like_gaps(
        _load_cleaned(spark, data_dir), CITY_KEYS
    )


def weather_pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of weather variables, per city and feels-like gap category."""
    return distributions.compute_pairwise_histograms(
        _load_cleaned(spark, data_dir), CITY_KEYS
    )


def weather_measure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each weather variable, per city and feels-like gap category."""
    return distributions.estimate_measure_densities(
        _load_cleaned(spark, data_dir), CITY_KEYS
    )


def hour_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by city, weekday and hour, with 95% confidence intervals."""
    return relationships.compute_mean_demand(
        _load_cleaned(spark, data_dir), CITY_KEYS, ["weekday", "hr"]
    )


def daypart_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by city, daypart and weather condition, with 95% confidence intervals."""
    return relationships.compute_mean_demand(
        _load_cleaned(spark, data_dir), CITY_KEYS, ["daypart", "weather"]
    )


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for mean demand by daypart and weather, without assuming normality."""
    return bootstrap_demand(
        _load_cleaned(spark, data_dir), CITY_KEYS, ["daypart", "weather"]
    )


def wind_effect_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean demand in calm and windy hours, with 95% confidence intervals."""
    return relationships.compute_mean_demand(
        _load_cleaned(spark, data_dir), CITY_KEYS, ["wind"]
    )


def weather_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of demand on each weather variable, overall and by daypart."""
    return relationships.fit_weather_trends(_load_cleaned(spark, data_dir), CITY_KEYS)


def weather_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression line and 95% confidence band of demand on each weather variable, for plotting."""
    return relationships.compute_trend_bands(_load_cleaned(spark, data_dir), CITY_KEYS)
