"""Data quality checks and cleaning for the raw history."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import select_columns
from hourcast.operators import audits, inspection
from hourcast.operators.cleaning import densify, distinct_reports, plan_repairs
from hourcast.operators.targets import with_calendar
from hourcast.plans.history import History
from hourcast.schema import CITY_KEYS, SERIES_KEYS, SOURCE_SCHEMA, VALUE_COLUMNS


def clean_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each station's history into an hourly series without nulls, duplicates or sparse dates."""
    return History.load(spark, data_dir).cleaned.rows()


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports after clipping negative counts, and count the occurrences of each."""
    return distinct_reports(History.load(spark, data_dir).reports)


def densify_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the deduplicated reports to a complete hourly grid, with null values for missing hours."""
    hourly_grid = (
        History.load(spark, data_dir)
        .series.map(distinct_reports, [*SERIES_KEYS, "day"])
        .apply(densify)
    )
    return select_columns(
        with_calendar(hourly_grid),
        *SERIES_KEYS,
        "ts",
        "rental_date",
        "hr",
        *VALUE_COLUMNS,
        "is_gap"
    )


def weather_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw weather label to its normalized value, with frequencies before and after."""
    return audits.count_labels(History.load(spark, data_dir).raw)


def conflicting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with conflicting reports. The extra rows shift every row-based lag that spans them."""
    return History.load(spark, data_dir).series.apply(audits.find_conflicts)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's outages, with their duration in hours and full calendar days."""
    return audits.find_outages(History.load(spark, data_dir).reports)


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's reports per date, and flag the sparse dates that cleaning drops."""
    return History.load(spark, data_dir).series.apply(audits.count_daily_reports)


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of station-day coverage per city, to show the data lost by dropping sparse dates."""
    return audits.coverage_shares(daily_row_counts(spark, data_dir), CITY_KEYS)


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each cleaned column was forward-filled, and how stale the filled values are."""
    return (
        History.load(spark, data_dir)
        .series.pipe(plan_repairs)
        .apply(audits.count_fills)
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the present and missing values of every source column, per city."""
    return audits.count_missing(
        History.load(spark, data_dir).raw, CITY_KEYS, list(SOURCE_SCHEMA)
    )


def negative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and minimum value of negative user counts per station."""
    return audits.count_negatives(History.load(spark, data_dir).raw)


def negative_hours_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative counts with their adjacent hours, to distinguish sudden drops from low-demand periods."""
    return inspection.find_negative_counts_with_context(
        History.load(spark, data_dir).reports
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's row count, time range, and maximum temperature and pollution."""
    return audits.series_extents(History.load(spark, data_dir).reports)


def preview_rows(
    spark: SparkSession, data_dir: str, offset: int = 45, size: int = 55
) -> DataFrame:
    """Return one page of each city's raw reports in time order."""
    return inspection.paginate_reports(
        History.load(spark, data_dir).reports, offset, size
    )


def inspect_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's raw reports for the dates with the most and the fewest rows."""
    return History.load(spark, data_dir).series.apply(inspection.extreme_days)
