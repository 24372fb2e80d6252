"""Ingest reports from uploads and the feed, and export snapshots."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.validation import count_verdicts, get_invalid_rows
from hourcast.plans.ingest import UploadStore
from hourcast.plans.upkeep import StoredCleanSeries, StoredHistory
from hourcast.sources.scratch import scratch_path
from hourcast.sources.snapshot import read_snapshot, write_snapshot
from hourcast.sources.tables import read_table, ensure_min_parallelism
from hourcast.sources.uploads import audit_files
from hourcast.sources.versions import CommitLog


def ingest_rental_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse uploaded CSV files by header name into a typed hourly table, quarantining invalid files and lines.

    Returns one row per accepted line, with its values unchanged.
    """
    store = UploadStore(spark, out or scratch_path(spark))
    store.load(ensure_min_parallelism(read_table(spark, data_dir, "rental_files")))
    return store.accepted()


def file_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity, line rejection reasons and duplicates for each uploaded file."""
    return audit_files(
        ensure_min_parallelism(read_table(spark, data_dir, "rental_files"))
    )


def validate_rental_hours(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each raw row's date and hour, quarantine invalid rows, and count the results per station."""
    raw = read_table(spark, data_dir, "rental_hours")
    with CommitLog(spark, out or scratch_path(spark)).publish() as quarantine_dir:
        get_invalid_rows(raw).write.parquet(quarantine_dir.path)
    return count_verdicts(raw)


def export_raw_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the raw history as CSV with the source column headers, then read it back and return it."""
    root = out or scratch_path(spark)
    write_snapshot(
        ensure_min_parallelism(read_table(spark, data_dir, "rental_hours")), root
    )
    return read_snapshot(spark, root)


def upsert_rental_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected reports into the stored history. The upsert is idempotent."""
    history = StoredHistory(spark, out or scratch_path(spark))
    history.seed(read_table(spark, data_dir, "rental_hours"))
    history.merge(read_table(spark, data_dir, "rental_feed"))
    return history.read()


def refresh_clean_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the cleaned history, merge the feed, and incrementally refresh only the affected stations."""
    root = out or scratch_path(spark)
    history = StoredHistory(spark, root)
    clean_series = StoredCleanSeries(spark, f"{root}/cleaned")
    history.seed(read_table(spark, data_dir, "rental_hours"))
    clean_series.refresh(history)
    history.merge(read_table(spark, data_dir, "rental_feed"))
    clean_series.refresh(history)
    return clean_series.read()
