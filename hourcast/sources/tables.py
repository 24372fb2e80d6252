"""Parquet table I/O. Inputs are files or folders named ``<table>.parquet`` in a single data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourcast.schema import SERIES_KEYS, TABLE_SCHEMAS, enforce_schema, to_ddl
from hourcast.sources.files import Location

_SERIES_CONDITION: ContextVar[str | None] = ContextVar("series_condition", default=None)


@contextmanager
def only_series(condition: str | None) -> Iterator[None]:
    """Filter table reads within the block by a predicate on ``city_id`` and ``station_id``.

    Unlike a filter on a query's result, this also applies to the scans that compute group sizes and fit models.
    """
    token = _SERIES_CONDITION.set(condition)
    try:
        yield
    finally:
        _SERIES_CONDITION.reset(token)


def _apply_series_filter(df: DataFrame) -> DataFrame:
    condition = _SERIES_CONDITION.get()
    return (
        df.filter(condition)
        if condition and set(SERIES_KEYS) <= set(df.columns)
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return _apply_series_filter(
        enforce_schema(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name], name
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files in its folder."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so a single file is passed as a glob.
    return _apply_series_filter(
        reader.parquet(
            f"{data_dir}/{{{name}.parquet}}" if location.is_file() else location.path
        )
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Call before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df
