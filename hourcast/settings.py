"""Session settings for tuning parallelism and storage. None of them affects results."""

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.hourcast.maxGroupRows"
TASK_ROWS = "spark.hourcast.taskRows"
FIT_ROWS_PER_CORE = "spark.hourcast.fitRowsPerCore"
MAX_BROADCAST_BYTES = "spark.hourcast.maxBroadcastBytes"
CONCURRENT_JOBS = "spark.hourcast.concurrentJobs"
PARTITION_DAYS = "spark.hourcast.partitionDays"
SERIES_BUCKETS = "spark.hourcast.seriesBuckets"
KEEP_VERSIONS = "spark.hourcast.keepVersions"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task. Defaults to about 23 years of hourly data."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target rows per task for unsplit groups, including rows that may be added later."""
    return int(spark.conf.get(TASK_ROWS, "400000"))


def fit_rows_per_core(spark: SparkSession) -> int:
    """Return the per-core limit on total training rows across concurrent model fits."""
    return int(spark.conf.get(FIT_ROWS_PER_CORE, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size threshold for lookup tables. Defaults to 32 MB."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the number of independent model fits or writes to submit concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS, "8"))


def partition_days(spark: SparkSession) -> int:
    """Return the days per partition for a new table. The default ranges from 1 on a large cluster to 28 on a laptop."""
    default_days = min(max(256 // spark.sparkContext.defaultParallelism, 1), 28)
    return int(spark.conf.get(PARTITION_DAYS, str(default_days)))


def series_buckets(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the number of hash buckets for a new table partitioned by series.

    More buckets mean larger commit records but smaller updates, so the default scales with the
    square root of the row count. If the row count is unknown, the default is one bucket per core.
    """
    default_buckets = (
        spark.sparkContext.defaultParallelism
        if n_rows is None
        else math.isqrt(n_rows // 500) + 1
    )
    return int(spark.conf.get(SERIES_BUCKETS, str(default_buckets)))


def keep_versions(spark: SparkSession) -> float:
    """Return how many versions of its own output a running job retains: all by default, and at least two."""
    return max(float(spark.conf.get(KEEP_VERSIONS, "inf")), 2)
