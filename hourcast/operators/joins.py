"""Broadcast and salted joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from hourcast.frames import create_local_df, unused_name
from hourcast.settings import max_broadcast_bytes, max_group_rows

# Only the N most frequent keys can be salted. Any other key has at most 1/N of the rows, which one task can handle.
_MAX_SKEWED_KEYS = 100_000


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's JSON-serialized size is within the session's broadcast limit."""
    size_bytes = table.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= max_broadcast_bytes(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough, to avoid shuffling the other side of a join."""
    return broadcast(table) if fits_broadcast(table) else table


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a table that has few rows per key, salting skewed keys to spread them across tasks.

    The salt is derived from the input partition ID, so even identical rows are distributed, and a
    retried task assigns the same salts.
    """
    spark = rows.sparkSession
    max_rows = max_group_rows(rows.sparkSession)
    hash_col, num_salts_col, salt_col = map(unused_name, ("key", "ways", "salt"))
    key_counts = rows.groupBy(xxhash64(*on).alias(hash_col)).count()
    skewed_keys = (
        key_counts.filter(col("count") > max_rows)
        .orderBy(desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .collect()
    )
    if not skewed_keys:
        return rows.join(table, list(on), how)
    records = [
        {hash_col: key_hash, num_salts_col: math.ceil(count / max_rows)}
        for key_hash, count in skewed_keys
    ]
    salt_counts = broadcast(
        create_local_df(spark, records, {hash_col: "bigint", num_salts_col: "int"})
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn(hash_col, xxhash64(*on)).join(
            salt_counts, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, expr(salt_expr)).drop(
            hash_col, num_salts_col
        )

    salted_rows = add_salt(
        rows, f"pmod(spark_partition_id(), coalesce({num_salts_col}, 1))"
    )
    replicated_table = add_salt(
        table, f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))"
    )
    return salted_rows.join(replicated_table, [*on, salt_col], how).drop(salt_col)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the table is small enough, otherwise fall back to :func:`salted_join`."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)
