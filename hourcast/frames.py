"""Helpers for building DataFrames from named Spark SQL expressions.

The library writes scalar logic as SQL strings. Catalyst sees the same expression trees as with the
Column API, but each expression needs one JVM round trip instead of one per operator, which keeps
plans with a hundred columns quick to build.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.schema import Schema, to_ddl

# Maximum number of partial results that one task merges at a time.
MERGE_FAN_IN = 32


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def select_columns(rows: DataFrame, /, *names: str, **columns: str) -> DataFrame:
    """Select the named columns, followed by the aliased expressions."""
    return rows.selectExpr(*names, *_alias_expressions(columns))


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, replacing existing columns of the same name."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def aggregate(
    rows: DataFrame, group_cols: Sequence[str], /, **columns: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the given aggregates."""
    return rows.groupBy(*group_cols).agg(*map(expr, _alias_expressions(columns)))


def record(**fields: str) -> str:
    """Build a SQL struct expression from the given fields."""
    return f"struct({', '.join(_alias_expressions(fields))})"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def unused_name(purpose: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def explode_cases(
    rows: DataFrame, id_cols: Sequence[str], cases: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per case. Unlike ``unpivot``, this preserves partitioning."""
    return rows.selectExpr(
        *id_cols, f"inline(array({', '.join(record(**case) for case in cases)}))"
    )


def repartition_for_compute(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition small but compute-heavy data. An explicit partition count prevents AQE from coalescing it."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage without changing the rows or their partitions.

    Spark fuses wide projections into one method, which the JVM will not JIT-compile if it is too long.
    A no-op coalesce ends the method while still allowing filter pushdown and column pruning.
    """
    return rows.coalesce(1 << 20)


def map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    map_fn: Callable[[pa.Table], Iterable[Mapping]],
    schema: Schema,
) -> DataFrame:
    """Map each group to records on the executors, prepending the group key. Groups must be of bounded size."""
    dtypes = dict(rows.dtypes)
    output_schema = StructType.fromDDL(
        to_ddl({**{name: dtypes[name] for name in group_cols}, **schema})
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_to_group(key, group):
        key_values = {name: value.as_py() for name, value in zip(group_cols, key)}
        return pa.Table.from_pylist(
            [{**key_values, **result} for result in map_fn(group)], arrow_schema
        )

    return rows.groupBy(*group_cols).applyInArrow(apply_to_group, output_schema)


def reduce_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    reduce_fn: Callable[[pa.Table], Mapping],
    schema: Schema,
) -> DataFrame:
    """Reduce each group to a single record using :func:`map_groups`."""
    return map_groups(rows, group_cols, lambda group: [reduce_fn(group)], schema)


def merge_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    num_blocks: int,
    merge_fn: Callable[[pa.Table], Mapping],
    schema: Schema,
) -> DataFrame:
    """Tree-reduce partial results, indexed by ``block``, until each group has at most ``MERGE_FAN_IN``."""
    while num_blocks > MERGE_FAN_IN:
        df = reduce_groups(
            derive(df, parent=f"block div {MERGE_FAN_IN}"),
            [*group_cols, "parent"],
            merge_fn,
            schema,
        )
        df = df.withColumnRenamed("parent", "block")
        num_blocks = math.ceil(num_blocks / MERGE_FAN_IN)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small local DataFrame, such as a list of scores, that Spark can plan without launching a task."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Spark recomputes partitions lost with an executor."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until the context exits, then also clean up its upstream shuffle files.

    Otherwise Spark retains the shuffle files until the driver's next garbage collection.
    """
    with cached(rows):
        rows.count()
        lineage = rows.select().rdd
        # Spark only traverses RDD dependencies that have already been resolved.
        lineage.getNumPartitions()
        yield rows
    lineage.cleanShuffleDependencies(blocking=True)
