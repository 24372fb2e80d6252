"""Build sorted shards of nearly equal byte size with histogram sort: find exact splitters, then shuffle once."""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, length, lit, row_number, struct, xxhash64

from hourcast.frames import unused_name
from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.splitters import SplitTarget, KeyHistogram, Splitter, sort_key
from hourcast.llm.tasks import map_texts, broadcast_model

# Extra bytes per record for the length prefix.
RECORD_OVERHEAD = 8


def shuffled_order(
    seed: int = 0, key: str = "doc_id", text: str = "text"
) -> list[Column]:
    """Return sort columns for a pseudo-random order that spreads out duplicate texts."""
    return [xxhash64(lit(seed), named(key), named(text)), named(key).cast("string")]


def content_order(text: str = "text") -> list[Column]:
    """Return sort columns for a pseudo-random order that keeps duplicate texts adjacent.

    Duplicates are split across a boundary only if their total size exceeds the tolerance.
    """
    return [xxhash64(utf8(text))]


def _plan_parts(
    histogram: KeyHistogram, num_shards: int, tolerance: float, part_bytes: int
) -> dict[str, tuple]:
    """Map each partition's lower-bound key to its partition ID, shard and first slot."""
    shard_size = histogram.weight / num_shards
    partitions_per_shard = max(math.ceil(shard_size / part_bytes), 1)
    partition_size = shard_size / partitions_per_shard
    targets = [
        SplitTarget(
            partition_size * i,
            (
                partition_size / 4
                if i % partitions_per_shard
                else tolerance * shard_size / 2
            ),
        )
        for i in range(1, num_shards * partitions_per_shard)
    ]
    starts = [Splitter("", 0, 0), *histogram.splitters(targets)]
    shard_starts = sorted(starts[::partitions_per_shard])
    partitions = {}
    for partition_id, start in enumerate(sorted(set(starts))):
        shard = bisect_right(shard_starts, start) - 1
        partitions[start.key] = (
            partition_id,
            shard,
            start.rows_below - shard_starts[shard].rows_below,
        )
    return partitions


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column] | None = None,
    tolerance: float = 0.01,
    part_bytes: int = 512 << 20,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add each row's ``size`` in bytes, ``shard`` and ``slot`` (its zero-based position within the shard).

    Shards and slots follow ``order_by``, which defaults to :func:`shuffled_order`. Ties are broken by a hash of
    the text and the ``key`` column, if present, so skewed sort values are spread over adjacent shards.
    Each shard's size is within ``tolerance`` of the mean unless a row or its duplicates span a shard boundary,
    because duplicate rows stay in consecutive slots. Small inputs may leave some shards empty. Null texts are
    sized as empty strings.

    Each shard is sorted in partitions of about ``part_bytes``, one per task. The histogram provides each
    partition's row offset, so slots are contiguous even though no task processes a whole shard.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    tie_break = xxhash64(named(text), *([named(key)] if key in docs.columns else []))
    sort_expr = sort_key(
        docs, [*order_by, tie_break] if order_by else shuffled_order(key=key, text=text)
    )
    row_bytes = length(utf8(text)).cast("bigint") + RECORD_OVERHEAD
    partitions = _plan_parts(
        KeyHistogram(docs, sort_expr, row_bytes), num_shards, tolerance, part_bytes
    )
    broadcast_plan = broadcast_model(
        docs.sparkSession,
        ([start.encode() for start in partitions], list(partitions.values())),
    )

    def assign_partitions(row_keys: list[bytes]) -> list[tuple]:
        starts, assignments = broadcast_plan.value
        return [assignments[bisect_right(starts, row_key) - 1] for row_key in row_keys]

    sort_col, size_col, assignment_col, partition_col = map(
        unused_name, ("rank", "size", "place", "part")
    )
    assigned = docs.withColumns({sort_col: sort_expr, size_col: row_bytes})
    assigned = assigned.withColumn(
        assignment_col,
        map_texts(
            assign_partitions, "part int, shard int, first_slot bigint", utf8(sort_col)
        ),
    )
    repartitioned = assigned.withColumn(
        partition_col, col(assignment_col)["part"]
    ).repartitionById(len(partitions), partition_col)
    slot = (
        col(assignment_col)["first_slot"]
        + row_number().over(Window.partitionBy(partition_col).orderBy(sort_col))
        - 1
    )
    fields = struct(
        col(size_col).alias("size"),
        col(assignment_col)["shard"].alias("shard"),
        slot.alias("slot"),
    )
    return with_struct_fields(repartitioned, fields).drop(
        sort_col, size_col, assignment_col, partition_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory per shard, with rows sorted across files in name order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
