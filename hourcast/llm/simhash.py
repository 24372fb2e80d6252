"""Detect near-duplicate documents with SimHash (Charikar 2002) and the pigeonring filter (Qin and Xiao 2018).

A fingerprint's bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``k`` consecutive segments has at most ``k * d / m``
differing bits. Chains that must match exactly form the bucket key, longer chains prune candidate pairs within
a bucket, and only the remaining pairs get a full Hamming distance check. The filter has no false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from hourcast.frames import aggregate, derive, select_columns, union_all, unused_name
from hourcast.llm.columns import struct_excluding, named, utf8
from hourcast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from hourcast.llm.tasks import chunk_slices, map_texts
from hourcast.operators.joins import salted_join
from hourcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with more distinct fingerprints than this are split again on the bits outside the bucket key.
BUCKET_SIZE = 2048

_BLOCK = 65_535
_BUCKET_KEYS = ["ring", "start", "shared"]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _BLOCK):
        bit_counts += (
            np.unpackbits(hashes[offset : offset + _BLOCK].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: a bigint of the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda texts: [_simhash(data, shingle_words) for data in texts],
        "bigint",
        utf8(text),
    )


def chain_budgets(max_distance: int) -> list[int]:
    """Return the differing bits allowed in chains of 1, 2, ... segments. Using ``2d + 1`` gives long keys cheaply."""
    num_segments = 2 * max_distance + 1
    return [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]


def chain_masks(ring: int, start: int, num_segments: int) -> np.ndarray:
    """Segment the set bits of ``ring`` and return bitmasks for the chains of 1, 2, ... segments from ``start``."""
    bits = [1 << position for position in range(64) if ring >> position & 1]
    masks = [
        sum(bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments])
        for i in range(num_segments)
    ]
    return np.array(list(accumulate(masks[start:] + masks[:start])), np.uint64)


def _link_buckets(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest from each bucket's fingerprint pairs within ``max_distance``."""
    budgets = chain_budgets(max_distance)
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    sizes = buckets["members"].value_lengths().to_numpy()
    remaining_in_bucket = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    )
    starts, chain_ids = np.unique(
        np.column_stack([buckets["ring"], buckets["start"]]),
        axis=0,
        return_inverse=True,
    )
    chain_ids = np.repeat(chain_ids.ravel(), sizes)
    masks = np.column_stack(
        [chain_masks(ring, start, len(budgets)) for ring, start in starts.tolist()]
    )
    filters = [
        (mask, budget)
        for mask, budget in zip(masks, budgets)
        if 0 < budget < max_distance
    ]

    indices = np.arange(len(members))
    left = []
    right = []
    for offset in range(1, sizes.max()):
        candidates = indices = indices[remaining_in_bucket[indices] >= offset]
        diff_bits = members[candidates] ^ members[candidates + offset]
        for mask, budget in filters:
            within_budget = (
                np.bitwise_count(diff_bits & mask[chain_ids[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        left.append(members[matches])
        right.append(members[matches + offset])
    return build_star_edges(
        np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance``.

    Members of an oversized bucket differ only in the bits outside the bucket key, so the same filter is
    applied again to a smaller ring made of those bits.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7; beyond that 64 bits cannot tell texts apart"
        )
    budgets = chain_budgets(max_distance)
    num_segments = len(budgets)
    key_length = budgets.count(0)

    def build_non_key_masks(ring: int) -> str:
        """Return a SQL array with a mask of the ring's non-key bits for each starting segment."""
        key_masks = (
            chain_masks(ring, start, num_segments).view(np.int64)[key_length - 1]
            for start in range(num_segments)
        )
        return (
            f"array({', '.join(f'{ring & ~int(key_mask)}L' for key_mask in key_masks)})"
        )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in chunk_slices(
                batch["members"].value_lengths().to_numpy(), _BLOCK
            ):
                yield _link_buckets(batch[row_slice], max_distance)

    pending, rings, edge_dfs = (
        select_columns(distinct_fingerprints, "fingerprint", ring="-1L"),
        [-1],
        [],
    )
    while rings:
        masks_by_ring = ", ".join(
            f"{ring}L, {build_non_key_masks(ring)}" for ring in rings
        )
        keyed = select_columns(
            pending, "*", f"posexplode(map({masks_by_ring})[ring]) AS (start, open)"
        )
        keyed = derive(keyed, shared="fingerprint & ~open")
        sizes = aggregate(keyed, [*_BUCKET_KEYS, "open"], size="count(*)")
        oversized = materialize(
            sizes.filter(f"size > {bucket_size} AND bit_count(open) >= {num_segments}")
        )
        rings = [row.open for row in oversized.select("open").distinct().collect()]
        if rings:
            keyed = salted_join(keyed, oversized.drop("open"), _BUCKET_KEYS)
            pending = materialize(
                select_columns(
                    keyed.filter("size IS NOT NULL"), "fingerprint", ring="open"
                ).distinct()
            )
            keyed = keyed.filter("size IS NULL")
        buckets = aggregate(
            keyed, _BUCKET_KEYS, members="collect_list(fingerprint)"
        ).filter("size(members) > 1")
        edge_dfs.append(
            buckets.drop("shared").mapInArrow(build_spanning_forests, EDGE_SCHEMA)
        )
    return union_all(edge_dfs)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``first``, the minimum member of the connected component, to ``(member, fingerprint)`` rows.

    Fingerprints are deduplicated first, so exact duplicates add no matching cost.
    """
    deduplicated = materialize(
        aggregate(fingerprints, ["fingerprint"], first="min(member)")
    )
    roots = connected_components(link_fingerprints(deduplicated, max_distance))
    roots = roots.unionByName(
        select_columns(roots, "root", node="root").distinct()
    ).withColumnRenamed("node", "fingerprint")
    min_members = aggregate(
        roots.join(deduplicated, "fingerprint"), ["root"], first="min(first)"
    )
    connected = salted_join(roots, materialize(min_members), ["root"]).drop("root")
    merged = materialize(
        aggregate(
            deduplicated.unionByName(connected), ["fingerprint"], first="min(first)"
        )
    )
    return salted_join(fingerprints, merged, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row its key, its ``fingerprint`` and as ``component_id`` the least key among its near duplicates.

    Nearness is transitive. Null and empty texts have the fingerprint 0 and link like any other. Rows with a
    null key link too; ``component_id`` is null only in a group without any key.
    """
    fingerprints = materialize(
        docs.select(
            named(key).alias("member"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    grouped = group_fingerprints(fingerprints, max_distance)
    return grouped.select(
        col("member").alias(key), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Exactly one row of each group of near duplicates, with all its columns: the one with the least key.

    Null keys rank last, and rows that share a key are told apart by their content. The texts are shuffled once.
    """
    member_col, tie_break_col, rank_col = map(
        unused_name, ("member", "details", "rank")
    )
    row_id = struct(
        named(key).isNull().alias("keyless"),
        named(key).alias("key"),
        xxhash64(named(text)).alias("content"),
    )
    fingerprints = materialize(
        docs.select(
            row_id.alias("member"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    canonical_ids = (
        group_fingerprints(fingerprints, max_distance)
        .filter("member = first")
        .select(to_json("member").alias(member_col))
    )
    keyed = docs.select(
        "*",
        to_json(row_id).alias(member_col),
        to_json(struct_excluding(text)).alias(tie_break_col),
    )
    ranked = keyed.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(member_col).orderBy(tie_break_col)),
    ).drop(tie_break_col)
    # An inner join on a string key reuses the window's shuffle; a struct key would be cast and shuffled again.
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_ids.distinct(), member_col)
        .drop(member_col, rank_col)
    )
