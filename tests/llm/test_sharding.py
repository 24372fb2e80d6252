"""Test range splitters against a full sort, and shard balance, ordering and numbering."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from hourcast.frames import create_local_df
from hourcast.llm.queries import balanced_shards
from hourcast.llm.sharding import assign_shards, write_shards
from hourcast.llm.splitters import SplitTarget, KeyHistogram, sort_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import to_records


def shard_sizes(rows: list[dict]) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in group) == list(range(len(group)))
        for group in rows_by_shard.values()
    )
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in sorted(rows_by_shard)
    ]


def test_sort_keys_preserve_ordering_and_splitter_counts_are_exact(spark):
    rng = random.Random(2)
    names = [None, "", "a", "a\x00", "ab", "é", "p" * 90 + "1", "p" * 90 + "2"]
    numbers = [None, -(2**63), -1, 0, 2**63 - 1]
    rows = [
        {"name": rng.choice(names), "n": rng.choice(numbers), "w": rng.randrange(1, 9)}
        for _ in range(400)
    ]
    df = create_local_df(spark, rows, {"name": "string", "n": "bigint", "w": "int"})
    key = sort_key(df, [col("name"), col("n")])
    sorted_rows = to_records(df.withColumn("key", key), "key")
    sort_values = [
        (
            row["name"] is not None,
            row["name"] or "",
            row["n"] is not None,
            row["n"] or 0,
        )
        for row in sorted_rows
    ]
    assert sort_values == sorted(sort_values)

    histogram = KeyHistogram(df, key, col("w"))
    cumulative_weights = {
        sum(row["w"] for row in sorted_rows if row["key"] <= boundary["key"])
        for boundary in sorted_rows
    } | {0}
    targets = [SplitTarget(histogram.weight * step / 7, 0) for step in range(8)]
    for target, splitter in zip(targets, histogram.splitters(targets), strict=True):
        weights_below = [row["w"] for row in sorted_rows if row["key"] < splitter.key]
        assert (splitter.weight_below, splitter.rows_below) == (
            sum(weights_below),
            len(weights_below),
        )
        assert abs(sum(weights_below) - target.weight) == min(
            abs(weight - target.weight) for weight in cumulative_weights
        )


def test_shards_are_balanced_with_many_duplicate_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(f"{i} {generate_prose(i, 3)}" for i in range(16_000)),
        *["copy"] * 8_000,
    ]
    rows = to_records(
        balanced_shards(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        ),
        "doc_id",
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 8, zlib.crc32(data)) for data in encoded_texts
    ]
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx([sum(sizes) / 24] * 24, rel=0.01)


def test_skewed_source_is_split_across_adjacent_shards(spark):
    source_expr = "if(id % 3 = 0, 'hot', 'site' || id % 50) AS source"
    docs = spark.range(2700).selectExpr(
        "id AS page", "if(id % 2 = 0, 'copy', string(id + 1000)) AS text", source_expr
    )
    rows = to_records(
        assign_shards(docs, 9, [col("source")], key="page"), "shard", "slot"
    )
    assert shard_sizes(rows) == pytest.approx([300 * 12] * 9, rel=0.01)
    assert [row["source"] for row in rows] == sorted(row["source"] for row in rows)


def test_multipart_shards_preserve_order_with_single_shuffle(spark, tmp_path, capsys):
    docs = make_documents_df(spark, [generate_prose(i, 5) for i in range(900)])
    sharded_df = assign_shards(docs, 3, [-col("doc_id")], part_bytes=3000)
    rows = to_records(sharded_df, "shard", "slot")
    assert len(shard_sizes(rows)) == 3 and [row["doc_id"] for row in rows] == list(
        range(899, -1, -1)
    )

    sharded_df.select("*").explain("formatted")
    assert len(re.findall(r"\) Exchange", capsys.readouterr().out)) == 1
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 6 and written_ids == list(range(899, -1, -1))


def test_handles_oversized_document_duplicates_and_fewer_rows_than_shards(spark):
    docs = make_documents_df(
        spark,
        ["x" * 2_000_000, "a", "a", "a", None, None],
        doc_id=[1, 2, 2, 2, None, None],
    )
    rows = to_records(assign_shards(docs, 24))
    assert sum(shard_sizes(rows)) == 2_000_003 + 6 * 8
    assert (
        Counter((row["doc_id"], row["shard"]) for row in rows).most_common(1)[0][1] == 3
    )
    assert all(0 <= row["shard"] < 24 for row in rows)


def test_rejects_unsupported_sort_key_type(spark):
    with pytest.raises(TypeError, match="integers or strings"):
        assign_shards(make_documents_df(spark, ["a"]), 2, [lit(0.5)])
