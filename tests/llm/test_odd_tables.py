"""Tests that every operator handles nulls, duplicate rows, column name collisions and empty tables."""

import pytest
from pyspark.sql.functions import col, lit, when

from hourcast.concurrency import map_concurrently
from hourcast.llm import bpe
from hourcast.llm.compression import fit_floors, judge_quality
from hourcast.llm.decontamination import cut_contaminated_spans, find_contamination
from hourcast.llm.importance import fit_importance, gumbel_top_k, weigh
from hourcast.llm.language import fit_languages, identify_language
from hourcast.llm.personal_data import find_personal_data
from hourcast.llm.sharding import assign_shards
from hourcast.llm.simhash import near_duplicate_groups
from hourcast.llm.toxicity import fit_toxicity, score_toxicity
from hourcast.llm.url_lists import classify_captures
from hourcast.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

CLASHING_COLUMNS = """score size shard slot spans kept verdict rule label key weight hash count member first fingerprint
    n_words token_ids log_weight selected Lang_Pred row content at level a.b c`d""".split()

URL_ENTRY_EXPRESSIONS = [
    "source AS list_name",
    "url AS rule",
    "'block' AS action",
    "fetched_at AS dated_at",
]

OPERATORS = {
    "personal data": find_personal_data,
    "near duplicates": near_duplicate_groups,
    "url lists": lambda df: classify_captures(
        df, df.selectExpr(*URL_ENTRY_EXPRESSIONS)
    ),
    "language": lambda df: identify_language(
        df, fit_languages(df, sample_bytes=1 << 16)
    ),
    "toxicity": lambda df: score_toxicity(
        df, fit_toxicity(df, sample_bytes=1 << 16, folds=2)
    ),
    "contamination": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "source AS text")
    ),
    "cut spans": lambda df: cut_contaminated_spans(
        df, df.selectExpr("doc_id AS item_id", "source AS text")
    ),
    "shards": lambda df: assign_shards(df, 3),
    "importance": lambda df: gumbel_top_k(
        weigh(df, fit_importance(df, df.filter("toxic = 0"))), 3
    ),
    "tokens": lambda df: bpe.encode_and_decode(df, bpe.Codec.from_file()),
    "compression": lambda df: judge_quality(df, fit_floors(df)),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_prose(1), f"{generate_prose(2, 500)} " * 600]
    ).selectExpr(
        "*",
        "int(doc_id % 2) AS toxic",
        "'http://h' || doc_id || '.test' AS url",
        "DATE '2024-01-01' AS fetched_at",
    )
    nulls_df = docs_df.select(
        *(when(lit(False), col(name)).alias(name) for name in docs_df.columns)
    ).limit(2)
    combined_df = docs_df.unionByName(docs_df.filter("doc_id < 5")).unionByName(
        nulls_df
    )
    return materialize(
        combined_df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})
    )


@pytest.fixture(scope="module")
def results(spark, odd):
    input_dfs = [odd, materialize(odd.limit(0))]
    outputs = map_concurrently(
        spark,
        lambda operator: [operator(df).toArrow() for df in input_dfs],
        OPERATORS.values(),
    )
    return dict(zip(OPERATORS, outputs))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_returns_same_schema_for_empty_input(
    odd, results, name
):
    full, empty = results[name]
    assert (len(full), len(empty)) == (odd.count(), 0)
    assert (empty.schema.names, empty.schema.types) == (
        full.schema.names,
        full.schema.types,
    )
    assert len({column.lower() for column in full.column_names}) == full.num_columns


@pytest.mark.parametrize("name", sorted(set(OPERATORS) - {"near duplicates"}))
def test_input_columns_pass_through_unless_overwritten_by_output(results, name):
    overwritten_columns = {
        "personal data": {"spans"},
        "url lists": {"verdict", "kept", "rule"},
        "language": {"Lang_Pred", "score"},
        "toxicity": {"score"},
        "contamination": {"n_words"},
        "shards": {"size", "shard", "slot"},
        "importance": {"log_weight", "selected"},
        "tokens": {"token_ids"},
        "compression": {"n_words", "kept"},
    }
    (row,) = results[name][0].slice(0, 1).to_pylist()
    assert {
        column for column in CLASHING_COLUMNS if row.get(column) != "mine"
    } == overwritten_columns.get(name, set())
