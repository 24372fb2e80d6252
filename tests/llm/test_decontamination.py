"""Tests for benchmark overlap against reference SQL and for removing contaminated spans or documents."""

import numpy as np
import pytest

from hourcast.frames import create_local_df
from hourcast.llm.decontamination import cut_contaminated_spans, drop_contaminated
from hourcast.llm.hash_filter import HashFilter
from hourcast.llm.plain_sql import BENCHMARK_OVERLAP
from hourcast.llm.queries import benchmark_overlap
from hourcast.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    run_statement,
    write_corpus,
)
from tests.support import assert_same_rows, column, setting

QUESTION = "Which river flows north through the old desert city before it meets the sea"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Two words"),
    (None, "unnamed item"),
    (3, None),
    (4, "?!"),
    (5, "École 雨"),
]
BENCHMARK = [
    {"item_id": item_id, "text": text}
    for item_id, text in [*ITEMS, ITEMS[0], (6, "desert city")]
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    words = QUESTION.split()
    texts = [
        f"{generate_prose(1)} {QUESTION.upper().replace(' ', ' -- ')}? {generate_prose(2)} {QUESTION}",
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[2:12]),
        "an unnamed item, École 雨, école 雨, two_words",
        f"{generate_prose(3, 3000)} {QUESTION}",
    ]
    rows = make_document_rows([*EDGE_CASE_TEXTS, *texts, *[texts[0]] * 8])
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=rows, benchmark=BENCHMARK
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_overlap_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_statement(data_dir, BENCHMARK_OVERLAP)
    assert True in expected["contaminated"].to_pylist()
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)


def test_overlap_is_unchanged_when_benchmark_exceeds_broadcast_limit(spark, odd_dir):
    with setting(spark, MAX_BROADCAST_BYTES, 0), setting(spark, MAX_GROUP_ROWS, 2):
        assert_same_rows(
            benchmark_overlap(spark, odd_dir), run_statement(odd_dir, BENCHMARK_OVERLAP)
        )


def test_overlap_ignores_hash_filter_false_positives(spark, odd_dir, monkeypatch):
    match_all_filter = HashFilter(np.full(4, -1))
    monkeypatch.setattr(HashFilter, "of", lambda df: match_all_filter)
    assert_same_rows(
        benchmark_overlap(spark, odd_dir), run_statement(odd_dir, BENCHMARK_OVERLAP)
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_local_df(
        spark, BENCHMARK, {"item_id": "bigint", "text": "string"}
    )
    filler = "ka ri to " * 300_000
    docs_df = make_documents_df(
        spark, [f"Été: {QUESTION}? Nile. TWO, words!", "clean", None, filler + QUESTION]
    )
    assert column(drop_contaminated(docs_df, benchmark_df), "text", "doc_id") == [
        "clean",
        None,
    ]
    cleaned_texts = column(
        cut_contaminated_spans(docs_df, benchmark_df, gap="\n"), "text", "doc_id"
    )
    assert cleaned_texts == ["Été: \n? Nile. \n!", "clean", None, filler + "\n"]


def test_span_removal_does_not_create_new_overlap(spark):
    benchmark_df = create_local_df(
        spark, BENCHMARK[:3], {"item_id": "bigint", "text": "string"}
    )
    cleaned_df = cut_contaminated_spans(
        make_documents_df(spark, [QUESTION.replace("old", "old two words")]),
        benchmark_df,
    )
    assert column(drop_contaminated(cleaned_df, benchmark_df), "text") == [
        QUESTION.replace("old", "old […]")
    ]
