"""Tests for word statistics against reference SQL and for quality filtering by compression ratio."""

import base64
import random
from bisect import bisect_left
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
import zstandard

from hourcast.llm.compression import QualityRules, Stratum, fit_floors, judge_quality
from hourcast.llm.plain_sql import WORD_STATISTICS
from hourcast.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_document_rows,
    make_documents_df,
    generate_prose,
    run_statement,
    write_corpus,
)
from tests.support import assert_same_rows, column, read_rows, to_records


def random_base64(n_bytes: int) -> str:
    return base64.encodebytes(random.Random(0).randbytes(n_bytes)).decode()


@pytest.fixture(scope="module")
def articles() -> list[str]:
    return [generate_prose(i, 100 + i) for i in range(700)]


def test_word_statistics_match_reference_sql(spark, tiny_dir, tmp_path):
    rng = random.Random(4)
    repetitive_texts = [
        " ".join(rng.choices("abA", k=size)) for size in range(0, 120, 3)
    ]
    boundary_texts = [
        "1 2 3 4 5 " * 2 + " ".join(map(str, range(10, 10 + size))) for size in (39, 40)
    ]
    samples = [row["text"] for row in read_rows(tiny_dir, "documents")]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, *samples]
        ),
    )
    expected = run_statement(data_dir, WORD_STATISTICS)
    actual = quality_verdicts(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert not any(row["base_failed"] and row["kept"] for row in actual.to_pylist())


def test_keeps_prose_of_any_length(spark):
    texts = [
        generate_prose(size, size, language)
        for size in (10, 30, 150, 1000, 20_000)
        for language in SYLLABLES
    ]
    assert (
        column(
            judge_quality(
                make_documents_df(spark, [*texts, generate_prose("book", 300_000)])
            ),
            "kept",
        )
        == [True] * 16
    )


def test_low_quality_texts_get_expected_reject_reasons(spark):
    cases = {
        "too_few_words": "just three words",
        "repeated_words": generate_prose(1, 40) * 3,
        "repetitive": "\n".join(
            f"warning: cannot-open-the-connection attempt {n}" for n in range(200)
        ),
        "incompressible": random_base64(6000),
        "repetitive_chunks": generate_prose(2, 1500) + "=" * 4000,
        "incompressible_chunks": generate_prose(3, 1500) + random_base64(3500),
    }
    rows = to_records(judge_quality(make_documents_df(spark, cases.values())), "doc_id")
    assert [row["reject_reason"] for row in rows] == list(cases)
    assert [row["base_failed"] for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    data = cases["incompressible"].encode()
    assert rows[3]["compression_ratio"] == pytest.approx(
        len(zstandard.compress(data, 3)) / len(data), abs=0.001
    )


def test_ratio_bounds_depend_on_text_length():
    lower, upper = QualityRules(bands=((100, 0.5, 1.0), (10_000, 0.1, 0.6))).band(
        [0, 100, 1000, 10**9]
    )
    assert (list(lower), list(upper)) == (
        pytest.approx([0.5, 0.5, 0.3, 0.1]),
        pytest.approx([1, 1, 0.8, 0.6]),
    )


def test_floors_are_derived_from_medians_of_distinct_texts(spark, articles):
    ratios = defaultdict(list)
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    for data in map(str.encode, articles):
        ratios[Stratum.of(data).length_class].append(
            len(compressor.compress(data)) / len(data)
        )

    def weighted_median(pairs: list[tuple]) -> float:
        values, weights = zip(*sorted(pairs))
        return values[bisect_left(list(accumulate(weights)), sum(weights) / 2)]

    def compute_floor(length_class: int) -> float:
        samples = [(ratio, length_class, 1) for ratio in ratios[length_class]]
        for distance in range(1, 124):
            if sum(weight for *_, weight in samples) >= 20:
                break
            for neighbor in (length_class - distance, length_class + distance):
                samples += [
                    (ratio, neighbor, min(Fraction(4, len(ratios[neighbor])), 1))
                    for ratio in ratios[neighbor]
                ]
        median_ratio = weighted_median(
            [(ratio, weight) for ratio, _, weight in samples]
        )
        scaled_mad = 1.4826 * weighted_median(
            [(abs(ratio - median_ratio), weight) for ratio, _, weight in samples]
        )
        median_class = weighted_median(
            [(neighbor, weight) for _, neighbor, weight in samples]
        )
        (class_bound, median_class_bound), _ = QualityRules().band(
            [2 ** (length_class / 4), 2 ** (median_class / 4)]
        )
        return (median_ratio - max(3 * scaled_mad, 0.05 * median_ratio)) * min(
            class_bound / median_class_bound, 1
        )

    raw_floors = [compute_floor(length_class) for length_class in range(124)]
    expected = {
        (1, length_class): min(raw_floors[max(length_class - 1, 0) : length_class + 2])
        for length_class in range(124)
    }
    floors = fit_floors(
        make_documents_df(spark, [*articles, *articles[:3] * 200, None, ""])
    ).floors
    assert floors == pytest.approx(expected, abs=0.005) and all(floors.values())
    assert (
        fit_floors(make_documents_df(spark, articles).repartition(5)).floors == floors
    )


def test_floors_reject_menus_and_keep_prose_despite_spam_and_other_scripts(
    spark, articles
):
    spam = [f"{random_base64(1500)} {i}" for i in range(400)]
    cyrillic_texts = [generate_prose(i, 200, "east") for i in range(10)]
    menus = [
        " | ".join(generate_prose(("menu", size), size).split()) for size in (150, 400)
    ]
    docs_df = make_documents_df(spark, [*menus, *articles, *cyrillic_texts])
    fitted_rules = fit_floors(docs_df.unionByName(make_documents_df(spark, spam)))
    default_reasons, fitted_reasons = (
        column(judge_quality(docs_df, rules), "reject_reason", "doc_id")
        for rules in (QualityRules(), fitted_rules)
    )
    assert (default_reasons[:2], fitted_reasons[:2]) == (
        [None] * 2,
        ["repetitive_for_corpus"] * 2,
    )
    assert fitted_reasons[2:] == default_reasons[2:]


def generate_padded_prose(n_words: int, padding: str, language: str = "north") -> str:
    # Synthetic low-quality text that still falls within the fixed compression ratio bands.
    return f"{padding} ".join(generate_prose("menu", n_words, language).split())


def test_floors_reject_padded_text_and_keep_prose_at_outlier_lengths(spark, articles):
    outliers = [
        generate_padded_prose(1500, "____"),
        generate_prose("essay", 5000),
        generate_prose("book", 100_000),
    ]
    for corpus in ([*outliers, *articles], articles):
        result_df = judge_quality(
            make_documents_df(spark, outliers),
            fit_floors(make_documents_df(spark, corpus)),
        )
        assert column(result_df, "reject_reason", "doc_id") == [
            "repetitive_for_corpus",
            None,
            None,
        ]


def test_floors_are_fitted_separately_for_rare_script(spark, articles):
    cyrillic_texts = [
        generate_padded_prose(200, "ооо", "east"),
        *(generate_prose(i, 200 + 5 * i, "east") for i in range(12)),
    ]
    result_df = judge_quality(
        make_documents_df(spark, cyrillic_texts),
        fit_floors(make_documents_df(spark, [*cyrillic_texts, *articles])),
    )
    assert column(result_df, "reject_reason", "doc_id") == [
        "repetitive_for_corpus",
        *[None] * 12,
    ]


def test_spam_does_not_raise_floors_of_sparse_neighboring_classes(spark, articles):
    spam = [f"{random_base64(size)} {i}" for size in (4400, 4600) for i in range(100)]
    long_texts = [generate_prose(size, size) for size in range(900, 2000, 100)]
    rules = fit_floors(make_documents_df(spark, [*articles, *spam, *long_texts]))
    assert all(
        column(judge_quality(make_documents_df(spark, long_texts), rules), "kept")
    )
