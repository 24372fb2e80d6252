"""Tests for importance weights against exact n-gram counts and for the Gumbel top-k sampling distribution."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hourcast.frames import derive, create_local_df
from hourcast.llm.importance import HashedNgrams, fit_importance, gumbel_top_k, weigh
from hourcast.llm.queries import quality_sample
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import column, read_rows, to_records


def grams(text: str | None) -> list:
    words = re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (text or "").lower())
    return [*words, *zip(words, words[1:])]


def test_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    target_texts = [generate_prose(seed, 25) for seed in range(3)]
    buckets = 1 << 21
    raw_texts = [
        *target_texts[:2],
        "BUY!!! now $$$ buy | now",
        None,
        "",
        "one",
        generate_prose("other", 25),
    ]
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in grams(text))
        for texts in (raw_texts, target_texts)
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + buckets * raw_prob)
            / (target_counts.total() + buckets)
            / raw_prob
        )

    model = fit_importance(
        make_documents_df(spark, raw_texts),
        make_documents_df(spark, target_texts),
        HashedNgrams(buckets=buckets),
    )
    weights = column(
        weigh(make_documents_df(spark, raw_texts), model), "log_weight", "doc_id"
    )
    assert weights == pytest.approx(
        [sum(map(log_ratio, grams(text))) for text in raw_texts]
    )


def test_empty_target_gives_zero_log_ratios(spark):
    assert not fit_importance(
        make_documents_df(spark, [generate_prose(1)]), make_documents_df(spark, [])
    ).log_ratios.any()


def test_samples_exactly_top_k_in_proportion_to_weights(spark):
    weighted_df = derive(
        spark.range(60_000).toDF("doc_id"), log_weight="ln(1 + 2 * (doc_id % 2))"
    )
    result_pdf = gumbel_top_k(weighted_df, 2000).toPandas()
    selected_pdf = result_pdf[result_pdf["selected"]]
    assert set(selected_pdf["doc_id"]) == set(
        result_pdf.nlargest(2000, "perturbed")["doc_id"]
    )
    assert (selected_pdf["doc_id"] % 2).mean() == pytest.approx(0.75, abs=0.03)
    same_seed_df, other_seed_df = (
        gumbel_top_k(weighted_df.repartition(3), 2000, seed).where("selected")
        for seed in (0, 1)
    )
    assert (
        set(column(same_seed_df, "doc_id"))
        == set(selected_pdf["doc_id"])
        != set(column(other_seed_df, "doc_id"))
    )


@pytest.mark.parametrize("k", [0, 2, 3, 9])
def test_duplicate_rows_are_selected_together_and_null_weights_rank_last(spark, k):
    rows = [
        {"doc_id": doc_id, "log_weight": weight}
        for doc_id, weight in [(1, 900), (1, 900), (None, -900), (2, None)]
    ]
    result_df = gumbel_top_k(
        create_local_df(spark, rows, {"doc_id": "bigint", "log_weight": "double"}), k
    )
    assert Counter(column(result_df.where("selected"), "log_weight")) == Counter(
        [900, 900, -900, None][:k]
    )


@pytest.mark.parametrize("k", [1, 2, 3])
def test_infinite_weights_rank_at_extremes_and_nan_ranks_last(spark, k):
    weighted_df = derive(
        spark.range(4).toDF("doc_id"),
        log_weight="double(array('nan', '-inf', '-900', 'inf')[doc_id])",
    )
    rows = to_records(gumbel_top_k(weighted_df, k), "doc_id")
    assert [row["selected"] for row in rows] == [False] * (4 - k) + [True] * k
    assert [row["perturbed"] for row in rows] == [
        None,
        -math.inf,
        pytest.approx(-900, abs=40),
        math.inf,
    ]


def test_quality_sample_favors_high_quality_documents(spark, sample_dir):
    selected = {
        row["doc_id"]: row["selected"]
        for row in to_records(quality_sample(spark, sample_dir))
    }
    labels = read_rows(sample_dir, "labels")
    low_quality_rate, high_quality_rate = (
        np.mean(
            [selected[row["doc_id"]] for row in labels if row["quality"] == quality]
        )
        for quality in (0, 1)
    )
    assert len(selected) == len(read_rows(sample_dir, "documents"))
    assert high_quality_rate >= 0.95 and low_quality_rate <= 0.25
