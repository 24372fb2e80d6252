"""Test per-class language models against a reference Kneser-Ney model, and accuracy on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hourcast.frames import create_local_df
from hourcast.llm.queries import toxicity_scores
from hourcast.llm.toxicity import (
    DISCOUNT,
    fit_class_models,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import column, read_rows, to_records

# Made-up words are used in place of real insults.
INSULTS = ["grobnik", "zlerp", "fwump"]


def rude(seed: int) -> str:
    return f"{generate_prose((seed, 1), 30)} {INSULTS[seed % 3]} {generate_prose((seed, 2), 30)} {INSULTS[seed // 3 % 3]}"


def extract_words(text: str) -> list[str]:
    return re.findall("[a-z]+", text)


def class_models(
    spark, non_toxic_texts: list[str], toxic_texts: list[str], order: int = 2
):
    texts_by_label = {False: non_toxic_texts, True: toxic_texts}
    rows = [
        {"label": label, "text": text.encode()}
        for label, texts in texts_by_label.items()
        for text in texts
    ]
    return fit_class_models(
        create_local_df(spark, rows, {"label": "boolean", "text": "binary"}).coalesce(
            2
        ),
        order,
    )


def test_identical_classes_match_reference_kneser_ney_model(spark):
    texts = [generate_prose(i, 40) for i in range(6)]
    bigram_counts = Counter(
        bigram
        for text in texts * 2
        for bigram in zip(["<s>", *extract_words(text)], extract_words(text))
    )
    continuation_counts = Counter(word for _, word in bigram_counts)

    def compute_probability(prev_word: str, word: str) -> float:
        pseudocount = (
            DISCOUNT * len(continuation_counts) / (len(continuation_counts) + 1)
        )
        unigram_prob = (
            max(continuation_counts[word] - DISCOUNT, 0) + pseudocount
        ) / len(bigram_counts)
        next_counts = [
            count
            for (context, _), count in bigram_counts.items()
            if context == prev_word
        ]
        discounted_count = max(bigram_counts[prev_word, word] - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(next_counts) * unigram_prob)
            / sum(next_counts)
            if next_counts
            else unigram_prob
        )

    test_words = extract_words(f"{generate_prose('probe', 30)} unheard of")
    expected = np.mean(
        [
            math.log(compute_probability(*bigram))
            for bigram in zip(["<s>", *test_words], test_words)
        ]
    )
    actual = class_models(spark, texts, texts).log_likelihoods(
        [" ".join(test_words).encode()]
    )
    np.testing.assert_allclose(actual, [[expected, expected]], rtol=1e-6)


@pytest.mark.parametrize("order", [1, 3])
def test_next_word_probabilities_sum_to_one_for_both_classes(spark, order):
    non_toxic_texts = [generate_prose(i, 60) for i in range(60)]
    toxic_texts = [rude(i) for i in range(30)]
    models = class_models(spark, non_toxic_texts, toxic_texts, order)
    vocabulary = {
        word for text in non_toxic_texts + toxic_texts for word in extract_words(text)
    } | {"unknown"}
    for prefix in ("ka ri", "ka grobnik", "never seen"):
        log_likelihoods = models.log_likelihoods(
            [f"{prefix} {word}".encode() for word in vocabulary]
        )
        next_word_probs = np.exp(
            3 * log_likelihoods - 2 * models.log_likelihoods([prefix.encode()])
        )
        np.testing.assert_allclose(next_word_probs.sum(axis=0), 1, rtol=1e-5)


def test_insults_increase_length_normalized_score(spark):
    texts = [
        *map(rude, range(60)),
        *(generate_prose(i, 62) for i in range(240)),
        None,
        "?!",
        "unlabelled",
    ]
    rows = [
        {"text": text, "toxic": label}
        for text, label in zip(texts, [1] * 60 + [0] * 240 + [1, 1, None])
    ]
    model = fit_toxicity(
        create_local_df(spark, rows, {"text": "string", "toxic": "int"}),
        sample_bytes=1 << 19,
    )
    test_texts = [
        rude(1000),
        rude(1001).upper(),
        f"{rude(1000)} " * 5000,
        generate_prose("calm"),
        generate_prose("calm", 5000),
        None,
        "?!",
    ]
    rows = to_records(
        score_toxicity(make_documents_df(spark, test_texts), model), "doc_id"
    )
    assert [row["predicted"] for row in rows] == [1, 1, 1, 0, 0, 0, 0]
    assert rows[2]["log_likelihood_ratio"] == pytest.approx(
        rows[0]["log_likelihood_ratio"], rel=0.1
    )
    assert [(row["score"], row["log_likelihood_ratio"]) for row in rows[5:]] == [
        (0, None)
    ] * 2


def test_single_class_training_falls_back_to_class_prior(spark):
    docs = make_documents_df(spark, [generate_prose(i) for i in range(9)]).selectExpr(
        "*", "0 AS toxic"
    )
    scores = column(
        score_toxicity(docs, fit_toxicity(docs, sample_bytes=1 << 16, folds=2)), "score"
    )
    assert scores == pytest.approx([0.01] * 9)


def test_held_out_toxic_documents_rank_above_non_toxic(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = to_records(toxicity_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    non_toxic_scores, toxic_scores = (
        [r["score"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, non_toxic_scores).mean() >= 0.85
