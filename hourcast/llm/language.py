"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Moffat 1990).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed,
after an escape from each longer one. Escapes follow method C, and bytes that a longer context would have
predicted are excluded from the shorter ones. The statistics are frozen, so the code length of a text is
exact and independent of scoring order. The language with the shortest code length is predicted.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hourcast.frames import aggregate, unused_name
from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.samples import sample_texts
from hourcast.llm.tasks import (
    CHUNK_BYTES,
    chunk_slices,
    map_texts,
    broadcast_model,
    count_text_chunks,
)
from hourcast.llm.words import find_sorted

UNDETERMINED = "und"

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_BOUNDARY = b"\xff"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length in a tree. An n-gram packs a context and the next byte, last byte most significant."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the levels of a context tree, root first, from the counts of its highest-order n-grams.

    Every byte observed in a child context is also observed in its parent. Exclusion therefore scales all of a
    parent's probabilities by one factor per child, which is included in the child's escape probability.
    """
    levels: list[ContextLevel] = []
    for length in range(order + 1):
        level_ngrams, ngram_ids = np.unique(
            ngrams >> 8 * (order - length), return_inverse=True
        )
        level_counts = np.bincount(ngram_ids, counts)
        contexts, context_ids = np.unique(
            level_ngrams & (256**length - 1), return_inverse=True
        )
        escape_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, level_counts) + escape_counts
        parent_bits = (
            levels[-1].gram_bits[np.searchsorted(levels[-1].grams, level_ngrams >> 8)]
            if levels
            else 8.0
        )
        remaining_mass = 1 - np.bincount(
            context_ids, np.broadcast_to(np.exp2(-parent_bits), level_ngrams.shape)
        )
        escape_probs = (
            escape_counts / totals / np.maximum(remaining_mass, np.finfo(float).eps)
        )
        levels.append(
            ContextLevel(
                level_ngrams,
                -np.log2(level_counts / totals[context_ids]),
                contexts,
                -np.log2(escape_probs),
            )
        )
    return levels


def gram_bits(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte. Unseen bytes fall back to a uniform distribution."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length, level in reversed(list(enumerate(tree))):
        ngram_found, indices = find_sorted(level.grams, ngrams)
        bits[pending[ngram_found]] += level.gram_bits[indices]
        pending = pending[~ngram_found]
        ngrams = ngrams[~ngram_found]
        context_found, indices = find_sorted(level.contexts, ngrams & (256**length - 1))
        bits[pending[context_found]] += level.escape_bits[indices]
        ngrams = ngrams >> 8
    bits[pending] += 8
    return bits


def _byte_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in batches of (row per chunk, chunk offsets in the batch, n-grams)."""
    chunks = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, len(text), CHUNK_BYTES)
    ]
    sizes = np.array(
        [min(len(texts[row]) - offset, CHUNK_BYTES) for row, offset in chunks], np.int64
    )
    for batch in chunk_slices(sizes) if chunks else []:
        padded = b"".join(
            texts[row][max(offset - order, 0) : offset].rjust(order, _BOUNDARY)
            + texts[row][offset : offset + CHUNK_BYTES]
            for row, offset in chunks[batch]
        )
        ngrams = np.ndarray(len(padded), "<i8", padded + bytes(8), strides=1) & (
            256 ** (order + 1) - 1
        )
        run_lengths = np.column_stack(
            [sizes[batch], np.full_like(sizes[batch], order)]
        ).ravel()
        is_valid = np.repeat(np.resize([True, False], len(run_lengths)), run_lengths)
        yield np.array(chunks[batch])[:, 0], np.cumsum(sizes[batch]) - sizes[
            batch
        ], ngrams[is_valid]


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one frozen context tree per language."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return code lengths in bits per text and language, scoring each distinct n-gram once per batch and tree."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct, rank = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = rank[encoded.indices.to_numpy()]
            for language, tree in enumerate(self.trees.values()):
                np.add.at(
                    bits[:, language],
                    rows,
                    np.add.reduceat(gram_bits(tree, distinct)[indices], starts),
                )
        return bits

    def predict(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's most likely language, its posterior under a uniform prior, and its bits per byte."""
        unknown = (UNDETERMINED, 0.0, None)
        if not self.trees:
            return [unknown] * len(texts)
        languages = list(self.trees)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        results = zip(texts, bits.argmin(axis=1), posterior, min_bits)
        return [
            (languages[best], score, n_bits / len(text)) if text else unknown
            for text, best, score, n_bits in results
        ]


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the rows that have both a label and a text.

    The ``sample_bytes`` budget is split evenly across languages, and also bounds the size of the model.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(texts: list[bytes]) -> Iterator[dict]:
        for _, _, ngrams in _byte_ngrams(texts, order):
            yield dict(zip(("gram", "seen"), np.unique(ngrams, return_counts=True)))

    sample = sample_texts(docs, label, text, sample_bytes)
    partial_counts = count_text_chunks(
        sample.rows, count_ngrams, "gram bigint, seen bigint"
    )
    totals = aggregate(partial_counts, ["label", "gram"], seen="sum(seen)").toArrow()
    by_label = (
        totals.group_by("label")
        .aggregate([("gram", "list"), ("seen", "list")])
        .sort_by("label")
    )
    trees = {
        str(language): build_context_tree(
            ngrams.values.to_numpy(), counts.values.to_numpy(), order
        )
        for language, ngrams, counts in zip(
            by_label["label"].to_pylist(), by_label["gram_list"], by_label["seen_list"]
        )
    }
    return LanguageModel(order, trees)


def _has_letter(text: str) -> Column:
    return named(text).rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast = broadcast_model(docs.sparkSession, model)
    udf_input = when(_has_letter(text), utf8(text)).otherwise(lit(b""))
    return map_texts(
        lambda texts: broadcast.value.predict(texts), _PREDICTION_SCHEMA, udf_input
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its posterior ``score`` and its code length in ``bits_per_byte``.

    Ties are broken by language name. If a text has no letters, or the model has no languages, the result
    is ``und`` with a score of 0 and a null code length.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    max_bits_per_byte: float = float("inf"),
    text: str = "text",
) -> DataFrame:
    """Keep the rows identified as one of ``languages`` (any by default) with a score of at least ``min_score``.

    ``max_bits_per_byte`` also rejects text that fits none of the trained languages. A model with no languages
    has no evidence against any text, so it only drops texts with no letters.
    """
    if not model.trees:
        return docs.filter(_has_letter(text))
    temp_col = unused_name("language")
    prediction = col(temp_col)
    is_allowed = prediction["lang_pred"].isin(
        list(model.trees if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        docs.withColumn(temp_col, _predict_language(docs, model, text))
        .filter(is_allowed & is_confident)
        .drop(temp_col)
    )
