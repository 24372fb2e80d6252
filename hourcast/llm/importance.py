"""Select documents that resemble a target corpus using importance resampling (DSIR; Xie et al. 2023).

The target and raw corpora each get a generative model: a distribution over buckets of hashed n-grams.
A document's importance weight is the ratio of its two likelihoods. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to those weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, floor, lit, log, nanvl, struct, when

from hourcast.frames import aggregate
from hourcast.llm.columns import named, uniform, utf8, with_struct_fields
from hourcast.llm.splitters import SplitTarget, KeyHistogram, sort_key
from hourcast.llm.tasks import map_texts, broadcast_model, text_slices
from hourcast.llm.words import ALPHANUMERIC_OR_PUNCTUATION, Words
from hourcast.sources.scratch import materialize

# Fixed-point scale for quantising perturbed weights, so they can be ranked as integers.
_KEY_RESOLUTION = 2.0**20


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features over lower-cased words and punctuation runs, hashed into a fixed number of buckets."""

    longest: int = 2
    buckets: int = 16_384

    def of(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the row index and bucket of every n-gram."""
        words = Words([text.lower() for text in texts], ALPHANUMERIC_OR_PUNCTUATION)
        for size, hashes in words.gram_hashes(self.longest):
            is_complete = words.completes(size)
            yield words.rows[is_complete], (hashes[is_complete] >> 16) % self.buckets

    def count(self, docs: DataFrame, text: str = "text") -> np.ndarray:
        """Count n-grams per bucket across all documents. Each task pre-aggregates to at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (
                batch[0][text_slice]
                for batch in batches
                for text_slice in text_slices(batch[0])
            ):
                for _, buckets in self.of(texts.to_pylist()):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "seen": counts[counts > 0]}
            )

        partial_counts = docs.select(utf8(text).alias("text")).mapInArrow(
            count_partition, "bucket bigint, seen bigint"
        )
        totals = aggregate(partial_counts, ["bucket"], seen="sum(seen)").toArrow()
        return np.bincount(
            totals["bucket"].to_numpy(), totals["seen"].to_numpy(), self.buckets
        )


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each bucket."""

    features: HashedNgrams
    log_ratios: np.ndarray

    def log_weights(self, texts: list[bytes]) -> np.ndarray:
        return sum(
            np.bincount(rows, self.log_ratios[buckets], len(texts))
            for rows, buckets in self.features.of(texts)
        )


def fit_importance(
    raw: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    text: str = "text",
) -> ImportanceModel:
    """Fit an importance model on the n-gram counts of all raw and target documents.

    The raw model uses add-one smoothing. The target model adds the same total pseudo-count, distributed like the
    raw model, so a small target corpus gives moderate weights and an empty one gives uniform weights.
    """
    raw_counts = features.count(raw, text) + 1
    target_counts = features.count(target, text)
    raw_probs = raw_counts / raw_counts.sum()
    target_probs = (target_counts + features.buckets * raw_probs) / (
        target_counts.sum() + features.buckets
    )
    return ImportanceModel(features, np.log(target_probs / raw_probs))


def weigh(docs: DataFrame, model: ImportanceModel, text: str = "text") -> DataFrame:
    """Add ``log_weight``, which is 0 for a null or empty text."""
    broadcast = broadcast_model(docs.sparkSession, model)
    log_weight = map_texts(
        lambda texts: broadcast.value.log_weights(texts), "double", utf8(text)
    )
    return with_struct_fields(docs, struct(log_weight.alias("log_weight")))


def gumbel_top_k(
    weighted: DataFrame, k: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``perturbed``, the ``log_weight`` plus Gumbel noise, and flag the top ``k`` rows as ``selected``.

    The noise depends only on the seed and the key, and ties are broken by the smaller key. Rows with the same key
    and weight are selected together or not at all, whichever is closer to ``k``. A log weight of negative infinity
    ranks below all finite ones, and null or NaN ranks last. The cutoff is found by exact counting, so ``k`` can be
    arbitrarily large.
    """
    noise = -log(-log(uniform(lit(seed), named(key))))
    noisy = nanvl(col("log_weight") + noise, lit(None))
    # floor() saturates at the bigint limits, where negation overflows, so reverse the order with bitwise NOT.
    quantised = floor(noisy * _KEY_RESOLUTION)
    rank_key = sort_key(
        weighted, [quantised.isNull().cast("int"), bitwise_not(quantised), named(key)]
    )
    histogram = KeyHistogram(weighted, rank_key, lit(1))
    (cutoff,) = histogram.splitters([SplitTarget(min(max(k, 0), histogram.rows), 0)])
    perturbed = when(
        F.abs(noisy) < 2**63 / _KEY_RESOLUTION, quantised / _KEY_RESOLUTION
    ).otherwise(noisy)
    fields = struct(
        perturbed.alias("perturbed"), (rank_key < cutoff.key).alias("selected")
    )
    return with_struct_fields(weighted, fields)


def resample(
    raw: DataFrame,
    target: DataFrame,
    fraction: float,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample a ``fraction`` of ``raw``, returning every row's key, ``log_weight``, ``perturbed`` and ``selected``."""
    weighted = weigh(raw, fit_importance(raw, target, text=text), text).select(
        named(key), "log_weight"
    )
    weighted = materialize(weighted)
    return gumbel_top_k(weighted, round(fraction * weighted.count()), seed, key)
