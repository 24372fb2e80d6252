"""Quality rules that reject text whose compression ratio is far from that of prose of the same length.

The fixed bands are language-agnostic, so they catch only obvious junk. :func:`fit_floors` raises the lower bounds
using unlabeled corpus statistics, which also catches menus and keyword stuffing. The upper bounds are not fitted,
because prose that compresses slightly worse than usual just contains names, numbers or quotes.
"""

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from hourcast.llm.columns import utf8, with_struct_fields
from hourcast.llm.tasks import map_texts
from hourcast.llm.words import NON_WHITESPACE, Words

# (length in bytes, min ratio, max ratio) allowed for prose at zstd level 3. Ratio is compressed / original size.
# Short texts barely compress and carry frame header overhead. Base64 of random bytes stays above 0.75.
PROSE_BANDS = (
    (16, 0.70, 2.00),
    (64, 0.50, 1.25),
    (256, 0.36, 0.92),
    (1_024, 0.28, 0.78),
    (4_096, 0.22, 0.70),
    (65_536, 0.16, 0.62),
    (1_048_576, 0.12, 0.60),
)

# Length and ratio resolution of the corpus histogram. These bound its size regardless of corpus size.
_CLASSES_PER_DOUBLING, _RATIO_DIGITS = 4, 3

# Spark strings are always smaller than 2 GB.
_LENGTH_CLASSES = range(31 * _CLASSES_PER_DOUBLING)

# Cap on each neighbouring length class's share of a pool, so near-duplicates spanning two classes stay a minority.
_LENT_SHARE = 0.2

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + _UTF8_CONTINUATION_BYTES
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reject_reason string, "
    "compression_ratio double, repetitive_share double, incompressible_share double"
)


class Stratum(NamedTuple):
    """A group of texts expected to compress similarly: similar length and the same bytes per character."""

    char_bytes: int
    length_class: int

    @classmethod
    def of(cls, text: bytes) -> "Stratum":
        n_bytes = max(len(text), 1)
        n_chars = max(len(text.translate(None, _UTF8_CONTINUATION_BYTES)), 1)
        return cls(
            min(round(n_bytes / n_chars), 4),
            int(_CLASSES_PER_DOUBLING * math.log2(n_bytes)),
        )

    def vicinity(self) -> list["Stratum"]:
        neighbours = (self.length_class + offset for offset in (-1, 0, 1))
        return [
            self._replace(length_class=length)
            for length in neighbours
            if length in _LENGTH_CLASSES
        ]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` apply to whole texts and chunks; fitted ``floors`` apply to whole texts only."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_outlying_share: float = 0.25
    floors: Mapping[Stratum, float] = field(default_factory=dict)

    def band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for each length, interpolated on a log scale and clamped at both ends."""
        knots, min_ratios, max_ratios = np.transpose(self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(knots)
        return np.interp(log_lengths, knots, min_ratios), np.interp(
            log_lengths, knots, max_ratios
        )


def repeated_words(words: Words, window_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring at least twice in that text.

    A window can only repeat if its prefix does, so the candidate positions are pruned after each word.
    """
    starts = np.flatnonzero(words.completes(window_size)) - (window_size - 1)
    group_ids = words.rows[starts]
    for offset in range(window_size):
        prefix_keys = group_ids * len(words) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(words), bool)
    for offset in range(window_size):
        covered[starts + offset] = True
    return words.totals(covered).astype(np.int64)


def _surface_counts(text: bytes) -> tuple[int, int, int]:
    """Count the non-whitespace characters, symbols and duplicate non-blank lines in a text."""
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_chars = len(text.translate(None, _SPACES_AND_CONTINUATIONS))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _compression_stats(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each text's length, its compression ratio, and whether the ratio is below or above its band."""
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    lengths = np.fromiter(map(len, texts), np.int64)
    ratios = np.fromiter(
        map(len, map(compressor.compress, texts)), np.int64
    ) / np.maximum(lengths, 1)
    min_ratios, max_ratios = rules.band(lengths)
    return lengths, ratios, ratios < min_ratios, ratios > max_ratios


def _pool_weights(
    classes: np.ndarray, counts: np.ndarray, length_class: int, min_texts: int
) -> np.ndarray:
    """Return each histogram bin's weight in a length class's pool, widened symmetrically to reach ``min_texts``."""
    distances = np.abs(classes - length_class)
    neighbour_scale = np.minimum(
        _LENT_SHARE * min_texts / np.bincount(classes, counts)[classes], 1
    )
    weights = counts * np.where(distances, neighbour_scale, 1)
    radius = np.searchsorted(
        np.bincount(distances, weights).cumsum().round(6), min_texts
    )
    return weights * (distances <= radius)


def _estimate_ratio_floor(
    bins: pd.DataFrame,
    length_class: int,
    rules: QualityRules,
    deviations: float,
    min_margin: float,
    min_texts: int,
) -> float:
    """Estimate the ratio ``deviations`` robust standard deviations below a class's pooled median in one script."""
    classes, ratios, counts = (
        bins[name].to_numpy() for name in ("length_class", "ratio", "count")
    )
    weights = _pool_weights(classes, counts, length_class, max(min_texts, 1))
    median_kwargs = {"q": 0.5, "weights": weights, "method": "inverted_cdf"}
    median = np.quantile(ratios, **median_kwargs)
    robust_std = _MAD_SCALE * np.quantile(np.abs(ratios - median), **median_kwargs)
    small_sample_factor = math.sqrt(max(min_texts / counts[weights > 0].sum(), 1))
    floor = max(
        median
        - small_sample_factor * max(deviations * robust_std, min_margin * median),
        0,
    )
    # Longer prose compresses better, so scale a floor fitted on shorter texts down in line with the fixed band.
    log2_lengths = (
        np.array([length_class, np.quantile(classes, **median_kwargs)])
        / _CLASSES_PER_DOUBLING
    )
    (class_bound, pool_bound), _ = rules.band(np.exp2(log2_lengths))
    return float(
        floor * class_bound / pool_bound if class_bound < pool_bound else floor
    )


def fit_floors(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    deviations: float = 3.0,
    min_margin: float = 0.05,
    min_texts: int = 20,
    text: str = "text",
) -> QualityRules:
    """Return the rules with a minimum ratio per stratum, fitted on an exact histogram of all distinct texts.

    Each floor is ``deviations`` robust standard deviations below the median, with a relative margin of at least
    ``min_margin``. It is capped at the floors of the adjacent length classes, so near-duplicates cannot inflate it.

    Every length gets a floor, even if absent from the corpus: a stratum with fewer than ``min_texts`` is pooled with
    the nearest lengths in its script. If the whole script has fewer, all its texts are used and the margin is scaled
    by ``sqrt(min_texts / count)``. Scripts compress too differently to be pooled, so one with no texts has no floor.
    """

    def assign_bins(texts: list[bytes]) -> list[tuple]:
        ratios = _compression_stats(texts, rules)[1].round(_RATIO_DIGITS)
        return [
            (*Stratum.of(doc_text), ratio) for doc_text, ratio in zip(texts, ratios)
        ]

    bin_col = map_texts(
        assign_bins, "char_bytes int, length_class int, ratio double", utf8(text)
    )
    non_empty = docs.where(F.length(utf8(text)) > 0)
    binned = non_empty.select(
        xxhash64(utf8(text)).alias("content"), bin_col.alias("cell")
    ).select("content", "cell.*")
    histogram = (
        binned.distinct()
        .groupBy(*Stratum._fields, "ratio")
        .count()
        .toArrow()
        .to_pandas()
    )
    floors = {
        Stratum(int(char_bytes), length): _estimate_ratio_floor(
            bins, length, rules, deviations, min_margin, min_texts
        )
        for char_bytes, bins in histogram.sort_values(
            ["length_class", "ratio"]
        ).groupby("char_bytes")
        for length in _LENGTH_CLASSES
    }
    return replace(
        rules,
        floors={
            stratum: min(floors[neighbour] for neighbour in stratum.vicinity())
            for stratum in floors
        },
    )


def _evaluate_quality(texts: list[bytes], rules: QualityRules) -> list[tuple]:
    words = Words(texts, NON_WHITESPACE)
    repeat_counts = repeated_words(words, rules.repeat_window)
    lengths, ratios, too_low, too_high = _compression_stats(texts, rules)

    step = rules.chunk_bytes
    sizes, _, *outlier_masks = _compression_stats(
        [text[i : i + step] for text in texts for i in range(0, len(text), step)], rules
    )
    chunk_rows = np.repeat(np.arange(len(texts)), -(-lengths // step))
    low_share, high_share = (
        np.bincount(chunk_rows, sizes * mask, len(texts)) / np.maximum(lengths, 1)
        for mask in outlier_masks
    )

    failures = {
        "too_few_words": words.counts < rules.min_words,
        "repeated_words": 100 * repeat_counts > rules.max_repeat_percent * words.counts,
        "repetitive": too_low,
        "incompressible": too_high,
        "repetitive_chunks": low_share > rules.max_outlying_share,
        "incompressible_chunks": high_share > rules.max_outlying_share,
        "repetitive_for_corpus": ratios
        < [rules.floors.get(Stratum.of(text), 0.0) for text in texts],
    }
    base_failed = (failures["too_few_words"] | failures["repeated_words"]).tolist()
    reasons = np.select(list(failures.values()), list(failures), "").tolist()
    return [
        (
            words.counts[row],
            *_surface_counts(text),
            repeat_counts[row],
            base_failed[row],
            not reasons[row],
        )
        + (
            reasons[row] or None,
            ratios[row] if text else None,
            low_share[row],
            high_share[row],
        )
        for row, text in enumerate(texts)
    ]


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add word statistics, zstandard compression ratios, a ``kept`` flag and the first ``reject_reason``.

    ``base_failed`` flags texts with too few words, or too many words in repeated windows. A text is also
    rejected if its ``compression_ratio`` is outside the band for its length, or if too large a share of its
    bytes is in fixed-size chunks below (``repetitive_share``) or above (``incompressible_share``) their band.
    The chunk checks catch junk that the surrounding prose would average out. Rules from :func:`fit_floors` also
    reject ratios that are unusually low for the corpus. Bounds are inclusive. A null or empty text has zero
    counts and a null ratio, and is rejected for having too few words.
    """
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: _evaluate_quality(texts, rules), _VERDICT_SCHEMA, utf8(text)
        ),
    )
