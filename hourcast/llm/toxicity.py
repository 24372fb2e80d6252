"""Toxicity scoring with two class-conditional word n-gram models and interpolated Kneser-Ney smoothing.

Toxic text is mostly ordinary text, so two independently estimated models would differ mainly by sampling
noise in their rare n-grams. Both models therefore back off to pooled counts. An n-gram's per-class count is
weighted by the evidence in the labelled documents that it, or its suffix, is specific to toxic text. The
per-word log-likelihood ratio is converted to a probability by Platt scaling on held-out folds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from hourcast.frames import aggregate
from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.samples import sample_texts
from hourcast.llm.tasks import map_texts, broadcast_model, count_text_chunks
from hourcast.llm.words import ALPHANUMERIC, Words, find_sorted

DISCOUNT = 0.75
THRESHOLD = 0.3

# The prior odds against an n-gram being toxic are multiplied by this factor for each word in it.
_ODDS_AGAINST = 1000

# Start-of-text padding token. This byte never occurs in valid UTF-8.
_START_TOKEN = b"\xff "
_CLASSES = ("ordinary", "toxic")
_NGRAM_COUNTS_SCHEMA = (
    "size tinyint, gram bigint, context bigint, ending bigint, seen int, docs int"
)


def _hash_ngrams(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram size, yield every word's text index and its n-gram, context and suffix hashes."""
    words = Words(
        [_START_TOKEN * (order - 1) + text.lower() for text in texts], ALPHANUMERIC
    )
    word_idx = np.flatnonzero(words.completes(order))
    prev_hashes = np.zeros(len(words), np.int64)
    for _, hashes in words.gram_hashes(order):
        yield words.rows[word_idx], hashes[word_idx], prev_hashes[
            word_idx - 1
        ], prev_hashes[word_idx]
        prev_hashes = hashes


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class NgramLevel:
    """N-grams of one order, with per-class discounted probabilities and backoff weights."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """Language models for the ordinary and toxic classes, with levels in ascending n-gram order."""

    levels: list[NgramLevel]

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return the mean per-word log-probability for each text and class, or NaN for texts with no words."""
        # Unigrams back off to a uniform distribution over the vocabulary plus one out-of-vocabulary token.
        probs = np.full((1, 2), 1 / (len(self.levels[0].grams) + 1))
        inverse = None
        for level, (rows, ngrams, contexts, _) in zip(
            self.levels, _hash_ngrams(texts, len(self.levels))
        ):
            prev_inverse = (
                np.zeros(len(ngrams), np.int64) if inverse is None else inverse
            )
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            occurrence_idx = np.empty(len(unique_ngrams), np.int64)
            occurrence_idx[inverse] = np.arange(len(ngrams))
            probs = probs[prev_inverse[occurrence_idx]]
            context_found, match_idx = find_sorted(
                level.contexts, contexts[occurrence_idx]
            )
            probs[context_found] *= level.backoff[match_idx]
            ngram_found, match_idx = find_sorted(level.grams, unique_ngrams)
            probs[ngram_found] += level.discounted[match_idx]
        sums = np.column_stack(
            [
                np.bincount(rows, log_probs[inverse], len(texts))
                for log_probs in np.log(probs).T
            ]
        )
        n_words = np.bincount(rows, minlength=len(texts))
        return sums / np.where(n_words, n_words, np.nan)[:, None]


def _specificity(docs: np.ndarray, toxic_fraction: float, size: int) -> np.ndarray:
    """Estimate the probability that each n-gram is toxic-specific from per-class document counts (Schwarz 1978)."""
    total = docs.sum(axis=1)
    expected = np.outer(total, [1 - toxic_fraction, toxic_fraction])
    log_bayes_factor = (docs * np.log(np.maximum(docs, 1) / expected)).sum(
        axis=1
    ) - np.log(total) / 2
    return np.where(
        docs[:, 1] > expected[:, 1],
        _sigmoid(log_bayes_factor - size * np.log(_ODDS_AGAINST)),
        0,
    )


def _sum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column) for column in values.T])


def _count_ngrams(sample_df: DataFrame, order: int) -> list[dict[str, np.ndarray]]:
    """Return one table per n-gram size, sorted by hash, with per-class occurrence and document counts."""

    def count_chunk(texts: list[bytes]) -> Iterator[dict]:
        for size, (rows, ngrams, contexts, suffixes) in enumerate(
            _hash_ngrams(texts, order), 1
        ):
            hashes, idx, inverse, counts = np.unique(
                ngrams, return_index=True, return_inverse=True, return_counts=True
            )
            doc_counts = np.bincount(
                np.unique(inverse * len(texts) + rows) // len(texts)
            )
            keys = {"gram": hashes, "context": contexts[idx], "ending": suffixes[idx]}
            yield {
                "size": np.full(len(hashes), size),
                **keys,
                "seen": counts,
                "docs": doc_counts,
            }

    agg_exprs = {
        f"{name}_{column}": f"int(sum(if(int(label) = {label}, {column}, 0)))"
        for label, name in enumerate(_CLASSES)
        for column in ("seen", "docs")
    }
    table = aggregate(
        count_text_chunks(sample_df, count_chunk, _NGRAM_COUNTS_SCHEMA),
        ["size", "gram", "context", "ending"],
        **agg_exprs,
    ).toArrow()
    sort_idx = np.argsort(table["gram"].to_numpy())
    sizes = table["size"].to_numpy()[sort_idx]
    return [
        {name: table[name].to_numpy()[rows] for name in ("gram", "context", "ending")}
        | {
            c: np.column_stack(
                [table[f"{name}_{c}"].to_numpy()[rows] for name in _CLASSES]
            )
            for c in ("seen", "docs")
        }
        for rows in (sort_idx[sizes == size] for size in range(1, order + 1))
    ]


def fit_class_models(
    sample_df: DataFrame, order: int = 2, discount: float = DISCOUNT
) -> ClassModels:
    """Fit both language models on a bounded sample with boolean ``label`` and binary ``text`` columns."""
    tables = _count_ngrams(sample_df, order)
    toxic_fraction = sample_df.selectExpr(
        "(count_if(label) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    levels, specificity = [], None
    for size, table in enumerate(tables, 1):
        counts = table["seen"]
        pooled_counts = table["seen"].sum(axis=1)
        if size < order:
            # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
            suffix_idx = np.searchsorted(table["gram"], tables[size]["ending"])
            counts = _sum_by(suffix_idx, tables[size]["seen"] > 0)
            pooled_counts = np.bincount(suffix_idx)
        suffix_specificity = (
            specificity[np.searchsorted(levels[-1].grams, table["ending"])]
            if levels
            else 0
        )
        specificity = np.maximum(
            _specificity(table["docs"], toxic_fraction, size), suffix_specificity
        )

        # Scale each class's counts up to the pooled total.
        scaled_counts = counts * (
            pooled_counts.sum() / np.maximum(counts.sum(axis=0), 1)
        )
        blended = (
            specificity[:, None] * scaled_counts
            + ((1 - specificity) * pooled_counts)[:, None]
        )
        contexts, inverse = np.unique(table["context"], return_inverse=True)
        discounted = (
            np.maximum(blended - discount, 0)
            / np.maximum(_sum_by(inverse, blended), discount)[inverse]
        )
        backoff = 1 - _sum_by(inverse, discounted)
        levels.append(
            NgramLevel(
                table["gram"],
                discounted.astype(np.float32),
                contexts,
                backoff.astype(np.float32),
            )
        )
    return ClassModels(levels)


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of the log-likelihood ratio, with an asinh transform to compress its heavy tails."""

    centre: float
    spread: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, ratios: np.ndarray, is_toxic: np.ndarray, prior: float
    ) -> "Calibration":
        """Fit Platt scaling (1999), correcting the intercept from the sample's toxic fraction to ``prior``."""
        prior_log_odds = np.log(prior / (1 - prior))
        n_toxic = is_toxic.sum()
        n_ordinary = (~is_toxic).sum()
        prior_only = cls(0.0, 1.0, 0.0, prior_log_odds)
        if not (n_toxic and n_ordinary and np.ptp(ratios)):
            return prior_only
        centre = np.median(ratios[~is_toxic])
        spread = np.abs(ratios - centre).mean() / 4
        design = np.column_stack(
            [np.arcsinh((ratios - centre) / spread), np.ones(len(ratios))]
        )
        targets = np.where(
            is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2)
        )
        coefs = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(design @ coefs)
            hessian = design.T @ (
                design * (probs * (1 - probs))[:, None]
            ) + 1e-3 * np.eye(2)
            coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
        intercept = coefs[1] + prior_log_odds - np.log(n_toxic / n_ordinary)
        return cls(centre, spread, coefs[0], intercept) if coefs[0] > 0 else prior_only

    def probability(self, ratios: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.slope * np.arcsinh((ratios - self.centre) / self.spread)
            + self.intercept
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration that maps their log-likelihood ratio to a probability."""

    classes: ClassModels
    calibration: Calibration

    def score(self, texts: list[bytes]) -> list[tuple]:
        ratios = np.diff(self.classes.log_likelihoods(texts)).ravel()
        scores = self.calibration.probability(np.nan_to_num(ratios))
        return [
            (0.0, None) if np.isnan(ratio) else (score, ratio)
            for score, ratio in zip(scores, ratios)
        ]


def _held_out_ratios(
    sample_df: DataFrame, fold_predicate: str, order: int
) -> np.ndarray:
    """Return the log-likelihood ratio and label of each text in a fold, using models fitted on the other folds."""
    model_bc = broadcast_model(
        sample_df.sparkSession,
        fit_class_models(sample_df.filter(f"NOT {fold_predicate}"), order),
    )
    ratio = map_texts(
        lambda texts: np.diff(model_bc.value.log_likelihoods(texts)).ravel(),
        "double",
        col("text"),
    )
    scored = (
        sample_df.filter(fold_predicate)
        .select(ratio.alias("ratio"), col("label").cast("double"))
        .toArrow()
    )
    model_bc.destroy()
    return np.column_stack([column.to_numpy() for column in scored.columns])


def fit_toxicity(
    docs: DataFrame,
    order: int = 2,
    sample_bytes: int = 8 << 20,
    folds: int = 3,
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on rows that have both a text and a label. True or non-zero labels mean toxic.

    The ``sample_bytes`` budget is split equally between the classes and also bounds the model size. If the
    held-out folds show no signal (e.g. with a single class), every text is scored with the smoothed class prior.
    """
    labelled_df = docs.select(
        named(label).cast("boolean").alias("label"), named(text).alias("text")
    )
    sample = sample_texts(labelled_df, "label", "text", sample_bytes)
    prior = (sample.population.get(True, 0) + 0.1) / (
        sum(sample.population.values()) + 1
    )
    fold_predicates = [
        f"pmod(xxhash64(text, 'fold'), {folds}) = {fold}" for fold in range(folds)
    ]
    held_out = np.concatenate(
        [
            _held_out_ratios(sample.rows, predicate, order)
            for predicate in fold_predicates
        ]
    )
    held_out = held_out[~np.isnan(held_out[:, 0])]
    ratios, labels = held_out[np.lexsort(held_out.T)].T
    return ToxicityModel(
        fit_class_models(sample.rows, order),
        Calibration.fit(ratios, labels == 1, prior),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (toxicity probability), per-word ``log_likelihood_ratio`` and ``predicted`` columns.

    ``predicted`` is 1 if ``score >= threshold``, otherwise 0. Texts with no words get a score of 0 and a null ratio.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    scores = map_texts(
        lambda texts: model_bc.value.score(texts),
        "score double, log_likelihood_ratio double",
        utf8(text),
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return with_struct_fields(with_struct_fields(docs, scores), struct(predicted))
