"""Detect and redact PII using bootstrapped pattern extraction (Brin 1998; Agichtein and Gravano 2000).

The seeds are rule-based matches (flagged ``evident``) and any identifiers supplied by the caller. The words
around an identifier form context patterns such as ``call me at <number>``. Patterns and identifiers form a
bipartite graph and are scored alternately: a pattern is trusted if it matches known identifiers, and its other
matches then become known. This detects identifiers with no known format wherever they occur in the corpus.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collate,
    concat,
    inline,
    lit,
    lower,
    md5,
    sign,
    struct,
    translate,
    xxhash64,
)

from hourcast.frames import aggregate, derive, select_columns, unused_name
from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.hash_filter import HashFilter
from hourcast.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    get_candidate_form,
    mask,
    may_contain_identifier,
    split_adjacent_identifiers,
)
from hourcast.llm.tasks import map_texts, broadcast_model, text_slices
from hourcast.llm.words import ALPHANUMERIC, Words
from hourcast.operators.joins import lookup
from hourcast.sources.scratch import materialize

# Size of the context window on each side of an identifier.
_CONTEXT_CHARS = 80
_TO_SPACES = bytes(byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256))

# A task flushes its partial counts once it holds more than this many phrases.
_PHRASES_IN_MEMORY = 500_000

_PATTERN_COLUMNS = ["side", "phrase", "form"]
_MENTIONS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, value: string, form: string, seed_kind: string, evident: boolean, "
    "contexts: array<struct<side: string, phrase: string>>>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, confidence: double, evident: boolean>>"


@dataclass(frozen=True)
class Bootstrapping:
    """Settings for bootstrapped extraction.

    A pattern is a phrase of up to ``context_words`` words before or after an identifier. It is considered only
    if at least ``min_selectivity`` of the phrase's occurrences are next to an identifier, which excludes common
    words. Its confidence is ``top kind's weight / (total weight + 1)``, where known identifiers are weighted by
    their confidence and unknown ones by ``unknown_weight``. ``iterations`` limits semantic drift from the seeds.
    """

    context_words: int = 3
    min_selectivity: float = 0.2
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    iterations: int = 5


@dataclass(frozen=True)
class Extraction:
    """Bootstrapping result: trusted ``patterns`` and ``discoveries``, the additional spans keyed by text MD5."""

    patterns: DataFrame
    discoveries: DataFrame


def _extract_mentions(data: bytes, context_words: int) -> Iterator[tuple]:
    """Yield each rule-based or candidate identifier in a text, with its context phrases."""
    text = data.decode(errors="replace") if may_contain_identifier(data) else ""
    rule_spans = find_rule_based_spans(text)
    mentions = [
        (span, get_candidate_form(span.kind), span.kind, True) for span in rule_spans
    ]
    for candidate in find_candidate_spans(text, rule_spans):
        parts = [
            (span, get_candidate_form(span.kind), span.kind, False)
            for span in split_adjacent_identifiers(text, *candidate[1:])
        ]
        mentions += parts or [(candidate, candidate.kind, None, False)]
    for (_, start, end), *metadata in mentions:
        sides = (
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + _CONTEXT_CHARS],
        )
        before, after = (
            side.encode().lower().translate(_TO_SPACES).split() for side in sides
        )
        sizes = range(1, context_words + 1)
        contexts = [
            ("before", b" ".join(before[-size:]))
            for size in sizes
            if size <= len(before)
        ]
        contexts += [
            ("after", b" ".join(after[:size])) for size in sizes if size <= len(after)
        ]
        yield start, end, text[start:end], *metadata, contexts


def _identifier_hash(value_col: str) -> Column:
    """Hash an identifier after normalizing case and removing separators."""
    lowercased = collate(lower(collate(col(value_col), "UNICODE")), "UTF8_BINARY")
    return xxhash64(translate(lowercased, " ()+-/", ""))


def _phrase_hashes(phrases: list[bytes]) -> np.ndarray:
    words = Words(phrases, ALPHANUMERIC)
    phrase_hashes = np.zeros(len(phrases), np.int64)
    for size, hashes in words.gram_hashes(words.counts.max(initial=0)):
        phrase_hashes[words.counts == size] = hashes[
            np.cumsum(words.counts)[words.counts == size] - 1
        ]
    return phrase_hashes


def _count_phrases(
    texts: DataFrame, target_hashes: DataFrame, max_words: int
) -> DataFrame:
    """Count occurrences across all texts of the phrases in ``target_hashes``."""
    broadcast_filter = broadcast_model(texts.sparkSession, HashFilter.of(target_hashes))

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "hash": np.fromiter(counts, np.int64),
                "seen": np.fromiter(counts.values(), np.int64),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = Words([text.lower() for text in chunk.to_pylist()], ALPHANUMERIC)
            for size, hashes in words.gram_hashes(max_words):
                matches = np.unique_counts(
                    hashes[
                        broadcast_filter.value.passes(hashes) & words.completes(size)
                    ]
                )
                counts.update(
                    dict(zip(matches.values.tolist(), matches.counts.tolist()))
                )
            if len(counts) > _PHRASES_IN_MEMORY:
                yield to_record_batch(counts)
                counts.clear()
        yield to_record_batch(counts)

    return aggregate(
        texts.mapInArrow(count_partition, "hash bigint, seen bigint"),
        ["hash"],
        occurrences="sum(seen)",
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: Bootstrapping
) -> DataFrame:
    """Return distinct pattern-identifier edges for patterns that meet the support and selectivity thresholds."""
    contexts = mentions.select("instance", "form", "copies", inline("contexts"))
    edges = materialize(
        aggregate(contexts, [*_PATTERN_COLUMNS, "instance"], uses="sum(copies)")
    )
    min_support = math.ceil(
        settings.min_confidence / (1 - settings.min_confidence) - 1e-9
    )
    supported = aggregate(
        edges, _PATTERN_COLUMNS, instances="count(*)", uses="sum(uses)"
    ).filter(f"instances >= {min_support}")
    supported = materialize(
        supported.withColumn(
            "hash", map_texts(_phrase_hashes, "bigint", utf8("phrase"))
        )
    )
    with_counts = supported.join(
        _count_phrases(texts, supported, settings.context_words), "hash"
    )
    selective = materialize(
        with_counts.filter(f"uses >= {settings.min_selectivity} * occurrences").select(
            *_PATTERN_COLUMNS
        )
    )
    return materialize(lookup(edges.drop("uses"), selective, _PATTERN_COLUMNS, "inner"))


def _trusted_patterns(
    graph: DataFrame, known_ids: DataFrame, settings: Bootstrapping
) -> DataFrame:
    # Sum as decimals so the result does not depend on row order.
    weight_expr = (
        f"sum(CAST(coalesce(confidence, {settings.unknown_weight}) AS decimal(10, 9)))"
    )
    by_kind = aggregate(
        lookup(graph, known_ids, ["instance"]),
        [*_PATTERN_COLUMNS, "kind"],
        weight=weight_expr,
    )
    top_kind_expr = "max(struct(weight, kind)) FILTER (WHERE kind IS NOT NULL)"
    weights = aggregate(
        by_kind, _PATTERN_COLUMNS, top=top_kind_expr, total="sum(weight)"
    )
    scored = select_columns(
        weights,
        *_PATTERN_COLUMNS,
        kind="top.kind",
        confidence="double(top.weight) / (double(total) + 1)",
    )
    return scored.filter(f"confidence >= {settings.min_confidence}")


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    """Select the highest-confidence kind for each identifier, breaking ties by kind name descending."""
    return aggregate(
        candidates, ["instance"], best="max(struct(confidence, kind))"
    ).select("instance", "best.*")


def bootstrap_extraction(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: Bootstrapping = Bootstrapping(),
    text: str = "text",
) -> Extraction:
    """Learn context patterns from all documents and find identifiers that the rules miss.

    ``seeds`` may supply additional ``(kind, value)`` identifiers of any kind. Pattern support counts distinct
    identifiers, so duplicate documents cannot make a pattern trusted.
    """
    if settings.iterations < 1 or not 0 < settings.min_confidence < 1:
        raise ValueError(
            "Bootstrapping needs an iteration, and a min_confidence between 0 and 1"
        )
    texts = docs.select(utf8(text).alias("text"))
    context_words = settings.context_words
    extracted = map_texts(
        lambda chunk: [list(_extract_mentions(data, context_words)) for data in chunk],
        _MENTIONS_SCHEMA,
        col("text"),
    )
    exploded = texts.select(md5("text").alias("content"), inline(extracted)).withColumn(
        "instance", _identifier_hash("value")
    )
    group_cols = [
        "content",
        "start",
        "end",
        "instance",
        "form",
        "seed_kind",
        "evident",
        "contexts",
    ]
    mentions = materialize(aggregate(exploded, group_cols, copies="count(*)"))

    seed_ids = select_columns(mentions, "instance", kind="seed_kind")
    if seeds is not None:
        seed_ids = seed_ids.unionByName(
            seeds.dropna().select(_identifier_hash("value").alias("instance"), "kind")
        )
    known_ids = materialize(
        _select_most_confident(derive(seed_ids.dropna(), confidence="1D"))
    )
    graph = _build_pattern_graph(texts, mentions, settings)
    for _ in range(settings.iterations):
        patterns = materialize(_trusted_patterns(graph, known_ids, settings))
        matched_ids = lookup(graph, patterns, _PATTERN_COLUMNS, "inner").select(
            *known_ids.columns
        )
        previous_ids = known_ids
        known_ids = materialize(
            _select_most_confident(known_ids.unionByName(matched_ids))
        )
        if known_ids.count() == previous_ids.count():
            break

    confirmed = lookup(mentions.filter("NOT evident"), known_ids, ["instance"], "inner")
    spans_expr = "collect_list(struct(kind, start, end, confidence, false AS evident))"
    return Extraction(
        patterns, materialize(aggregate(confirmed, ["content"], spans=spans_expr))
    )


def _with_discoveries(
    docs: DataFrame, extraction: Extraction, text: str, output_col: str
) -> DataFrame:
    hash_col = unused_name("content")
    joined = lookup(
        docs.withColumn(hash_col, md5(utf8(text))),
        extraction.discoveries.toDF(hash_col, output_col),
        [hash_col],
    )
    return joined.withColumn(
        output_col, coalesce(output_col, array().cast(_SPANS_SCHEMA))
    ).drop(hash_col)


def find_personal_data(
    docs: DataFrame, extraction: Extraction | None = None, text: str = "text"
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end``, ``confidence`` and ``evident`` (matched by a rule).

    Offsets are in code points, and spans are sorted by start, then kind. Rule-based spans of different kinds
    may overlap; discovered spans never overlap another span. Null and empty texts have no spans. ``extraction``
    is the result of :func:`bootstrap_extraction` on these documents, computed with default settings if omitted.
    """

    def match_rules(data: bytes) -> list[tuple]:
        matches = (
            find_rule_based_spans(data.decode(errors="replace"))
            if may_contain_identifier(data)
            else []
        )
        return [(*span, 1.0, True) for span in matches]

    def span_sort_key(span: Column) -> Column:
        return span["start"] * (len(IDENTIFIER_KINDS) + 1) + array_position(
            lit(list(IDENTIFIER_KINDS)), span["kind"]
        )

    rule_col = unused_name("evident")
    discovered_col = unused_name("discovered")
    scanned = docs.withColumn(
        rule_col,
        map_texts(
            lambda texts: list(map(match_rules, texts)), _SPANS_SCHEMA, utf8(text)
        ),
    )
    annotated = _with_discoveries(
        scanned,
        extraction or bootstrap_extraction(docs, text=text),
        text,
        discovered_col,
    )
    spans = array_sort(
        concat(rule_col, discovered_col),
        lambda a, b: sign(span_sort_key(a) - span_sort_key(b)).cast("int"),
    )
    return with_struct_fields(annotated, struct(spans.alias("spans"))).drop(
        rule_col, discovered_col
    )


def _redact(data: bytes, discovered: list[dict]) -> str | None:
    """Return the masked text, or None if there is nothing to redact."""
    text = data.decode(errors="replace") if may_contain_identifier(data) else ""
    spans = find_rule_based_spans(text) + [
        Span(span["kind"], span["start"], span["end"]) for span in discovered
    ]
    if not spans:
        return None
    # Rescan after masking: an identifier may only match once an adjacent one has been masked.
    while spans:
        text = mask(text, spans)
        spans = find_rule_based_spans(text)
    return text


def redact_personal_data(
    docs: DataFrame, extraction: Extraction | None = None, text: str = "text"
) -> DataFrame:
    """Replace each PII span with a tag such as ``<PHONE>``. Nulls and texts without spans are returned unchanged.

    The output contains no rule-based matches.
    """
    discovered_col = unused_name("discovered")
    annotated = _with_discoveries(
        docs, extraction or bootstrap_extraction(docs, text=text), text, discovered_col
    )
    masked = map_texts(
        lambda *columns: list(map(_redact, *columns)),
        "string",
        utf8(text),
        col(discovered_col),
    )
    return annotated.withColumn(text, coalesce(masked, named(text))).drop(
        discovered_col
    )
