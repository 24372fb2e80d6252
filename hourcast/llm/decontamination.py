"""Find and remove the passages that training documents share with evaluation benchmarks.

Texts are normalised to alphanumeric tokens with A-Z lower-cased, so matching ignores case, punctuation and
spacing. The hashes of the benchmark's windows (word n-grams) are broadcast, every document window is tested
against them, and each candidate hit is verified by comparing the actual words.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, lit, md5, struct, when

from hourcast.frames import aggregate, unused_name
from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.hash_filter import HashFilter
from hourcast.llm.tasks import map_texts, broadcast_model
from hourcast.llm.words import ALPHANUMERIC, Words
from hourcast.operators.joins import fits_broadcast, lookup
from hourcast.sources.scratch import materialize

WINDOW_WORDS = 10

# Replaces a removed span. The ellipsis counts as a word, so the words on either side do not become adjacent.
OMISSION_MARKER = "[…]"

_REPORT_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, hit_spans array<struct<start: bigint, end: bigint>>"
_HIT_SCHEMA = "struct<first: bigint, last: bigint, start: bigint, end: bigint>"


class Hit(NamedTuple):
    """An occurrence of a window in a document: its first and last word positions, and its byte range."""

    first: int
    last: int
    start: int
    end: int


def _tokenize_lowercase(texts: list[bytes]) -> Words:
    return Words([text.lower() for text in texts], ALPHANUMERIC)


def benchmark_windows(
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return the distinct ``(item_id, size, hash, window)`` rows of a benchmark.

    An item shorter than ``window_words`` produces a single window, and an item with no words produces none.
    """

    def extract_windows(texts: list[bytes]) -> list[list[tuple]]:
        words = _tokenize_lowercase(texts)
        windows_by_row = [[] for _ in texts]
        sizes = np.minimum(words.counts, window_words)[words.rows]
        for size, hashes in words.gram_hashes(window_words):
            for last in np.flatnonzero((sizes == size) & words.completes(size)):
                windows_by_row[words.rows[last]].append(
                    (size, hashes[last], words.phrase(last, size))
                )
        return windows_by_row

    windows_col = map_texts(
        extract_windows,
        "array<struct<size: int, hash: bigint, window: binary>>",
        utf8(text),
    )
    return materialize(
        benchmark.select(
            named(key).cast("string").alias("item_id"), inline(windows_col)
        ).distinct()
    )


@dataclass(frozen=True)
class WindowHashes:
    """A benchmark's window sizes and a Bloom filter of its window hashes."""

    sizes: frozenset[int]
    hashes: HashFilter

    def candidates(self, words: Words) -> Iterator[tuple[int, int, bytes, Hit]]:
        """Yield the row index, hash, phrase and location of every window that may be in the benchmark."""
        for size, hashes in words.gram_hashes(max(self.sizes, default=0)):
            if size in self.sizes:
                for last in np.flatnonzero(
                    self.hashes.passes(hashes) & words.completes(size)
                ).tolist():
                    first = last - size + 1
                    hit = Hit(
                        words.positions[first],
                        words.positions[last],
                        words.starts[first],
                        words.ends[last],
                    )
                    yield words.rows[last], hashes[last], words.phrase(last, size), hit


def _build_report(
    n_words: int, hits: Iterable[Hit], item_ids: Iterable[str | None]
) -> tuple:
    merged: list[Hit] = []
    for hit in sorted(hits):
        if not merged or hit.first > merged[-1].last:
            merged.append(hit)
        elif hit.last > merged[-1].last:
            merged[-1] = merged[-1]._replace(last=hit.last, end=hit.end)
    n_hit = sum(span.last - span.first + 1 for span in merged)
    return (
        n_words,
        n_hit,
        sorted(set(item_ids) - {None}),
        [(span.start, span.end) for span in merged],
    )


def _verify_by_broadcast(
    docs: DataFrame, windows: DataFrame, index: WindowHashes, text: str
) -> DataFrame:
    """Verify candidates against a broadcast copy of the windows, avoiding a shuffle."""
    broadcast = broadcast_model(
        docs.sparkSession, (index, windows.toArrow().sort_by("hash").combine_chunks())
    )

    def scan_texts(texts: list[bytes]) -> list[tuple]:
        (hash_index, table), words = broadcast.value, _tokenize_lowercase(texts)
        hashes = table["hash"].to_numpy()
        items_by_window = {}
        hits = defaultdict(list)
        matched = defaultdict(set)
        for row, window_hash, window, hit in hash_index.candidates(words):
            if window not in items_by_window:
                hash_range = slice(
                    hashes.searchsorted(window_hash),
                    hashes.searchsorted(window_hash, "right"),
                )
                entries = zip(
                    table["item_id"][hash_range].to_pylist(),
                    table["window"][hash_range].to_pylist(),
                )
                items_by_window[window] = [
                    item_id for item_id, item_window in entries if item_window == window
                ]
            if items_by_window[window]:
                hits[row].append(hit)
                matched[row].add(window)
        return [
            _build_report(
                n_words,
                hits[row],
                (
                    item_id
                    for window in matched[row]
                    for item_id in items_by_window[window]
                ),
            )
            for row, n_words in enumerate(words.counts)
        ]

    return with_struct_fields(docs, map_texts(scan_texts, _REPORT_SCHEMA, utf8(text)))


def _verify_by_join(
    docs: DataFrame, windows: DataFrame, index: WindowHashes, text: str
) -> DataFrame:
    """Verify candidates with a join when there are too many windows to broadcast. Duplicate texts are verified once."""
    broadcast = broadcast_model(docs.sparkSession, index)

    def find_candidates(texts: list[bytes]) -> list[list[tuple]]:
        candidates_by_row = [[] for _ in texts]
        for row, _, window, hit in broadcast.value.candidates(
            _tokenize_lowercase(texts)
        ):
            candidates_by_row[row].append((window, tuple(hit)))
        return candidates_by_row

    def build_reports(
        texts: list[bytes], hit_lists: list, item_id_lists: list
    ) -> list[tuple]:
        rows = zip(_tokenize_lowercase(texts).counts, hit_lists, item_id_lists)
        return [
            _build_report(n_words, (Hit(**hit) for hit in hits or ()), ids or ())
            for n_words, hits, ids in rows
        ]

    hash_col, hits_col, items_col = map(unused_name, ("content", "hits", "items"))
    keyed = docs.withColumn(hash_col, md5(utf8(text)))
    candidates_col = map_texts(
        find_candidates,
        f"array<struct<window: binary, hit: {_HIT_SCHEMA}>>",
        utf8(text),
    )
    candidates = materialize(keyed.select(hash_col, inline(candidates_col)).distinct())
    verified = lookup(
        candidates, windows.select("window", "item_id"), ["window"], "inner"
    )
    hits_by_text = materialize(
        aggregate(
            verified,
            [hash_col],
            **{hits_col: "collect_set(hit)", items_col: "collect_set(item_id)"},
        )
    )
    report = map_texts(
        build_reports, _REPORT_SCHEMA, utf8(text), col(hits_col), col(items_col)
    )
    return with_struct_fields(lookup(keyed, hits_by_text, [hash_col]), report).drop(
        hash_col, hits_col, items_col
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans``, given a benchmark of ``(item_id, text)``.

    ``n_hit`` counts the words covered by any matching window. ``hit_spans`` are the UTF-8 byte ranges of the
    matches, and ``item_ids`` the distinct ids of the matched items, sorted as strings. An item with a null id
    still produces hits but is omitted from ``item_ids``. A null or empty text has no words and no hits.
    """
    windows = benchmark_windows(benchmark, window_words)
    index = WindowHashes(
        frozenset(windows.select(collect_set("size")).first()[0]),
        HashFilter.of(windows),
    )
    verify = _verify_by_broadcast if fits_broadcast(windows) else _verify_by_join
    return verify(docs, windows, index, text)


def _with_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, text: str
) -> DataFrame:
    """Find contamination with each input row nested in a ``row`` struct, so no input column is overwritten."""
    nested = docs.select(struct("*").alias("row"), named(text).alias("text"))
    return find_contamination(nested, benchmark, window_words)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that contain any benchmark window. The remaining rows are unchanged."""
    return (
        _with_spans(docs, benchmark, window_words, text)
        .filter("n_hit = 0")
        .select("row.*")
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    gap: str = OMISSION_MARKER,
) -> DataFrame:
    """Replace each contaminated span with ``gap``, keeping all rows. Clean texts and nulls are unchanged.

    If ``gap`` contains no word (e.g. a line break), the surrounding words become adjacent and may form a new match.
    """

    def replace_spans(content: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        return gap.encode().join(content[start:end] for start, end in zip(starts, ends))

    is_contaminated = col("n_hit") > 0
    udf_input = when(is_contaminated, utf8("text")).otherwise(lit(b""))
    cleaned = map_texts(
        lambda *cols: list(map(replace_spans, *cols)),
        "binary",
        udf_input,
        col("hit_spans"),
    ).cast("string")
    temp_col = unused_name("text")
    annotated = _with_spans(docs, benchmark, window_words, text)
    result = annotated.select(
        "row.*", when(is_contaminated, cleaned).otherwise(col("text")).alias(temp_col)
    )
    return result.withColumn(text, col(temp_col)).drop(temp_col)
