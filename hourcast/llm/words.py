"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_SPACES = string.whitespace.encode()
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Tokenizer lookup tables that map each byte to a class. A word is a run of bytes with the same non-zero class.
NON_WHITESPACE = bytes(byte not in _SPACES for byte in range(256))
ALPHANUMERIC = bytes(byte in _LETTERS_AND_DIGITS for byte in range(256))
ALPHANUMERIC_OR_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))

# 2**64 divided by the golden ratio, as a signed integer: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.int64(0x9E3779B97F4A7C15 - 2**64)


class Words:
    """The tokenized words of a batch of texts, in input order.

    ``counts`` has one entry per text. ``rows`` (text index), ``positions`` (word index within the text),
    ``starts`` and ``ends`` (byte offsets within the text) and ``ids`` have one entry per word. Two words
    share an id if and only if they are equal.
    """

    def __init__(self, texts: list[bytes], class_table: bytes):
        joined = b"\n".join([b"", *texts, b""])
        byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
        offsets = np.append(
            0, np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        )
        runs = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
        )
        self._cuts = offsets
        self._runs = np.flatnonzero(byte_classes[offsets[:-1]])
        self._words = runs.take(self._runs)
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._firsts = np.searchsorted(offsets[self._runs], self._origins)
        self.counts = np.diff(self._firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.rows)

    @cached_property
    def positions(self) -> np.ndarray:
        return np.arange(len(self)) - self._firsts[self.rows]

    @cached_property
    def starts(self) -> np.ndarray:
        return self._cuts[self._runs] - self._origins[self.rows]

    @cached_property
    def ends(self) -> np.ndarray:
        return self._cuts[self._runs + 1] - self._origins[self.rows]

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self._words.dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        return self._coded.indices.to_numpy()

    def phrase(self, last_idx: int, size: int) -> bytes:
        """Return the ``size`` words ending at index ``last_idx``, joined by spaces."""
        return b" ".join(self._words[last_idx - size + 1 : last_idx + 1].to_pylist())

    def gram_hashes(self, max_size: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size up to ``max_size`` with the 64-bit hashes of the n-grams ending at each word.

        Hashes are only valid where :meth:`completes` is true.
        """
        vocabulary = self._coded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)[self.ids]
        ngram_hashes = np.zeros_like(word_hashes)
        for size in range(1, max_size + 1):
            ngram_hashes = np.roll(ngram_hashes, 1) * _HASH_MULTIPLIER + word_hashes
            yield size, ngram_hashes

    def completes(self, size: int) -> np.ndarray:
        """Return a mask of the words that end an n-gram of this size without crossing a text boundary."""
        return self.positions >= size - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, values, len(self.counts))


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning a mask of the keys found and their indices in the array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]
