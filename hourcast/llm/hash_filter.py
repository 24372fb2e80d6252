"""A Bloom filter of bounded size, so it can be broadcast regardless of how many hashes it contains."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hourcast.frames import aggregate, select_columns

# Offsets of the 6-bit fields of a hash that select which filter bits it sets.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class HashFilter:
    """A blocked Bloom filter of at most 32 MB, with no false negatives and few false positives.

    Each hash sets three bits in one 64-bit word, so a lookup needs a single memory read.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "HashFilter":
        """Build a filter from the ``hash`` column of a DataFrame of any size."""
        n_words = 1 << min(max(df.count().bit_length(), 14), 22)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        masks = select_columns(df, place=f"hash & {n_words - 1}", bits=mask_expr)
        nonzero_words = aggregate(masks, ["place"], bits="bit_or(bits)").toArrow()
        bits = np.zeros(n_words, np.int64)
        bits[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self.bits[hashes & (len(self.bits) - 1)]
        matches = (words >> (hashes >> _BIT_SHIFTS[0] & 63)) & 1 == 1
        candidates = np.flatnonzero(matches)
        for shift in _BIT_SHIFTS[1:]:
            matches[candidates] &= (
                words[candidates] >> (hashes[candidates] >> shift & 63)
            ) & 1 == 1
        return matches
