"""Compute shingle sets and b-bit MinHash signatures for batches of texts."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from startgate.llm.arrays import (
    bounded_slices,
    distinct,
    splitmix64,
    lengths_to_offsets,
)
from startgate.llm.words import Words, window_fingerprints

# Sized so that a batch of shingles stays in the CPU cache across all hash functions.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and MinHash LSH parameters for candidate generation.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent`` percent. A signature holds the lowest ``bits`` bits of each of ``n_hashes``
    MinHash values. The LSH bands and the estimate cutoff are derived so that each has a false negative
    rate of at most ``miss_chance`` for pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_hashes: int = 256
    bits: int = 2
    miss_chance: float = 2e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "A signature takes 1, 2, 4 or 8 bits per hash and must fill whole 64-bit words"
            )
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The threshold is a percentage above 0, and a shingle has at least one word"
            )

    @property
    def band_rows(self) -> int:
        """The largest LSH band size whose false negative rate at the threshold is within ``miss_chance``."""
        similarity = self.min_percent / 100
        miss_rates = {
            rows: (1 - similarity**rows) ** (self.n_hashes // rows)
            for rows in range(1, self.n_hashes + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= self.miss_chance
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The Jaccard estimate cutoff, from the binomial ``miss_chance`` quantile for a pair at the threshold."""
        n = self.n_hashes
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            math.comb(n, k) * (1 - p_mismatch) ** k * p_mismatch ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            next(
                k for k, probability in enumerate(cdf) if probability > self.miss_chance
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints. Short texts are padded to one shingle."""
        words = Words.of(texts, lower=True)
        width = self.shingle_words
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = window_fingerprints(hashes, width)
        offsets = lengths_to_offsets(words.counts + padding).tolist()
        return [
            distinct(shingles[start : max(start, end - width + 1)])
            for start, end in zip(offsets, offsets[1:])
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash values of each set, rehashed so that all bits are uniformly distributed."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty_rows = np.flatnonzero(sizes)
        multipliers = splitmix64(np.arange(1, self.n_hashes + 1)).astype(np.uint32) | 1
        min_hashes = np.zeros((self.n_hashes, len(shingle_sets)), np.uint32)
        for batch in bounded_slices(sizes[non_empty_rows], _SHINGLE_BATCH_SIZE):
            rows = non_empty_rows[batch]
            shingles = (
                np.concatenate([shingle_sets[row] for row in rows]).astype(np.uint32)
                | 1
            )
            starts = lengths_to_offsets(sizes[rows])[:-1]
            permuted = np.empty_like(shingles)
            for values, multiplier in zip(min_hashes, multipliers):
                values[rows] = np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
        return splitmix64(np.ascontiguousarray(min_hashes.T))

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH key per set and band. Sets with identical MinHash values in a band share its key."""
        rows = self.band_rows
        n_bands = self.n_hashes // rows
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(rows):
            keys = splitmix64(keys + min_hashes[:, row : n_bands * rows : rows])
        return keys.view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` bits of each set's MinHash values into 64-bit words."""
        fields = (min_hashes & ((1 << self.bits) - 1)).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs by counting mismatched fields."""
        mismatches = left ^ right
        for shift in (1, 2, 4):
            if shift < self.bits:
                mismatches |= mismatches >> shift
        mismatches &= sum(1 << offset for offset in range(0, 64, self.bits))
        return self._corrected(
            self.n_hashes - np.bitwise_count(mismatches).sum(axis=-1, dtype=np.int64)
        )

    def _corrected(self, n_matches):
        """Convert a match count to a Jaccard estimate, correcting for random b-bit collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.n_hashes - p_collision) / (1 - p_collision)
