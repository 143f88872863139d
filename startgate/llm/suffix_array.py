"""Word-level suffix array over one shard of texts, with batched phrase search."""

from typing import NamedTuple

import numpy as np

from startgate.llm.arrays import run_start_mask
from startgate.llm.words import Words

_SENTINEL = -1


class Matches(NamedTuple):
    """Per query suffix: the longest match's length and one location, and the suffix array range matching its window."""

    longest: np.ndarray
    location: np.ndarray
    first_slot: np.ndarray
    n_slots: np.ndarray


class SuffixArray:
    """All suffixes of the texts, sorted lexicographically by word ID. Matches never cross text boundaries."""

    def __init__(self, words: Words):
        self._vocabulary = words.vocabulary
        n_texts = len(words.counts)
        # Append a unique terminator to each text, greater than any word ID.
        self._symbols = np.insert(
            words.ids, words.offsets[1:], len(words.vocabulary) + np.arange(n_texts)
        )
        self._ends = words.offsets[1:] + np.arange(n_texts)
        self._suffixes = sort_suffixes(self._symbols)

    def word_at(self, slots: np.ndarray) -> np.ndarray:
        """Map suffix array indices to word offsets in the concatenated texts, excluding terminators."""
        positions = self._suffixes[slots]
        return positions - np.searchsorted(self._ends, positions)

    def search(self, phrases: Words, window: np.ndarray) -> Matches:
        """Find the longest match for each suffix of ``phrases``, narrowing its search range one word at a time.

        ``window`` gives, per suffix, the prefix length in words for which to find all occurrences, or 0 to skip this.
        """
        ends = phrases.offsets[1:]
        query = np.insert(phrases.ids_in(self._vocabulary), ends, _SENTINEL)
        window = np.insert(window, ends, 0)
        longest, low, first_slot, n_slots = np.zeros((4, len(query)), np.int64)
        high = np.full(len(query), len(self._suffixes))
        is_derived = np.zeros(len(query), bool)
        active = np.flatnonzero(query != _SENTINEL)
        depth = 0
        while len(active):
            word_ids = query[active + depth]
            start = self._first_at_least(word_ids, depth, low[active], high[active])
            end = self._first_at_least(word_ids + 1, depth, start, high[active])
            active, start, end = (
                active[end > start],
                start[end > start],
                end[end > start],
            )
            # If a suffix occurs wherever its successor does, its longest match is one word longer than the successor's.
            # Deriving the result instead of searching further keeps long verbatim copies linear in time.
            successor = active + 1
            is_tied = (
                (depth > 0)
                & (longest[successor] == depth)
                & (high[successor] - low[successor] == end - start)
            )
            depth += 1
            longest[active], low[active], high[active] = depth, start, end
            complete = window[active] == depth
            first_slot[active[complete]], n_slots[active[complete]] = (
                start[complete],
                (end - start)[complete],
            )
            is_derived[active] = is_tied & (depth >= window[active])
            active = active[~is_derived[active] & (query[active + depth] != _SENTINEL)]

        index = np.arange(len(query))
        anchors = np.flatnonzero(~is_derived)
        anchor = anchors[np.searchsorted(anchors, index)]
        results = (
            longest[anchor] + anchor - index,
            self.word_at(low[anchor]) - (anchor - index),
            first_slot,
            n_slots,
        )
        return Matches(
            *(np.delete(values, ends + np.arange(len(ends))) for values in results)
        )

    def _first_at_least(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is at least the given word ID."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self._symbols[self._suffixes[middle] + depth] < word_ids[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    depth, keys = 63 // bits, np.zeros(size, np.int64)
    for shift in range(min(depth, size)):
        keys[: size - shift] |= symbols[shift:].astype(np.int64) << bits * (
            depth - 1 - shift
        )

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied][order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        # Re-sort only the suffixes that are still tied on their first ``depth`` symbols.
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied, starts = tied[is_tied], starts[is_tied]
        keys = ranks[starts] * size + ranks[starts + depth]
        depth *= 2
    return suffixes
