"""Vectorized word tokenization and n-gram fingerprinting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from startgate.llm.arrays import expand_ranges, splitmix64, to_bytes_and_offsets

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts on runs of separators. ``lower`` affects only ASCII letters. Null texts have no words."""
        data, text_offsets = to_bytes_and_offsets(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = text_offsets[text_offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]
        byte_starts = np.flatnonzero(is_word_start)

        word_bytes = (data.lower() if lower else data).translate(None, separators)
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(byte_starts), buffers
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(byte_starts, text_offsets),
            byte_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.vocabulary, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()[self.ids]
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        data, offsets = to_bytes_and_offsets(self.vocabulary)
        lengths = np.diff(offsets)
        # Read words in 8-byte chunks and mix each chunk with the number of bytes remaining.
        word_ids, chunk_ids = expand_ranges(np.zeros_like(lengths), (lengths + 7) // 8)
        remaining = lengths[word_ids] - 8 * chunk_ids
        sliding_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        values = sliding_view[offsets[word_ids] + 8 * chunk_ids] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        chunk_hashes = splitmix64(
            splitmix64(values) + splitmix64(remaining + (seed << 32))
        )
        return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_ids == 0))[self.ids]


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit fingerprint for each sliding window of ``width`` word hashes, indexed by start position."""
    fingerprints = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        fingerprints *= _HASH_MULTIPLIER
        fingerprints += hashes[shift : shift + len(fingerprints)]
    return splitmix64(fingerprints)
