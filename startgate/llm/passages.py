"""Substring deduplication using Aho-Corasick automata of repeated passages.

Repeated passages are extracted from the earlier documents that contain them. A single automaton
would grow with the corpus, so matching is sharded by target document: each shard builds an
Aho-Corasick automaton from its own candidate passages and scans its full texts with it.
A word is removed only where the automaton finds an exact match with an earlier document's words.
"""

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from startgate.llm.arrays import (
    bounded_slices,
    merge_spans,
    to_bytes_and_offsets,
    build_span_lists,
    split_batches_by_bytes,
)
from startgate.llm.recurrence import find_repeats
from startgate.llm.tables import select_id_and_text, store
from startgate.llm.words import Words

WINDOW_WORDS = 13
# Text size per shard of documents, and the maximum number of passage words per automaton.
SHARD_BYTES = 512 << 10
AUTOMATON_WORDS = 200_000

# Each word is encoded as three symbols from disjoint alphabets. This aligns matches to word boundaries
# and limits each state to 64 transitions, which matters because pyahocorasick searches them linearly.
_SYMBOLS_PER_WORD, _SYMBOL_BITS = 3, 6
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, length: long>>, text binary"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, always against the input texts.
    Each input row yields ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based word
    offsets, and ``text`` without those words and their trailing whitespace. Other columns are ignored.

    A null text is treated as empty. Repeats within a single document are kept. Rows that share a
    ``doc_id`` are assumed to be copies of one document and get identical results. A row with a null id
    has no ordering, so nothing is removed from it and it causes no removals from other rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_id_and_text(docs)
    # Use the same rows as sources and targets, so that both joins can reuse one shuffle of the texts.
    with_id = texts.filter(isnotnull("doc_id"))
    without_id = texts.filter(isnull("doc_id"))
    candidates = (
        find_repeated_passages(with_id, window)
        .groupBy("doc_id")
        .agg(collect_list(struct("source_id", "length", "passage")).alias("passages"))
    )
    # Keep the join second: Spark retains the aliases of a union's first branch, which would prevent shuffle reuse.
    targets = without_id.unionByName(
        with_id.join(candidates, "doc_id", "left"), allowMissingColumns=True
    )
    return targets.mapInArrow(_remove_passages_from_shards, _RESULT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def find_repeated_passages(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the rows of ``find_repeats`` with each ``passage`` extracted from its source document."""
    repeats = store(find_repeats(texts, window))
    # The number of distinct spans per source is bounded by its length, however many documents repeat it.
    spans = repeats.groupBy("source_id").agg(
        collect_set(struct("start", "length")).alias("spans")
    )
    passages = (
        texts.join(spans, col("doc_id") == col("source_id"))
        .select(
            "source_id",
            "spans",
            regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0).alias("words"),
        )
        .select("source_id", "words", inline("spans"))
        .filter(col("start") + col("length") <= size("words"))
        .withColumn(
            "passage",
            array_join(F.slice("words", col("start") + 1, col("length")), " "),
        )
        .drop("words")
        # Deduplicate so that duplicate source rows do not fan out the join below.
        .distinct()
    )
    return repeats.join(passages.hint("shuffle_hash"), ["source_id", "start", "length"])


def _remove_passages_from_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in split_batches_by_bytes(batches, SHARD_BYTES):
        words, passages = Words.of(shard["text"]), shard["passages"].flatten()
        matches = [
            span
            for chunk in bounded_slices(
                passages.field("length").to_numpy(), AUTOMATON_WORDS
            )
            for span in _find_later_occurrences(
                passages[chunk], shard["doc_id"].to_pylist(), words
            )
        ]
        rows, starts, ends = merge_spans(
            *np.array(matches, np.int64).reshape(-1, 2).T, words.offsets
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(rows, ends - starts, len(shard)).astype(
                    np.int64
                ),
                "removed": build_span_lists(rows, starts, ends, words.offsets),
                "text": _remove_spans(shard["text"], words, zip(rows, starts, ends)),
            }
        )


def _find_later_occurrences(
    passages: pa.StructArray, doc_ids: list[int | None], words: Words
) -> Iterator[tuple[int, int]]:
    """Yield the half-open word range of every passage match in a document with a larger id than its source."""
    passage_words = Words.of(passages.field("passage"))
    automaton = ahocorasick.Automaton()
    for pattern, source_id in zip(
        _encode_as_symbols(passage_words.ids, passage_words.offsets),
        passages.field("source_id").to_pylist(),
    ):
        entry = (source_id, len(pattern) // _SYMBOLS_PER_WORD)
        automaton.add_word(pattern, min(entry, automaton.get(pattern, entry)))
    automaton.make_automaton()

    encoded_texts = _encode_as_symbols(
        words.ids_in(passage_words.vocabulary), words.offsets
    )
    for doc_id, offset, encoded_text in zip(
        doc_ids, words.offsets.tolist(), encoded_texts
    ):
        for last_symbol, (source_id, length) in automaton.iter(encoded_text):
            if doc_id is not None and source_id < doc_id:
                end = offset + (last_symbol + 1) // _SYMBOLS_PER_WORD
                yield end - length, end


def _encode_as_symbols(ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Encode each text as automaton symbols. The out-of-vocabulary id -1 never collides with a known word."""
    alphabet_size = 1 << _SYMBOL_BITS
    digits = [
        ((ids >> _SYMBOL_BITS * position) & (alphabet_size - 1))
        + alphabet_size * position
        for position in range(_SYMBOLS_PER_WORD)
    ]
    symbols = (np.column_stack(digits) + 1).astype(np.uint8).tobytes().decode("latin-1")
    symbol_offsets = (offsets * _SYMBOLS_PER_WORD).tolist()
    return [
        symbols[start:end] for start, end in zip(symbol_offsets, symbol_offsets[1:])
    ]


def _remove_spans(
    texts: pa.Array, words: Words, spans: Iterable[tuple[int, int, int]]
) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    byte_starts = np.append(words.byte_starts, len(data))
    segments = [[] for _ in range(len(texts))]
    cursors = offsets[:-1].copy()
    for row, start, end in spans:
        segments[row].append(data[cursors[row] : byte_starts[start]])
        cursors[row] = byte_starts[end]
    tails = (data[start:end] for start, end in zip(cursors, offsets[1:]))
    return pa.array(
        [b"".join([*parts, tail]) for parts, tail in zip(segments, tails)], pa.binary()
    )
