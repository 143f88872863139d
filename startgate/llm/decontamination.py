"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array for one shard of documents at a time and binary-searches it for every
benchmark suffix. Documents are searched in their input partitions; only the results are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from startgate.llm.arrays import (
    distinct_pairs,
    expand_ranges,
    group_values_by_row,
    merge_spans,
    run_start_mask,
    build_span_lists,
    split_batches_by_bytes,
)
from startgate.llm.suffix_array import Matches, SuffixArray
from startgate.llm.tables import broadcast_if_small, select_id_and_text, or_empty, store
from startgate.llm.words import PUNCTUATION, Words

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
# Target size of each broadcast block of benchmark text. Each block takes one pass over the documents.
BLOCK_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 32
_CONTAMINATION_SCHEMA = "doc_id long, text_key long, n_words long, hits array<struct<start: long, length: long>>, item_ids array<string>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match an n-gram from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter.

    Return ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``hits`` (spans in zero-based word
    offsets), ``n_hit`` (the number of words covered), ``item_ids`` (sorted, as strings) and
    ``contaminated``. Null texts have no words. Items with a null id produce hits but are omitted from
    ``item_ids``. Duplicate rows are deduplicated; different texts with the same or a null id are
    evaluated separately. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    shard_results = _search_shards(
        docs,
        benchmark,
        window,
        block_bytes,
        _ShardSearch.findings,
        _CONTAMINATION_SCHEMA,
    )
    merged = shard_results.groupBy("doc_id", "text_key", "n_words").agg(
        sort_array(flatten(collect_set("hits"))).alias("hits"),
        sort_array(
            array_distinct(array_compact(flatten(collect_set("item_ids"))))
        ).alias("item_ids"),
    )
    return merged.withColumns(
        {"n_hit": _count_covered_words(col("hits")), "contaminated": size("hits") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags. Other rows, including duplicates, are unchanged."""
    shard_results = _search_shards(
        docs,
        benchmark,
        window,
        BLOCK_BYTES,
        _ShardSearch.findings,
        _CONTAMINATION_SCHEMA,
    )
    contaminated = broadcast_if_small(
        shard_results.filter(size("hits") > 0).select("doc_id", "text_key")
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        _text_hash(docs["text"]) == contaminated["text_key"]
    )
    return docs.join(contaminated, join_condition, "left_anti")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match across all shards for each item that shares a word with the documents.

    The match is ``length`` words long, starting at word ``item_start`` of the item and word ``doc_start``
    of ``doc_id``. Ties go to the earliest match in the item; any of its document locations may be returned.
    """
    shard_results = _search_shards(
        docs,
        benchmark,
        WINDOW_WORDS,
        block_bytes,
        _ShardSearch.longest,
        _LONGEST_MATCH_SCHEMA,
    )
    sort_key = struct(-col("length"), "item_start", "doc_id", "doc_start")
    best_match = min_by(struct("item_start", "length", "doc_id", "doc_start"), sort_key)
    return (
        shard_results.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


class _BenchmarkBlock:
    """A block of benchmark items, with the item row, position and n-gram length for each word."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].combine_chunks()
        self.words = Words.of(items["text"].combine_chunks(), PUNCTUATION, lower=True)
        word_counts = self.words.counts
        self.rows, self.positions = expand_ranges(
            np.zeros_like(word_counts), word_counts
        )
        ngram_lengths = np.minimum(word_counts, window)[self.rows]
        self.windows = np.where(
            self.positions + ngram_lengths <= word_counts[self.rows], ngram_lengths, 0
        )


class _ShardSearch:
    """Results of searching one document shard for every suffix in a benchmark block."""

    def __init__(self, shard: pa.RecordBatch, items: _BenchmarkBlock):
        self._shard, self._items = shard, items
        self._words = Words.of(shard["text"], PUNCTUATION, lower=True)
        self._index = SuffixArray(self._words)
        self._matches: Matches = self._index.search(items.words, items.windows)

    def findings(self) -> pa.RecordBatch:
        """Return the hit spans and matching item ids for each document."""
        matches = self._matches
        items = self._items
        offsets = self._words.offsets
        matched = np.flatnonzero(matches.n_slots)
        # Identical n-grams share a suffix array range, so deduplicate the ranges before expanding them.
        ranges = np.column_stack(
            [
                matches.first_slot[matched],
                matches.n_slots[matched],
                items.windows[matched],
            ]
        )
        ranges, match_range_ids = np.unique(ranges, axis=0, return_inverse=True)
        hit_range_ids, slots = expand_ranges(ranges[:, 0], ranges[:, 1])
        starts = self._index.word_at(slots)
        hits = merge_spans(starts, starts + ranges[hit_range_ids, 2], offsets)

        doc_rows, doc_range_ids = distinct_pairs(self._row_of(starts), hit_range_ids)
        item_range_ids, item_rows = distinct_pairs(
            match_range_ids.ravel(), items.rows[matched]
        )
        range_offsets = np.searchsorted(item_range_ids, np.arange(len(ranges) + 1))
        doc_indices, item_indices = expand_ranges(
            range_offsets[doc_range_ids], np.diff(range_offsets)[doc_range_ids]
        )
        doc_rows, item_rows = distinct_pairs(
            doc_rows[doc_indices], item_rows[item_indices]
        )
        return pa.record_batch(
            {
                "doc_id": self._shard["doc_id"],
                "text_key": self._shard["text_key"],
                "n_words": self._words.counts,
                "hits": build_span_lists(*hits, offsets),
                "item_ids": group_values_by_row(
                    doc_rows, items.ids.take(item_rows), len(self._shard)
                ),
            }
        )

    def longest(self) -> pa.RecordBatch:
        """Return the longest match for each item, omitting items with no match."""
        matches, items = self._matches, self._items
        order = np.lexsort((-matches.longest, items.rows))
        best_indices = order[
            run_start_mask(items.rows[order]) & (matches.longest[order] > 0)
        ]
        doc_rows = self._row_of(matches.location[best_indices])
        return pa.record_batch(
            {
                "item_id": items.ids.take(items.rows[best_indices]),
                "item_start": items.positions[best_indices],
                "length": matches.longest[best_indices],
                "doc_id": self._shard["doc_id"].take(doc_rows),
                "doc_start": matches.location[best_indices]
                - self._words.offsets[doc_rows],
            }
        )

    def _row_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._words.offsets, words, "right") - 1


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    build_batch,
    schema: str,
) -> DataFrame:
    """Search each document shard for each benchmark block, and materialize the output of ``build_batch``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_id_and_text(docs).withColumn("text_key", _text_hash(col("text")))
    items = benchmark.select(
        col("item_id").cast("string"), or_empty("text").alias("text")
    )
    n_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)

    def search_block(block_index: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).distinct()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block_items.toArrow()
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = _BenchmarkBlock(broadcast_items.value, window)
            return (
                build_batch(_ShardSearch(shard, block))
                for shard in split_batches_by_bytes(batches, SHARD_BYTES)
            )

        try:
            return store(texts.mapInArrow(search_partition, schema))
        finally:
            broadcast_items.destroy()

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _text_hash(text: Column) -> Column:
    return xxhash64(or_empty(text))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans. Spans from different benchmark blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["start"] + span["length"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), total.alias("total"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("reach"), zero.alias("total")), add_span)[
        "total"
    ]
