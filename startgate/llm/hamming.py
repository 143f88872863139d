"""Exact nearest neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into ``m`` 16-bit segments, with one hash table per segment. Two codes that differ
in more than ``r`` bits in each of the first ``s`` segments, and in at least ``r`` in the others, differ
in at least ``m * r + s``. The search increases the radius one table at a time, and a query terminates
once its k-th verified distance is below that bound, since no unvisited code can tie or improve on it.

Codes are hash-partitioned by id into shards of bounded size, so duplicate codes do not cause skew. Each
task indexes one shard and processes one block of queries; the per-shard top-k results are then merged.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from startgate.llm.arrays import (
    bounded_slices,
    distinct,
    expand_ranges,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from startgate.llm.tables import store

DEFAULT_K = 10
# Per-task limits on the number of codes indexed and queries processed.
SHARD_ROWS = 250_000
BLOCK_ROWS = 50_000
MAX_CODE_BYTES = 512

_SEGMENT_BITS = 16
_PROBE_BATCH_SIZE = 1 << 18
# Each match is packed into one integer, so matches sort by query, then distance, then row.
_ROW_BITS, _MATCH_BITS = 28, 42
_NO_MATCH = (1 << _MATCH_BITS) - 1


def binarize_by_sign(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive. Return null for a null or empty vector."""
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest codes to each query by Hamming distance, breaking ties by smallest id.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``distance``. Self-matches are included. Rows with
    a null id or code are dropped, rows are deduplicated, and shorter codes are right-padded with
    zeros. If there are fewer than ``k`` codes, fewer rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    codes = store(_clean_codes(codes))
    queries = store(_clean_codes(queries))
    n_codes = codes.count()
    n_queries = queries.count()
    code_bytes = codes.union(queries).agg(F.max(length("code"))).first()[0] or 1
    if code_bytes > MAX_CODE_BYTES:
        raise ValueError(f"Codes may have at most {MAX_CODE_BYTES} bytes")
    n_shards = max(math.ceil(n_codes / shard_rows), 1)
    n_blocks = max(
        math.ceil(n_queries / block_rows),
        codes.sparkSession.sparkContext.defaultParallelism // n_shards,
        1,
    )

    def partition_and_replicate(
        df: DataFrame, key: str, hash_dim: tuple[str, int], replica_dim: tuple[str, int]
    ):
        return (
            df.withColumns(
                {
                    "words": rpad("code", 8 * math.ceil(code_bytes / 8), lit(b"\0")),
                    hash_dim[0]: pmod(xxhash64(key), lit(hash_dim[1])).cast("int"),
                    replica_dim[0]: explode(sequence(lit(0), lit(replica_dim[1] - 1))),
                }
            )
            .repartition(n_shards * n_blocks, "shard", "block")
            .groupBy("shard", "block")
        )

    shard_dim = ("shard", n_shards)
    block_dim = ("block", n_blocks)
    candidates = (
        partition_and_replicate(codes, "vec_id", shard_dim, block_dim)
        .cogroup(
            partition_and_replicate(
                queries.select("code").distinct(), "code", block_dim, shard_dim
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "code binary, vec_id long, distance int",
        )
    )
    rank = row_number().over(Window.partitionBy("code").orderBy("distance", "vec_id"))
    top_k = store(candidates.withColumn("rank", rank).filter(col("rank") <= k))
    query_codes = queries.withColumnRenamed("vec_id", "query_id")
    return query_codes.join(top_k, "code").select(
        "query_id", "rank", "vec_id", "distance"
    )


class MultiIndex:
    """An index with one hash table per code segment. Codes are given as rows of 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=1 << _SEGMENT_BITS)),
            )
            for keys in codes.view(np.uint16).T
        ]
        self.n_verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's ``k`` nearest codes, breaking ties by lowest row."""
        top_k = np.full((len(queries), min(k, len(self._codes))), _NO_MATCH)
        all_masks = np.arange(1 << _SEGMENT_BITS)
        popcounts = np.bitwise_count(all_masks)
        active_ids = np.arange(len(queries))
        for covered_radius, (radius, segment) in enumerate(
            product(range(_SEGMENT_BITS + 1), range(len(self._tables)))
        ):
            xor_masks = all_masks[popcounts == radius]
            for batch in bounded_slices(
                np.full(len(active_ids), len(xor_masks)), _PROBE_BATCH_SIZE
            ):
                batch_ids = active_ids[batch]
                for query_indices, matches in self._probe(
                    queries[batch_ids], segment, xor_masks
                ):
                    top_k[batch_ids] = _merge_top_k(
                        top_k[batch_ids], query_indices, matches
                    )
            active_ids = active_ids[top_k[active_ids, -1] >> _ROW_BITS > covered_radius]
            if not len(active_ids):
                break
        return top_k & ((1 << _ROW_BITS) - 1), top_k >> _ROW_BITS

    def _probe(
        self, queries: np.ndarray, segment: int, xor_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and packed matches for codes whose segment differs from a query's by an XOR mask."""
        rows, offsets = self._tables[segment]
        keys = (queries.view(np.uint16)[:, segment, None] ^ xor_masks).ravel()
        starts = offsets[keys]
        sizes = offsets[keys + 1] - starts
        for batch in bounded_slices(sizes, _PROBE_BATCH_SIZE):
            probes, slots = expand_ranges(starts[batch], sizes[batch])
            query_indices = (probes + batch.start) // len(xor_masks)
            candidates = rows[slots]
            self.n_verified += len(candidates)
            distances = np.bitwise_count(
                queries[query_indices] ^ self._codes[candidates]
            ).sum(axis=1, dtype=np.int64)
            yield query_indices, distances << _ROW_BITS | candidates


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Merge new matches into each query's top k, deduplicating codes found in several tables."""
    is_better = matches < top_k[query_indices, -1]
    existing = (np.arange(len(top_k))[:, None] << _MATCH_BITS | top_k).ravel()
    merged = distinct(
        np.concatenate(
            [existing, query_indices[is_better] << _MATCH_BITS | matches[is_better]]
        )
    )
    merged_queries = merged >> _MATCH_BITS
    ranks = np.arange(len(merged)) - np.searchsorted(merged_queries, merged_queries)
    in_top_k = ranks < top_k.shape[1]
    top_k[merged_queries[in_top_k], ranks[in_top_k]] = merged[in_top_k] & _NO_MATCH
    return top_k


def _clean_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(col("vec_id").cast("long"), col("code").cast("binary"))
        .dropna()
        .distinct()
    )


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    rows = distances = np.empty((len(query_block), 0), np.int64)
    if len(shard) and len(query_block):
        shard = _limit_duplicate_codes(shard.sort_by("vec_id"), k)
        rows, distances = MultiIndex(_code_words(shard)).search(
            _code_words(query_block), k
        )
    return pa.table(
        {
            "code": query_block["code"].take(
                np.repeat(np.arange(len(query_block)), rows.shape[1])
            ),
            "vec_id": shard["vec_id"].take(rows.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _limit_duplicate_codes(shard: pa.Table, k: int) -> pa.Table:
    """Keep the first ``k`` rows per code. Later duplicates always lose the tie-break, so they are never returned."""
    code_ids = shard["words"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(code_ids, kind="stable")
    duplicate_ranks = np.arange(len(order)) - np.searchsorted(
        code_ids[order], code_ids[order]
    )
    return shard.take(np.sort(order[duplicate_ranks < k]))


def _code_words(table: pa.Table) -> np.ndarray:
    return np.frombuffer(
        to_bytes_and_offsets(table["words"].combine_chunks())[0], np.uint64
    ).reshape(len(table), -1)
