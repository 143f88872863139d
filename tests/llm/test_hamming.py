"""Test multi-index hashing against brute-force Hamming nearest-neighbour search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from startgate.llm import hamming
from tests.llm.corpora import make_partitioned_df, with_conflicting_columns


def create_codes_df(spark, rows):
    return with_conflicting_columns(
        make_partitioned_df(spark, rows, vec_id=pa.int64(), code=pa.binary())
    )


def brute_force_knn(codes, queries, k):
    def parse_valid_rows(rows):
        return {
            (n, int.from_bytes(code, "little"))
            for n, code in rows
            if n is not None and code is not None
        }

    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id, query in parse_valid_rows(queries)
        for rank, (distance, vec_id) in enumerate(
            sorted(((query ^ c).bit_count(), n) for n, c in parse_valid_rows(codes))[
                :k
            ],
            1,
        )
    )


@pytest.mark.parametrize("n_words, k", [(1, 1), (1, 25), (2, 10)])
def test_index_search_matches_brute_force(n_words, k):
    codes = np.random.default_rng(k).integers(
        2**64, size=(400, n_words), dtype=np.uint64
    )
    codes[200:] = codes[:200] ^ 5
    queries = np.vstack([codes[:10], ~codes[:2]])
    indices, distances = hamming.MultiIndex(codes).search(queries, k)
    distance_matrix = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    np.testing.assert_array_equal(
        indices, np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]
    )
    np.testing.assert_array_equal(distances, np.sort(distance_matrix, axis=1)[:, :k])


def test_search_stops_early_when_neighbours_are_close():
    centres = np.random.default_rng(0).integers(
        2**64, size=(10_000, 1), dtype=np.uint64
    )
    index = hamming.MultiIndex(
        np.vstack([centres ^ flip_mask for flip_mask in (0, 1, 3 << 20, 7 << 40)])
    )
    assert index.search(centres[:100], 4)[1].tolist() == [[0, 1, 2, 3]] * 100
    assert index.n_verified < 100 * 40


def test_sharded_search_handles_ties_skew_and_edge_cases(spark):
    rng = random.Random(0)
    codes = [(n, b"hot code" if n % 3 == 0 else rng.randbytes(8)) for n in range(300)]
    codes += [
        codes[20],
        (None, b"hot code"),
        (400, None),
        (420, b""),
        (440, b"hot"),
        (-20, b"hot code!"),
    ]
    queries = [row for row in codes if (row[0] or 0) % 20 == 0]
    result_df = hamming.find_nearest_codes(
        create_codes_df(spark, codes),
        create_codes_df(spark, queries),
        5,
        shard_rows=100,
        block_rows=8,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(codes, queries, 5)


@pytest.mark.parametrize("codes", [[], [(1, b"\x00" * 8), (2, b"\xff" * 8)]])
def test_handles_fewer_than_k_codes(spark, codes):
    queries = [(9, b"\x00" * 8)]
    result_df = hamming.find_nearest_codes(
        create_codes_df(spark, codes), create_codes_df(spark, queries)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        codes, queries, 10
    )


def test_binarize_by_sign(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes_df = make_partitioned_df(
        spark, vectors, vector=pa.list_(pa.float32())
    ).select(hamming.binarize_by_sign(col("vector")))
    assert [row[0] for row in codes_df.collect()] == [b"\x84\x80", None, None]
