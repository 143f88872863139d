"""Test b-bit MinHash, connected components and near-duplicate groups against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, lit, when

from startgate.llm import near_duplicates, tables
from startgate.llm.components import connected_components
from startgate.llm.minhash import MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_partitioned_df,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = [(n, get_shingles(text)) for n, text in rows]
    rows_with_id = [row for row in shingle_sets if row[0] is not None]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(rows_with_id, 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_by_id = find_connected_components([n for n, _ in rows_with_id], edges)
    return Counter(
        (n, len(shingles), component_by_id.get(n), component_by_id.get(n) == n)
        for n, shingles in shingle_sets
    )


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return words


def generate_corpus():
    base_words = random_words(1, 150)
    chain_words = random_words(2, 700)
    boilerplate = random_words(3, 60)
    long_words = random_words(4, 40_000)
    texts = [
        *(apply_random_edits(base_words, n, 1 + n % 7) for n in range(150)),
        *(chain_words[start : start + 100] for start in range(0, 600, 12)),
        *(boilerplate + random_words(100 + n, 14) for n in range(60)),
        *[random_words(5, 30)] * 80,
        *(random_words(6, size) for size in (79, 104)),
        *(random_words(7, size) for size in (78, 104)),
        long_words,
        apply_random_edits(long_words, 0, 500),
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
        ["x"] * 5,
        ["x"] * 99,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = [(n, " ".join(words)) for n, words in zip(ids, texts)] + list(
        enumerate(EDGE_CASE_TEXTS * 2, 1_000)
    )
    return [
        *rows,
        rows[0],
        (None, rows[0][1]),
        (2_000, rows[1][1]),
        (2_000, rows[160][1]),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shift, similarity", [(0, 1.0), (25, 0.6), (100, 0.0)])
def test_similarity_estimates_correct_for_random_collisions(bits, shift, similarity):
    minhash = MinHash(bits=bits)
    texts = [random_words(n, 204) for n in range(100)]
    left_signatures, right_signatures = (
        minhash.signatures(
            minhash.minima(
                minhash.shingle_sets(
                    pa.array([" ".join(t[start : start + 104]) for t in texts])
                )
            )
        )
        for start in (0, shift)
    )
    estimates = minhash.estimate(left_signatures, right_signatures)
    assert left_signatures[0].nbytes == 32 * bits
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.02)
        and estimates.std() < 0.08
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"tile_rows": 8, "block_bytes": 5_000}], ids=["whole", "divided"]
)
def test_find_near_duplicates_matches_brute_force(spark, sizes, monkeypatch):
    if sizes:
        monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rows = generate_corpus()
    result_df = near_duplicates.find_near_duplicates(
        make_documents_df(spark, rows), **sizes
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(rows)


def test_skewed_doc_id_does_not_cause_self_join_explosion(spark, monkeypatch):
    def store_and_count(df):
        stored_df = tables.store(df)
        if "text" in stored_df.columns:
            text_row_counts.append(stored_df.count())
        return stored_df

    text_row_counts = []
    monkeypatch.setattr(near_duplicates, "store", store_and_count)
    rows = [
        (
            n if n % 3 else 50,
            " ".join(apply_random_edits(random_words(n % 6, 120), n, 1)),
        )
        for n in range(150)
    ]
    result_df = near_duplicates.find_near_duplicates(make_documents_df(spark, rows))
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(rows)
    assert max(text_row_counts) <= len(rows)


def test_hot_bucket_tiles_are_bounded_and_do_not_replicate_largest_component(spark):
    doc_id = col("doc_id")
    members_df = (
        spark.range(3_000)
        .toDF("doc_id")
        .withColumns({"bucket": lit(1), "size": lit(3_000)})
    )
    components_df = members_df.select(
        doc_id, when(doc_id < 10, doc_id).otherwise(10).alias("component")
    )
    tiles = (
        near_duplicates._assign_tiles(members_df, components_df, 100)
        .groupBy("tile")
        .agg(collect_list(doc_id))
        .collect()
    )
    assert max(len(doc_ids) for _, doc_ids in tiles) < 150
    assert all(set(range(10)) <= set(doc_ids) for _, doc_ids in tiles)
    assert sorted(n for _, doc_ids in tiles for n in doc_ids if n >= 10) == list(
        range(10, 3_000)
    )


def test_connected_components_handles_chains_and_hubs_over_multiple_iterations(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(999, n) for n in range(200, 400)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components_df = connected_components(
        make_partitioned_df(spark, edges, a=pa.int64(), b=pa.int64()), task_links=50
    )
    assert sorted(components_df.collect()) == sorted(
        find_connected_components({n for edge in edges for n in edge}, edges).items()
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(random_words(1, 50))
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (4, "other"),
            (5, None),
            (None, text),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in docs_df.collect() if row.doc_id != 3}
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
