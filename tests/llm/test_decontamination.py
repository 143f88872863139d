"""Test suffix arrays and benchmark decontamination against brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from startgate.llm import decontamination
from startgate.llm.suffix_array import SuffixArray, sort_suffixes
from startgate.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_partitioned_df,
)

BENCHMARK_ITEM_WORDS = random_words(1, 30)
BENCHMARK_ROWS = [
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (9, " ".join(BENCHMARK_ITEM_WORDS[5:17])),
    (2, "Short, ÉTÉ item!"),
    (2, "Short, ÉTÉ item!"),
    (3, "same " * 40),
    (4, None),
    (5, "?!"),
    (None, "without an id"),
    (6, " ".join(random_words(2, 30))),
]
DOCUMENT_ROWS = list(
    enumerate(
        [
            "; ".join(
                random_words(3, 20)
                + BENCHMARK_ITEM_WORDS
                + random_words(4, 5)
                + BENCHMARK_ITEM_WORDS[:10]
            ).upper(),
            " ".join(BENCHMARK_ITEM_WORDS[:9]),
            " ".join(BENCHMARK_ITEM_WORDS[9:18]),
            "a SHORT ÉtÉ-item",
            "a short été item",
            "same " * 3_000,
            "without an id",
            " ".join(random_words(5, 100_000) + BENCHMARK_ITEM_WORDS[-10:]),
            *EDGE_CASE_TEXTS,
        ]
    )
)
DOCUMENT_ROWS += [
    DOCUMENT_ROWS[0],
    DOCUMENT_ROWS[1],
    (None, DOCUMENT_ROWS[3][1]),
    (None, "clean"),
    (3, "clean under a shared id"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def create_benchmark_df(spark, rows):
    return make_partitioned_df(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ROWS if tokenize(text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
        bool(matched_positions),
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 7]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=14), min_size=1, max_size=4),
    st.lists(st.text("aabbc", max_size=12), max_size=3),
)
def test_search_returns_longest_match_and_all_ngram_occurrences(texts, phrases):
    shard_words, query_words = (
        Words.of(pa.array([" ".join(text) for text in rows], pa.string()))
        for rows in (texts, phrases)
    )
    index = SuffixArray(shard_words)
    query_suffixes = [phrase[i:] for phrase in phrases for i in range(len(phrase))]
    indexed_suffixes = [text[i:] for text in texts for i in range(len(text))]
    matches = index.search(query_words, np.full(len(query_suffixes), 3))
    for suffix, longest, location, first_slot, n_slots in zip(query_suffixes, *matches):
        assert longest == max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in texts)
        )
        assert not longest or indexed_suffixes[location].startswith(suffix[:longest])
        occurrences = [
            i
            for i, candidate in enumerate(indexed_suffixes)
            if len(suffix) >= 3 and candidate.startswith(suffix[:3])
        ]
        assert (
            sorted(index.word_at(np.arange(first_slot, first_slot + n_slots)))
            == occurrences
        )


def test_long_verbatim_copy_matches_in_full():
    words = Words.of(pa.array([" ".join(random_words(6, 200_000))]))
    longest = SuffixArray(words).search(words, np.full(200_000, 10)).longest
    np.testing.assert_array_equal(longest, np.arange(200_000, 0, -1))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    result_df = decontamination.find_contamination(
        make_documents_df(spark, DOCUMENT_ROWS),
        create_benchmark_df(spark, BENCHMARK_ROWS),
        block_bytes=block_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, *brute_force_contamination(text)) for n, text in set(DOCUMENT_ROWS)),
        key=str,
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(spark, DOCUMENT_ROWS)
    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, BENCHMARK_ROWS)
    )
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in clean_df.collect()] == [
        row for row in DOCUMENT_ROWS if not brute_force_contamination(row[1])[-1]
    ]


def test_finds_longest_match_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 10)
    docs_df = make_documents_df(
        spark, [(1, "b c x"), (2, "x x B c d e"), (3, "a b c"), (4, "f")]
    )
    matches_df = decontamination.find_longest_matches(
        docs_df, create_benchmark_df(spark, [(1, "a b c d e f"), (2, "nowhere")])
    )
    assert [row.asDict() for row in matches_df.collect()] == [
        {"item_id": "1", "item_start": 1, "length": 4, "doc_id": 2, "doc_start": 2}
    ]


def test_handles_empty_tables(spark):
    assert decontamination.find_contamination(
        make_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ROWS)
    ).isEmpty()
    assert decontamination.drop_contaminated(
        make_documents_df(spark, DOCUMENT_ROWS), create_benchmark_df(spark, [])
    ).count() == len(DOCUMENT_ROWS)
