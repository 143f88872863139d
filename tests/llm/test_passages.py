"""Tests for substring deduplication against a brute-force index of all token windows."""

import re
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from startgate.llm import exchange, passages, recurrence
from startgate.llm.tables import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    random_words,
)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_passage_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(tokenize(text)) if doc_id is not None else []:
            min_doc_id[ngram] = min(doc_id, min_doc_id.get(ngram, doc_id))
    for doc_id, text in rows:
        words = tokenize(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window=13):
    result = passages.remove_repeated_passages(
        make_documents_df(spark, rows), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(tokenize(row.text)))
        for row in result
    )
    assert actual == Counter(brute_force_passage_dedup(rows, window))


def test_handles_duplicates_partial_overlaps_long_texts_and_edge_cases(spark):
    shared_words = random_words(1, 60)
    long_words = random_words(2, 30_000)
    texts = [
        *(
            random_words(10 + n, 20)
            + shared_words[n % 9 : 60 - n % 37]
            + random_words(90 + n, n)
            for n in range(40)
        ),
        long_words,
        long_words[:9_000] + ["changed"] + long_words[9_000:] + long_words[100:140],
        shared_words[:12],
        random_words(3, 15) * 3,
        ["same"] * 5_000,
        ["same"] * 13,
        ["x" * 200_000] * 14,
        ["x" * 200_000] * 13,
    ]
    rows = [(7 * n - 30, "\n ".join(words)) for n, words in enumerate(texts)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1_000),
        rows[0],
        rows[5],
        (None, " ".join(shared_words)),
    ]
    rows += [
        (2**63 - 1, " ".join(shared_words)),
        (-(2**63), " ".join(long_words[500:520])),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 3])
def test_dense_overlaps_across_many_batches_and_automata(spark, monkeypatch, fan_out):
    for module, name, value in (
        (recurrence, "BATCH_BYTES", 500),
        (exchange, "RECORDS_AT_ONCE", 8),
        (recurrence, "PASSAGE_WINDOWS", 4),
        (passages, "SHARD_BYTES", 700),
        (passages, "AUTOMATON_WORDS", 30),
        (passages, "find_repeats", partial(recurrence.find_repeats, fan_out=fan_out)),
    ):
        monkeypatch.setattr(module, name, value)
    assert_matches_brute_force(
        spark,
        [(n * 37 % 101, " ".join(random_words(n, n, 4))) for n in range(100)],
        window=5,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a b\tc\n"), (2, "x\n\na  b c \ny a b c")]
    result = (
        passages.remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.removed))) for row in result] == [
        (" a b\tc\n", []),
        ("x\n\ny ", [(1, 3), (5, 3)]),
    ]


@pytest.mark.parametrize(
    "doc_ids", [range(1_000), [7] * 1_000], ids=["copies", "repeated rows"]
)
def test_window_shared_by_all_documents_is_emitted_once_per_batch(doc_ids):
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text": ["a b c"] * 1_000, "sender": [0] * 1_000}
    )
    windows, _ = recurrence._fingerprint_texts(
        [batch], window=3, exchange=exchange.Exchange(4)
    )
    assert [
        records.shape[1]
        for _, matrices in exchange.iter_buckets([windows])
        for records in matrices
    ] == [1]


def test_duplicate_source_rows_yield_each_candidate_once_per_target_document(spark):
    rows = [(0, "a b c")] * 200 + [(n, "a b c") for n in (1, 2, 2, 3)]
    candidates_df = passages.find_repeated_passages(
        make_documents_df(spark, rows).select("doc_id", "text"), 3
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [1, 2, 3]


def test_source_and_target_joins_reuse_text_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = passages.remove_repeated_passages(
        store(make_documents_df(spark, [(1, "a b c"), (2, "a b c d")])), 3
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {1: "a b c", 2: "d"}
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#\w+\]", get_physical_plan(result_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
