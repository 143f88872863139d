"""Test chunked BPE encoding against tiktoken, and decoding with round trips."""

import base64
import hashlib
import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, spark_partition_id

from startgate.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    make_partitioned_df,
)


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.Tokenizer(spark)


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        "'",
        "'ll",
        "l",
        "'s",
        "re",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "the",
        "é",
        "日本",
        "😀",
        "12",
        "!?",
    ]
    yield from ("".join(rng.choices(fragments, k=n)) for n in range(0, 150, 2))
    yield from (
        "a" * 300,
        " " * 301 + "x",
        "'l" * 99,
        "'ll" * 99,
        "<|endoftext|> " * 9,
        "ab " * 30 + "c" * 99 + " d" * 30,
    )


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (5, 2), (16, 16), (40, 20)])
def test_chunking_does_not_change_token_ids(spark, expected_ids, chunk, overlap):
    rows = list(enumerate([*generate_edge_case_texts(), *EDGE_CASE_TEXTS]))
    rows += [
        rows[60],
        rows[60],
        (60, rows[61][1]),
        (None, rows[62][1]),
        (None, rows[63][1]),
    ]
    actual = (
        bpe.Tokenizer(spark, chunk_chars=chunk, overlap_chars=overlap)
        .encode(make_documents_df(spark, rows))
        .collect()
    )
    assert Counter((n, tuple(ids)) for n, ids in actual) == Counter(
        (n, tuple(expected_ids(t or ""))) for n, t in rows
    )


def test_very_long_texts_and_pretokens_round_trip(spark, tokenizer, expected_ids):
    texts = ["".join(generate_edge_case_texts()) * 40, "ab" * 50_000 + " end", None]
    encoded_df = tokenizer.encode(make_documents_df(spark, enumerate(texts)))
    actual = (
        encoded_df.select("*", tokenizer.decode(col("token_ids")))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual[1].to_pylist() == [expected_ids(text or "") for text in texts]
    assert actual[2].to_pylist() == [(text or "").encode() for text in texts]


def test_duplicate_long_rows_are_reassembled_across_partitions(
    spark, configure, expected_ids
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = "the same long row " * 9
    docs_df = spark.range(0, 60, 1, 12).select(
        lit(1).alias("doc_id"), lit(text).alias("text")
    )
    encoded_df = bpe.Tokenizer(spark, chunk_chars=40, overlap_chars=20).encode(docs_df)
    actual = encoded_df.withColumn("task", spark_partition_id()).collect()
    assert [row.token_ids for row in actual] == [expected_ids(text)] * 60
    assert max(Counter(row.task for row in actual).values()) <= 30


def test_decode_returns_raw_bytes_or_null(spark, tokenizer, expected_ids):
    partial_char_ids = expected_ids("😀")[:1]
    rows = [(partial_char_ids,), ([],), (None,), ([0, None],), ([-1],), ([10**6],)]
    decoded_df = make_partitioned_df(spark, rows, ids=pa.list_(pa.int32())).select(
        tokenizer.decode(col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.encode(make_documents_df(spark, [])).isEmpty()


def test_round_trip_digests_match_on_sample_data(spark, medium_data, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (n, *compute_digests(text))
        for n, text in read_sample_rows(medium_data, "documents", "doc_id", "text")
    ]
    assert sorted(
        map(tuple, queries.token_round_trip(spark, medium_data).collect())
    ) == sorted(expected)
