"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

A regex first pre-tokenizes each text into *pieces*, which are encoded independently. Piece
boundaries depend on all preceding text, so a task that starts mid-text may get them wrong. However,
once two pre-tokenizations share a boundary, they are identical from that point on. Long texts are
therefore split into overlapping chunks, pre-tokenized in parallel, and merged at a boundary that
both adjacent chunks found in their overlap. If there is no common boundary, the two chunks are
concatenated and pre-tokenized again.
"""

import base64
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import accumulate, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length, spark_partition_id, xxhash64

from startgate.llm.arrays import lengths_to_offsets, split_batches_by_bytes
from startgate.llm.tables import select_id_and_text

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_RANK_FILE_BYTES = 64 << 20

# Truncating a text can change only its last two pieces, e.g. when 'll becomes ' and l.
_UNSTABLE_PIECES = 2
_CACHED_PIECES, _CACHED_PIECE_CHARS = 300_000, 64
_BATCH_BYTES = 1 << 20
_CHUNK_SCHEMA = "doc_id long, text_key long, start long, text string, is_last boolean"
_ENCODED_CHUNK_SCHEMA = "doc_id long, text_key long, start long, head string, body binary, body_end long, tail string"

# Document ids and the packed token ids of each document.
_EncodedBatch = tuple[pa.Array, list[bytes]]


class Tokenizer:
    """Byte-level BPE tokenizer that broadcasts its vocabulary to the executors once."""

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        """Load a rank file with one base64 token and its rank per line.

        The file defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``. Chunk and overlap sizes affect only
        how work is distributed, never the resulting token ids.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk")
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        if os.path.getsize(rank_file) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large for a vocabulary")
        with open(rank_file, "rb") as lines:
            entries = (line.split() for line in lines if line.strip())
            self._ranks = spark.sparkContext.broadcast(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text`` of each row and return ``doc_id`` and ``token_ids``.

        Duplicate rows and rows with a null id are preserved. Null text is treated as empty, and other
        columns are ignored. There are no special tokens.
        """
        return self._encode(
            docs, _to_token_ids_batch, "doc_id long, token_ids array<int>"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but return ``packed_ids`` and their ``decoded`` bytes, computed in a single pass.

        Packed ids are little-endian unsigned 32-bit integers, the usual format for training shards.
        """
        return self._encode(
            docs, _to_round_trip_batch, "doc_id long, packed_ids binary, decoded binary"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Return null if any id is null or unknown."""
        ranks = self._ranks

        @arrow_udf("binary")
        def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(ranks.value).decode, batches)

        return decode_tokens(token_ids)

    def _encode(
        self, docs: DataFrame, build_batch: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Encode documents and format the packed ids with ``build_batch``.

        Texts that fit in a single chunk need no merging, so they skip the shuffle.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars
        overlap_chars = self._overlap_chars

        def make_partition_fn(
            encode_fn: Callable[..., Iterator[_EncodedBatch]],
        ) -> Callable:
            def encode_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                codec = _Codec(ranks.value)
                return (
                    build_batch(doc_ids, packed_ids, codec)
                    for doc_ids, packed_ids in encode_fn(batches, codec)
                )

            return encode_partition

        texts = select_id_and_text(docs)
        is_long = octet_length("text") > chunk_chars + overlap_chars
        encoded_long_texts = (
            texts.filter(is_long)
            # Salt the key with the partition id so duplicates from different partitions don't skew one task.
            .withColumn("text_key", xxhash64("text", spark_partition_id()))
            .mapInArrow(
                lambda batches: _split_into_chunks(batches, chunk_chars, overlap_chars),
                _CHUNK_SCHEMA,
            )
            .repartition("doc_id", "text_key", "start")
            .mapInArrow(
                lambda batches: _encode_chunk_bodies(
                    batches, _Codec(ranks.value), overlap_chars
                ),
                _ENCODED_CHUNK_SCHEMA,
            )
            .repartition("doc_id", "text_key")
            .sortWithinPartitions("doc_id", "text_key", "start")
            .mapInArrow(make_partition_fn(_merge_chunked_texts), schema)
        )
        return (
            texts.filter(~is_long)
            .mapInArrow(make_partition_fn(_encode_single_chunks), schema)
            .union(encoded_long_texts)
        )


class _Codec(dict):
    """Per-task encoder and decoder. The dict is a bounded cache mapping pieces to packed token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        # Hold the GIL: releasing it between matches would account for a third of the runtime.
        self.split = partial(regex.compile(SPLIT_PATTERN).findall, concurrent=False)

    def encode(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        token_bytes = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def __missing__(self, piece: str) -> bytes:
        ids = self._merge(piece)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _CACHED_PIECE_CHARS:
            self[piece] = packed_ids
        return packed_ids

    @cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        """Function that applies BPE merges to a single piece. The catch-all pattern prevents further splitting."""
        encoding = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )


def _to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, decoding invalid UTF-8 as replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.ListArray:
    offsets = (lengths_to_offsets([len(ids) for ids in packed_ids]) // 4).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed_ids), "<i4"))


def _to_token_ids_batch(
    doc_ids: pa.Array, packed_ids: list[bytes], _: _Codec
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "token_ids": _unpack_token_ids(packed_ids)}
    )


def _to_round_trip_batch(
    doc_ids: pa.Array, packed_ids: list[bytes], codec: _Codec
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "packed_ids": packed_ids,
            "decoded": codec.decode(_unpack_token_ids(packed_ids)),
        }
    )


def _encode_single_chunks(
    batches: Iterable[pa.RecordBatch], codec: _Codec
) -> Iterator[_EncodedBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        yield batch["doc_id"], [
            codec.encode(codec.split(text))
            for text in _to_python_strings(batch["text"])
        ]


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_chars: int, overlap_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        chunks = [
            (
                row_index,
                start,
                text[start : start + chunk_chars + overlap_chars],
                start + chunk_chars + overlap_chars >= len(text),
            )
            for row_index, text in enumerate(_to_python_strings(batch["text"]))
            for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        ]
        row_indices, *columns = map(pa.array, zip(*chunks))
        keys = batch.select(["doc_id", "text_key"]).take(row_indices)
        yield pa.record_batch(
            [*keys.columns, *columns], [*keys.column_names, "start", "text", "is_last"]
        )


def _encode_chunk_bodies(
    batches: Iterable[pa.RecordBatch], codec: _Codec, overlap_chars: int
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize each chunk and encode its body, from the middle of the leading overlap to the trailing overlap."""
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        encoded_chunks = []
        for start, text, is_last in zip(
            *(batch[name].to_pylist() for name in ("start", "text", "is_last"))
        ):
            pieces = codec.split(text)
            boundaries = [0, *accumulate(map(len, pieces))]
            first = bisect_left(boundaries, overlap_chars // 2) if start else 0
            last = len(pieces)
            if not is_last:
                last = max(
                    first,
                    min(
                        bisect_right(boundaries, len(text) - overlap_chars) - 1,
                        last - _UNSTABLE_PIECES,
                    ),
                )
            body = codec.encode(pieces[first:last])
            encoded_chunks.append(
                (
                    text[: boundaries[first]],
                    body,
                    start + boundaries[last],
                    text[boundaries[last] :],
                )
            )
        keys = batch.select(["doc_id", "text_key", "start"])
        columns = map(pa.array, zip(*encoded_chunks))
        yield pa.record_batch(
            [*keys.columns, *columns],
            [*keys.column_names, "head", "body", "body_end", "tail"],
        )


def _merge_chunked_texts(
    batches: Iterable[pa.RecordBatch], codec: _Codec
) -> Iterator[_EncodedBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (doc_id, _), doc_chunks in groupby(rows, itemgetter("doc_id", "text_key")):
        # Duplicate rows produce duplicate chunks. Keep one copy of each chunk in memory, along with its count.
        chunk_counts = [
            (next(copies), 1 + sum(1 for _ in copies))
            for _, copies in groupby(doc_chunks, itemgetter("start"))
        ]
        packed_ids = b"".join(
            _merge_chunks([chunk for chunk, _ in chunk_counts], codec)
        )
        yield from repeat(
            (pa.array([doc_id], pa.int64()), [packed_ids]), chunk_counts[0][1]
        )


def _merge_chunks(chunks: list[dict], codec: _Codec) -> Iterator[bytes]:
    """Yield the packed token ids of one text from its encoded chunks.

    ``pending_text`` is the text not yet encoded. It begins at ``pending_start``, a confirmed piece boundary.
    """
    pending_start, pending_text = 0, ""
    for chunk in chunks:
        pieces = codec.split(pending_text)[:-_UNSTABLE_PIECES]
        boundaries = list(accumulate(map(len, pieces), initial=pending_start))
        body_start = chunk["start"] + len(chunk["head"])
        if body_start in boundaries:
            yield codec.encode(pieces[: boundaries.index(body_start)])
            yield chunk["body"]
            pending_start = chunk["body_end"]
            pending_text = chunk["tail"]
        else:
            body = codec.decode(_unpack_token_ids([chunk["body"]]))[0].as_py().decode()
            pending_text = (
                pending_text[: chunk["start"] - pending_start]
                + chunk["head"]
                + body
                + chunk["tail"]
            )
    yield codec.encode(codec.split(pending_text))
