"""Shuffle large numbers of small integer records into buckets as compressed blocks instead of rows.

The bucket count grows with the corpus, so writing one block per bucket per batch would degrade to one
record per block. Instead, each sender partitions into a bounded number of bucket *ranges*, and relay
stages subdivide each range. This preserves block size at the cost of one extra shuffle per factor of
``fan_out``.

Routing depends only on a record's sender and bucket, never on block arrival order, so a retried task
sends every record to the same destination as the failed attempt.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from startgate.llm.arrays import lengths_to_offsets, run_start_mask

BLOCK_SCHEMA = "bucket long, n_fields long, block binary"
FAN_OUT = 8_192
# Approximate number of records per decoded matrix on the receiving side.
RECORDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle into ``n_buckets`` buckets. Records are integer matrices of shape (field, record)."""

    n_buckets: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.n_buckets < 1 or self.fan_out < 2:
            raise ValueError("An exchange needs a bucket, and a fan-out of two or more")

    @property
    def widths(self) -> list[int]:
        """The number of buckets a block spans at each shuffle stage. The last width is always 1."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        radix = math.ceil(self.n_buckets ** (1 / n_shuffles))
        return [radix**power for power in reversed(range(n_shuffles))]

    def send(
        self, records: np.ndarray, hashes: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Hash-partition records into compressed blocks. The ``sender`` id spreads the load across relays."""
        return _pack_blocks(
            records, (hashes % self.n_buckets).astype(np.int64), sender, self.widths[0]
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle the blocks from ``send`` to their buckets' partitions, to be read with ``iter_buckets``."""
        for width, next_width in pairwise(self.widths):
            blocks = _partition_by_bucket(blocks).mapInArrow(
                partial(_relay_blocks, width=width, narrower=next_width), BLOCK_SCHEMA
            )
        return _partition_by_bucket(blocks)


def iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Iterate over a partition's buckets, yielding each with its records in matrices of bounded size."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (
        (bucket, _decode_matrices(blocks))
        for bucket, blocks in groupby(rows, itemgetter(0))
    )


def _partition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket", "n_fields")


def _relay_blocks(
    batches: Iterable[pa.RecordBatch], width: int, narrower: int
) -> Iterator[pa.RecordBatch]:
    for relay_id, matrices in iter_buckets(batches):
        for records in matrices:
            yield _pack_blocks(
                records[:-1],
                relay_id - relay_id % width + records[-1],
                relay_id,
                narrower,
            )


def _pack_blocks(
    records: np.ndarray, buckets: np.ndarray, sender: int, width: int
) -> pa.RecordBatch:
    """Pack one block per range of ``width`` buckets. If ``width > 1``, append the in-range offset as a field."""
    range_ids, bucket_offsets = np.divmod(buckets, width)
    if width > 1:
        records = np.vstack([records, bucket_offsets])
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    block_starts = np.flatnonzero(run_start_mask(range_ids[order]))
    return pa.record_batch(
        {
            "bucket": range_ids[order[block_starts]] * width + sender % width,
            "n_fields": np.full(len(block_starts), len(records)),
            "block": pa.array(
                _compress(records.take(order, axis=1), block_starts), pa.binary()
            ),
        }
    )


def _compress(records: np.ndarray, block_starts: np.ndarray) -> list[bytes]:
    """Delta- and zigzag-encode each block, split it into byte planes and compress it with zstd.

    Ids and positions change little between records, so the high bytes of their deltas are zero.
    """
    deltas = np.diff(records, prepend=0)
    deltas[:, block_starts] = records[:, block_starts]
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63))
    planes = np.ascontiguousarray(
        zigzag.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, :, start:end].copy())
        for start, end in pairwise([*block_starts.tolist(), None])
    ]


def _decode_matrices(rows: Iterable[tuple[int, int, bytes]]) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for n_fields, group in groupby(rows, itemgetter(1)):
        pending, n_pending = [], 0
        for _, _, block in group:
            if n_pending >= RECORDS_AT_ONCE:
                yield _decode_byte_planes(pending)
                pending, n_pending = [], 0
            pending.append(
                np.frombuffer(decompress(block), np.uint8).reshape(n_fields, 8, -1)
            )
            n_pending += pending[-1].shape[2]
        yield _decode_byte_planes(pending)


def _decode_byte_planes(blocks: list[np.ndarray]) -> np.ndarray:
    """Decode the byte planes of several blocks into one matrix. Delta encoding restarts at zero in each block."""
    zigzag = np.ascontiguousarray(
        np.concatenate(blocks, axis=2).transpose(0, 2, 1)
    ).view(np.uint64)[:, :, 0]
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    block_starts = lengths_to_offsets([block.shape[2] for block in blocks])[:-1]
    deltas[:, block_starts[1:]] -= np.add.reduceat(deltas, block_starts, axis=1)[:, :-1]
    return np.cumsum(deltas, axis=1, out=deltas)
