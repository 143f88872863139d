"""Detection of passages that also occur in a document with a smaller id.

Every sliding window of words is fingerprinted. There are about as many windows as words, so they
are shuffled through an ``Exchange``, at about ten bytes per window:

1. Each batch of texts pre-aggregates windows and forwards only their earliest document, so a window
   shared by most documents costs one record per batch.
2. Each fingerprint bucket maps the later occurrences of a window to its position in an earlier document.
3. Each document bucket merges consecutive windows with the same source into passages.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from startgate.llm.arrays import (
    expand_ranges,
    splitmix64,
    run_start_mask,
    split_batches_by_bytes,
)
from startgate.llm.exchange import BLOCK_SCHEMA, FAN_OUT, Exchange, iter_buckets
from startgate.llm.words import Words, window_fingerprints

# Bytes of input text per fingerprinting batch and per shuffle bucket.
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
# Passages are split at source word offsets that are multiples of this value, which bounds pattern length.
PASSAGE_WINDOWS = 256

# A window record has three fields: fingerprint, document id and position. A repeat record has four:
# document id, position, source id and source position.
_WINDOW_FIELDS, _REPEAT_FIELDS = 3, 4


def find_repeats(
    texts: DataFrame,
    window: int,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return spans where ``doc_id`` repeats ``length`` words from offset ``start`` of an earlier ``source_id``.

    Together the spans cover every window that also occurs in a document with a smaller id.
    Windows are identified by their bucket plus a 64-bit fingerprint. The number of buckets grows
    with the corpus, so the collision probability per window stays near 1e-13 at any scale.
    """
    texts = texts.filter(col("doc_id").isNotNull())
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    exchange = Exchange(n_buckets, fan_out)
    texts_with_sender = texts.select(
        "doc_id", "text", spark_partition_id().alias("sender")
    )
    windows = texts_with_sender.mapInArrow(
        partial(_fingerprint_texts, window=window, exchange=exchange), BLOCK_SCHEMA
    )
    repeats = exchange.deliver(windows).mapInArrow(
        partial(_match_windows, exchange=exchange), BLOCK_SCHEMA
    )
    return exchange.deliver(repeats).mapInArrow(
        partial(_merge_windows, window=window),
        "doc_id long, source_id long, start long, length long",
    )


def _fingerprint_texts(
    batches: Iterable[pa.RecordBatch], window: int, exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        words, sender = Words.of(batch["text"]), batch["sender"][0].as_py()
        rows, starts = expand_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        fingerprints, bucket_keys = (
            window_fingerprints(words.hashes(seed), window)[starts] for seed in (0, 1)
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        positions = starts - words.offsets[rows]
        windows = np.stack([fingerprints.view(np.int64), doc_ids, positions])
        is_earliest, repeats = _split_first_occurrences(windows)
        yield exchange.send(windows[:, is_earliest], bucket_keys[is_earliest], sender)
        yield exchange.send(repeats, splitmix64(repeats[0]), sender)


def _match_windows(
    batches: Iterable[pa.RecordBatch], exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    """Emit each bucket's repeats, keeping only the earliest occurrences in memory. Existing repeats pass through."""
    for bucket, matrices in iter_buckets(batches):
        earliest = np.empty((_WINDOW_FIELDS, 0), np.int64)
        for records in matrices:
            repeats = records
            if len(records) == _WINDOW_FIELDS:
                windows = np.hstack([earliest, records])
                is_earliest, repeats = _split_first_occurrences(windows)
                earliest = windows[:, is_earliest]
            yield exchange.send(repeats, splitmix64(repeats[0]), bucket)


def _merge_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for _, matrices in iter_buckets(batches):
        repeats = np.empty((_REPEAT_FIELDS, 0), np.int64)
        for records in matrices:
            repeats = _deduplicate_records(np.hstack([repeats, records]))
        doc_ids, positions, source_ids, starts = repeats
        indices = np.arange(len(doc_ids))
        run_starts = np.flatnonzero(
            run_start_mask(
                doc_ids,
                source_ids,
                positions - indices,
                starts - indices,
                starts // PASSAGE_WINDOWS,
            )
        )
        lengths = np.diff(run_starts, append=len(doc_ids)) + window - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "source_id": source_ids[run_starts],
                "start": starts[run_starts],
                "length": lengths,
            }
        )


def _split_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows in each fingerprint's earliest document, and repeat records for the rest.

    Duplicate input rows produce duplicate windows. The mask excludes those duplicates.
    """
    fingerprints, doc_ids, positions = windows
    unique_fingerprints, groups = np.unique(fingerprints, return_inverse=True)
    source_ids, starts = np.full((2, len(unique_fingerprints)), np.iinfo(np.int64).max)
    np.minimum.at(source_ids, groups, doc_ids)
    is_earliest = doc_ids == source_ids[groups]
    np.minimum.at(starts, groups[is_earliest], positions[is_earliest])
    repeat_idx = np.flatnonzero(~is_earliest)
    tied_idx = np.flatnonzero(
        is_earliest & (np.bincount(groups[is_earliest])[groups] > 1)
    )
    tied_idx = tied_idx[np.lexsort((positions[tied_idx], groups[tied_idx]))]
    is_earliest[tied_idx] = run_start_mask(groups[tied_idx], positions[tied_idx])
    return is_earliest, np.stack(
        [
            doc_ids[repeat_idx],
            positions[repeat_idx],
            source_ids[groups[repeat_idx]],
            starts[groups[repeat_idx]],
        ]
    )


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Return the distinct records, sorted lexicographically by their fields."""
    records = records[:, np.lexsort(records[::-1])]
    return records[:, run_start_mask(*records)]
