"""Near-duplicate detection with b-bit MinHash, verified against full shingle sets.

Texts with identical shingle sets are linked up front and reduced to one representative. The rest are
hashed into LSH *buckets* by MinHash band. Candidate pairs are never written out, and nothing is capped:

- Within a bucket, packed signatures are compared in *tiles* of bounded size.
- Each text is assigned to a *block* of bounded size, along with its likely duplicates. Texts with
  similar signatures are sent to the *cell* for their pair of blocks, once per cell regardless of the number
  of matches. Each cell compares the full shingle sets and emits only edges that merge components.
- Texts in oversized buckets are first compared within their own blocks. This connects a large cluster of
  near duplicates in linear time, so comparisons within a bucket's largest component can then be skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from startgate.llm import arrays
from startgate.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from startgate.llm.minhash import MinHash
from startgate.llm.tables import (
    broadcast_if_small,
    cluster_by_key,
    select_id_and_text,
    store,
)

# Rows per side of a tile. A bucket with more members than this is treated as oversized.
TILE_ROWS = 512
# Target text size per block. Each text counts as at least 1/1000 of this, which also bounds the row count.
BLOCK_BYTES = 2 << 20

_BATCH_BYTES = 4 << 20
_PAIR_BATCH_SIZE = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_rows: int = TILE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Matches are transitive, and the
    smallest id in each connected component is kept. A null text or one with no words matches
    nothing. Rows that share an id are treated as one document, with the edges of all their texts.
    A row with a null id has no component and is kept. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    compute_edges = partial(
        _compute_sizes_and_edges,
        minhash=minhash,
        tile_rows=tile_rows,
        block_bytes=block_bytes,
    )
    if (
        texts.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        sizes, edges = compute_edges(texts)
    else:
        # Duplicate ids would fan out the joins on doc_id, so use a surrogate row id as the join key.
        numbered = store(
            texts.withColumn(
                "row", when(isnotnull("doc_id"), monotonically_increasing_id())
            )
        )
        row_to_doc_id = numbered.select("row", "doc_id")
        sizes, edges = compute_edges(
            numbered.select(col("row").alias("doc_id"), "text")
        )
        sizes = sizes.withColumnRenamed("doc_id", "row").join(
            row_to_doc_id, "row", "left"
        )
        edges = store(contract_edges(edges, row_to_doc_id))

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    component = coalesce("component", "doc_id")
    return sizes.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    If several rows share a kept id, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    results = find_near_duplicates(docs, minhash).filter(col("doc_id").isNotNull())
    flagged_ids = store(
        results.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(flagged_ids.select("doc_id"), "left_anti")
    if duplicate_ids.isEmpty():
        return unique_docs
    min_row = min_by(struct("*"), struct(isnull("text"), "text", to_json(struct("*"))))
    return unique_docs.union(
        filter_by_ids(duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(min_row.alias("row"))
        .select("row.*")
    )


def _compute_sizes_and_edges(
    texts: DataFrame, minhash: MinHash, tile_rows: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each text's ``n_shingles`` and edges that span the components. Ids must be unique or null."""
    sketches = store(
        texts.mapInArrow(
            partial(_sketch_texts, minhash=minhash),
            "doc_id long, n_bytes long, n_shingles long, set_key binary, signature binary, buckets array<long>",
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    exact_duplicates = store(_find_identical_shingle_sets(valid_sketches))
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("doc_id", "set_key")),
        ["doc_id", "set_key"],
        "left_anti",
    )
    members = store(_find_candidate_buckets(unique_sketches))
    candidates = store(_assign_blocks(members, unique_sketches, texts, block_bytes))

    oversized = candidates.filter(col("largest_bucket") > tile_rows).withColumn(
        "component", col("doc_id")
    )
    block_edges = _verify_candidates(
        oversized.withColumn("cell", explode(array("block", "second_block"))), minhash
    )
    initial_components = connected_components(block_edges).withColumnRenamed(
        "node", "doc_id"
    )
    labeled_docs = store(
        candidates.join(initial_components, "doc_id", "left").select(
            "doc_id",
            "signature",
            "block",
            coalesce("component", "doc_id").alias("component"),
        )
    )

    cell_assignments = cluster_by_key(
        _assign_tiles(members, labeled_docs, tile_rows), "tile"
    ).mapInArrow(
        partial(_find_candidates_in_tiles, minhash=minhash),
        "cell long, doc_id long, component long",
    )
    tile_edges = _verify_candidates(
        cell_assignments.distinct().join(candidates, "doc_id"), minhash
    )

    exact_edges = exact_duplicates.select(
        col("doc_id").alias("a"), col("first_id").alias("b")
    )
    return sketches.select("doc_id", "n_shingles"), exact_edges.union(
        block_edges
    ).union(tile_edges)


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the documents whose shingle set is identical to that of an earlier document, ``first_id``."""
    id_ranges = sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_keys = store(id_ranges.filter(col("first_id") < col("last_id")))
    duplicates = sketches.join(duplicate_keys, "set_key").filter(
        col("doc_id") > col("first_id")
    )
    return duplicates.select("doc_id", "set_key", "first_id")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of every multi-document bucket, with the bucket's size and its min and max id."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    return members.join(
        store(buckets.filter(col("first_id") < col("last_id"))), "bucket"
    )


def _assign_blocks(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the text, signature and two independent block ids of every document in a shared bucket.

    Near duplicates usually have the same min and max id across their buckets, so these serve as blocking keys.
    Documents with the same key are hash-partitioned into as many blocks as their total text size requires.
    """
    blocking_keys = members.groupBy("doc_id").agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.max("size").alias("largest_bucket"),
    )
    blocking_keys = store(
        blocking_keys.join(sketches.select("doc_id", "n_bytes", "signature"), "doc_id")
    )
    n_blocks = ceil(F.sum(greatest(col("n_bytes") / block_bytes, lit(0.001)))).alias(
        "n_blocks"
    )
    assigned = blocking_keys
    for key_col, block_col in (("first_id", "block"), ("last_id", "second_block")):
        block = xxhash64(
            lit(block_col),
            key_col,
            pmod(xxhash64(lit(block_col), "doc_id"), "n_blocks"),
        )
        assigned = (
            assigned.join(store(blocking_keys.groupBy(key_col).agg(n_blocks)), key_col)
            .withColumn(block_col, block)
            .drop("n_blocks")
        )
    candidate_texts = texts.join(
        broadcast_if_small(blocking_keys.select("doc_id")), "doc_id", "left_semi"
    )
    return candidate_texts.join(
        assigned.select(
            "doc_id", "signature", "largest_bucket", "block", "second_block"
        ),
        "doc_id",
    )


def _assign_tiles(
    members: DataFrame, labeled_docs: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign bucket members to tiles so that every pair shares one, unless both are in the largest component.

    An oversized bucket is hash-partitioned, with the parts outside its largest (main) component numbered
    first. Each tile pairs one of these outer parts with any part. Every other bucket is a single tile.
    """
    oversized = members.filter(col("size") > tile_rows).join(labeled_docs, "doc_id")
    layout = store(
        oversized.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("main"),
            ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outer_parts"),
            ceil(F.max("count") / tile_rows).alias("main_parts"),
        )
        .filter(col("outer_parts") > 0)
    )
    is_main = col("component") == col("main")
    outer_parts = col("outer_parts")
    main_parts = col("main_parts")
    doc_hash = xxhash64("doc_id")
    part = when(is_main, outer_parts + pmod(doc_hash, main_parts)).otherwise(
        pmod(doc_hash, outer_parts)
    )
    n_partners = when(is_main, outer_parts).otherwise(outer_parts + main_parts)
    split_buckets = (
        oversized.join(layout, "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            xxhash64("bucket", least(part, "partner"), greatest(part, "partner")),
            *labeled_docs.columns
        )
    )
    small_buckets = members.filter(col("size") <= tile_rows).join(
        labeled_docs, "doc_id"
    )
    return small_buckets.select(
        col("bucket").alias("tile"), *labeled_docs.columns
    ).union(split_buckets)


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    cells = cluster_by_key(
        candidates.select("cell", "component", "signature", "text"), "cell"
    )
    return store(
        cells.mapInArrow(partial(_find_edges_in_cells, minhash=minhash), EDGE_SCHEMA)
    )


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, _BATCH_BYTES):
        shingle_sets = minhash.shingle_sets(batch["text"])
        min_hashes = minhash.minima(shingle_sets)
        band_keys = minhash.band_keys(min_hashes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(arrays.to_bytes_and_offsets(batch["text"])[1]),
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": [
                    signature.tobytes() for signature in minhash.signatures(min_hashes)
                ],
                "buckets": pa.FixedSizeListArray.from_arrays(
                    band_keys.ravel(), band_keys.shape[1]
                ).cast(pa.list_(pa.int64())),
            }
        )


def _find_candidates_in_tiles(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Assign both documents of every candidate pair to the cell for their pair of blocks."""
    min_estimate = minhash.least_estimate
    for batch in arrays.align_batches_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        components = batch["component"].to_numpy()
        signatures = _signature_matrix(batch)
        blocks, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        next_rows = np.arange(1, len(batch) + 1)
        pair_counts = np.searchsorted(tiles, tiles, "right") - next_rows
        assignments = []
        for chunk in arrays.bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
            left_rows, right_rows = arrays.expand_ranges(
                next_rows[chunk], pair_counts[chunk]
            )
            pairs = np.stack([left_rows + chunk.start, right_rows])
            pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            pairs = pairs[
                :, minhash.estimate(*signatures.take(pairs, axis=0)) >= min_estimate
            ]
            assignments.append(
                np.stack(
                    arrays.distinct_pairs(
                        pairs.ravel(), block_indices[pairs[::-1].ravel()]
                    )
                )
            )
        rows, partner_blocks = arrays.distinct_pairs(*np.hstack(assignments))
        cells = arrays.splitmix64(blocks[block_indices[rows]]) + arrays.splitmix64(
            blocks[partner_blocks]
        )
        yield pa.record_batch(
            {
                "cell": cells.view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "component": components[rows],
            }
        )


def _find_edges_in_cells(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Within each cell, compare the full shingle sets of candidate pairs that are not yet connected."""
    min_estimate = minhash.least_estimate
    for batch in arrays.align_batches_by_key(batches, "cell"):
        shingle_sets = minhash.shingle_sets(batch["text"])
        signatures = _signature_matrix(batch)
        overlap_counter = _OverlapCounter(shingle_sets)
        cells = batch["cell"].to_numpy()
        initial_labels = batch["component"].to_numpy()
        labels = initial_labels.copy()
        for row, (start, end) in enumerate(
            zip(np.searchsorted(cells, cells), np.searchsorted(cells, cells, "right"))
        ):
            others = row + np.flatnonzero(labels[row:end] != labels[row])
            if len(others):
                others = others[
                    minhash.estimate(signatures[row], signatures[others])
                    >= min_estimate
                ]
                merged_labels = labels[
                    np.append(
                        others[overlap_counter.reach(row, others, minhash.min_percent)],
                        row,
                    )
                ]
                labels[start:end][
                    np.isin(labels[start:end], merged_labels)
                ] = merged_labels.min()
        edges = np.unique(
            np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
        )
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


class _OverlapCounter:
    """Compute exact one-to-many set overlaps using a boolean mask over all distinct shingles."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._ticked = np.zeros(len(unique_shingles), bool)

    def reach(self, row: int, others: np.ndarray, min_percent: int) -> np.ndarray:
        """Return a mask of the ``others`` whose Jaccard similarity to ``row`` is nonzero and at least ``min_percent``."""
        self._ticked[self._sets[row]] = True
        overlap = np.array(
            [
                np.count_nonzero(self._ticked[self._sets[other]])
                for other in others.tolist()
            ],
            np.int64,
        )
        self._ticked[self._sets[row]] = False
        return (overlap > 0) & (
            100 * overlap
            >= min_percent * (self._sizes[row] + self._sizes[others] - overlap)
        )


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        arrays.to_bytes_and_offsets(batch["signature"])[0], np.uint64
    ).reshape(len(batch), -1)
