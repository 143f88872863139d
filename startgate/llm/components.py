"""Compute the connected components of an arbitrarily large graph by iterative contraction.

In each iteration, tasks first reduce bounded-size partitions of the edges to star graphs. Each node
is then merged into its lowest-ranked neighbour, and the edges between different merged nodes feed
the next iteration. Every other iteration ranks the nodes randomly, so that long chains shrink by a
constant factor. High-degree nodes are handled by partial aggregation and joins, so no task has to
hold a node's full adjacency list.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from startgate.llm.tables import store

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` has columns ``a`` and ``b`` and should already be materialized.
    """
    parent_maps = []
    for iteration in count():
        n_tasks = math.ceil(edges.count() / task_links)
        stars = store(
            edges.repartition(max(n_tasks, 1)).mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
        )
        if n_tasks <= 1:
            labels = stars.toDF("node", "component")
            break
        neighbours = stars.union(stars.select("b", "a"))
        sort_key = xxhash64("b", lit(iteration)) if iteration % 2 else col("b")
        candidates = neighbours.union(neighbours.select("a", col("a").alias("b")))
        parent_map = store(
            candidates.groupBy(col("a").alias("node")).agg(
                min_by("b", sort_key).alias("into")
            )
        )
        parent_maps.append(parent_map)
        edges = store(contract_edges(stars, parent_map))

    for parent_map in reversed(parent_maps):
        parent_labels = parent_map.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = store(
            parent_labels.select(
                "node", coalesce("component", "into").alias("component")
            )
        )
    if not parent_maps:
        return labels
    min_nodes = store(labels.groupBy("component").agg(F.min("node").alias("least")))
    return store(
        labels.join(min_nodes, "component").select(
            "node", col("least").alias("component")
        )
    )


def contract_edges(edges: DataFrame, parent_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges.

    ``parent_map`` has the node in its first column and the parent in its second.
    """
    for endpoint in ("a", "b"):
        edges = (
            edges.join(parent_map.toDF(endpoint, "into"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    cross_edges = edges.filter(col("a") != col("b"))
    return cross_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()


def _reduce_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each node to the smallest node in its partition-local component, which may be itself."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
