"""Random forest and gradient boosting trainers for large datasets that follow Spark ML's algorithms and return its models.

Spark ML's estimators cache every row as objects, and a forest adds a sample count and a node ID per row and tree:
several kilobytes per row. Here a row takes about 20 bytes. Each tree level is one Spark job, which computes the
left-child sums for every candidate split.
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
)

from startgate.ml import blocks, histograms

# Node IDs must fit in a byte.
MAX_DEPTH = 7
# Bins are built from fine histogram cells: CELLS_PER_UNIT per standard deviation, clipped at CELL_RANGE deviations.
CELLS_PER_UNIT, CELL_RANGE = 1_024, 16
# Boosting caches margins every TREES_PER_CACHE trees, and recomputes them every TREES_PER_LINEAGE to truncate the lineage.
TREES_PER_CACHE, TREES_PER_LINEAGE = 5, 50
# Boosting makes many lightweight passes. Margins are already bytes, so serialized storage would add decoding to each pass.
MARGIN_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_TREE_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(histograms)


@dataclass(frozen=True)
class BinnedDataset:
    """Training data as blocks keyed by ID, with each candidate split as a test and as a (feature index, threshold) pair.

    The first test sends all rows to the left, so its sums are the node totals.
    """

    rows: DataFrame
    blocks: RDD
    tests: Sequence[histograms.Test]
    cuts: Sequence[tuple[int, float] | None]


def _equal_frequency_thresholds(cells: Sequence[Row], n_bins: int) -> list[float]:
    """Return thresholds that group a feature's sorted histogram cells into bins with roughly equal row counts."""
    rows_per_bin = sum(cell.n for cell in cells) / n_bins
    cumulative_count = 0
    thresholds = []
    for lower, upper in pairwise(cells):
        cumulative_count = cumulative_count + lower.n
        target_count = rows_per_bin * (len(thresholds) + 1)
        if len(cells) <= n_bins or abs(cumulative_count - target_count) < abs(
            cumulative_count + upper.n - target_count
        ):
            thresholds.append((lower.greatest + upper.least) / 2)
    return thresholds


def _compute_bin_thresholds(
    rows: DataFrame, numeric: Sequence[Column], n_bins: int
) -> list[list[float]]:
    values_df = rows.select(
        posexplode(array(*numeric).cast("array<double>")).alias("input", "value")
    )
    cell_index = floor(
        greatest(least("value", lit(CELL_RANGE)), lit(-CELL_RANGE)) * CELLS_PER_UNIT
    )
    cells_df = values_df.groupBy("input", cell_index.alias("cell")).agg(
        count("*").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    sorted_cells = sorted(cells_df.dropna().collect())
    return [
        _equal_frequency_thresholds(
            [cell for cell in sorted_cells if cell.input == i], n_bins
        )
        for i in range(len(numeric))
    ]


def build_binned_dataset(
    rows: DataFrame, n_numeric: int, n_rows: int, n_tasks: int, estimator: Estimator
) -> BinnedDataset:
    """Bin and pack the training data. Expects ``n_numeric`` standardised features, then binary features, then the label.

    A forest's blocks and their order depend only on the data, so a given seed produces the same trees on any cluster.
    Boosting does no sampling, so its rows are packed in their existing partitions and only whole blocks are shuffled.
    """
    *features, target = (col(f"`{name}`") for name in rows.columns)
    thresholds = _compute_bin_thresholds(
        rows, features[:n_numeric], estimator.getMaxBins()
    ) + [[0.5]] * (len(features) - n_numeric)
    binned_df, codes, used_bits, tests, cuts = rows, [lit(0)], 0, [(0, 0, 0)], [None]
    for index, (feature, bounds) in enumerate(zip(features, thresholds)):
        if not bounds:
            continue
        bin_index, n_bits = feature > bounds[0], len(bounds).bit_length()
        if bounds[1:]:
            # A value equal to a threshold belongs to the bin below it.
            edges = [
                -math.inf,
                *(math.nextafter(bound, math.inf) for bound in bounds),
                math.inf,
            ]
            bucketizer = Bucketizer(
                splits=edges, inputCol=rows.columns[index], outputCol=f"_bin_{index}"
            )
            binned_df = bucketizer.transform(binned_df)
            bin_index = col(f"_bin_{index}")
        if used_bits + n_bits > histograms.CODE_BITS:
            codes, used_bits = [*codes, lit(0)], 0
        codes[-1] = codes[-1].bitwiseOR(shiftleft(bin_index.cast("int"), used_bits))
        tests += [
            (len(codes) - 1, (2**n_bits - 1) << used_bits, n << used_bits)
            for n in range(len(bounds))
        ]
        cuts += [(index, bound) for bound in bounds]
        used_bits += n_bits

    label = (
        (2 * target - 1 if isinstance(estimator, GBTClassifier) else target)
        .cast("double")
        .alias("label")
    )
    packed_df = binned_df.select(
        *(code.alias(f"code_{n}") for n, code in enumerate(codes)), label
    )
    if isinstance(estimator, RandomForestRegressor):
        # Size partitions slightly smaller than a block so that nearly all of them produce a single block.
        n_partitions = math.ceil(n_rows / (0.9 * blocks.BLOCK_ROWS) / n_tasks) * n_tasks
        packed_df = packed_df.repartition(
            n_partitions, *packed_df.columns
        ).sortWithinPartitions(*packed_df.columns)
    return BinnedDataset(
        rows,
        blocks.build_block_rdd(
            packed_df, lambda columns: [histograms.pack_block(columns)], n_tasks
        ),
        tests,
        cuts,
    )


class _Tree:
    """A tree grown level by level. Only the smaller child is aggregated; its sibling comes from histogram subtraction."""

    def __init__(
        self,
        data: BinnedDataset,
        min_leaf: int,
        candidate_mask: Callable[[int], np.ndarray | bool] = lambda node: True,
    ):
        """``candidate_mask`` maps a node to a mask of the tests it may split on."""
        self._data = data
        self._min_leaf = min_leaf
        self._tried = candidate_mask
        self._totals = {}
        self._chosen = {}
        self._parents = {}
        self.splits, self.wanted = {}, [1]

    def grow(self, split_sums: np.ndarray) -> None:
        """Split each node in the deepest level by maximum variance reduction, given the sums for the ``wanted`` nodes."""
        level_sums = {
            node: split_sums[:, index] for index, node in enumerate(self.wanted)
        }
        level_sums |= {
            node ^ 1: self._parents[node // 2] - sums
            for node, sums in level_sums.items()
            if node > 1
        }
        self._parents, self.wanted = level_sums, []
        for node, left in level_sums.items():
            self._totals[node], right = left[0].tolist(), left[0] - left
            (n_left, sum_left), (n_right, sum_right) = left.T, right.T
            gains = (sum_left * n_right - sum_right * n_left) ** 2 / np.maximum(
                n_left * n_right * n_left[0] ** 2, 1
            )
            if best := int(
                np.argmax(
                    gains
                    * (np.minimum(n_left, n_right) >= self._min_leaf)
                    * self._tried(node)
                )
            ):
                self.splits[node], self._chosen[node] = self._data.tests[best], (
                    *self._data.cuts[best],
                    gains[best],
                )
                self._totals |= {
                    2 * node: left[best].tolist(),
                    2 * node + 1: right[best].tolist(),
                }
                self.wanted.append(2 * node + int(n_right[best] < n_left[best]))

    def means(self) -> np.ndarray:
        """Return the mean label of each node, indexed by node ID."""
        means = np.zeros(max(self._totals) + 1)
        means[list(self._totals)] = [
            total / max(n, 1) for n, total in self._totals.values()
        ]
        return means

    def _depth_first(self, node: int = 1) -> Iterator[int]:
        yield node
        if node in self.splits:
            yield from self._depth_first(2 * node)
            yield from self._depth_first(2 * node + 1)

    def saved_nodes(self) -> Iterator[tuple]:
        """Yield the nodes in Spark ML's persistence format. Impurities are NaN because sums of squares aren't tracked."""
        ids = {node: index for index, node in enumerate(self._depth_first())}
        means = self.means().tolist()
        for node, index in ids.items():
            (n, total), split_fields = self._totals[node], (-1.0, -1, -1, (-1, [], -1))
            if node in self.splits:
                feature, threshold, gain = self._chosen[node]
                split_fields = (
                    float(gain),
                    ids[2 * node],
                    ids[2 * node + 1],
                    (feature, [threshold], -1),
                )
            yield index, means[node], math.nan, [n, total, math.nan], int(
                n
            ), *split_fields


def _build_ensemble_model(
    data: BinnedDataset,
    kind: type[Model],
    estimator: Estimator,
    trees: list[_Tree],
    weights: list[float],
) -> Model:
    spark = data.rows.sparkSession
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in tree.saved_nodes()
    ]
    tree_metadata = [
        (
            tree_id,
            blocks.build_model_metadata(
                spark, DecisionTreeRegressionModel, f"{estimator.uid}_{tree_id}", {}
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    tables = {
        "data": blocks.create_single_partition_df(spark, nodes, _TREE_NODE_SCHEMA),
        "treesMetadata": blocks.create_single_partition_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ),
    }
    return blocks.build_spark_ml_model(
        spark,
        kind,
        estimator,
        tables,
        numFeatures=len(data.rows.columns) - 1,
        numTrees=len(trees),
    )


def fit_forest(data: BinnedDataset, estimator: Estimator) -> Model:
    """Fit a random forest using a ``RandomForestRegressor``'s parameters, growing all trees together."""
    n_features = len(data.rows.columns) - 1
    seed = estimator.getSeed()
    subset_size = (
        math.ceil(math.sqrt(n_features))
        if estimator.getFeatureSubsetStrategy() == "sqrt"
        else n_features
    )
    feature_by_test = np.array([cut[0] if cut else 0 for cut in data.cuts])

    def sample_candidate_mask(tree_id: int, node: int) -> np.ndarray:
        return (
            np.random.default_rng([seed, tree_id, node]).permutation(n_features)
            < subset_size
        )[feature_by_test]

    trees = [
        _Tree(
            data,
            estimator.getMinInstancesPerNode(),
            partial(sample_candidate_mask, tree_id),
        )
        for tree_id in range(estimator.getNumTrees())
    ]
    data.blocks.persist(blocks.BLOCK_STORAGE_LEVEL)
    try:
        for _ in range(estimator.getMaxDepth()):
            node_requests = {
                tree_id: (tree.splits, tree.wanted)
                for tree_id, tree in enumerate(trees)
                if tree.wanted
            }
            partial_sums = data.blocks.mapPartitions(
                partial(
                    histograms.forest_sums,
                    tests=data.tests,
                    asked=node_requests,
                    seed=seed,
                )
            )
            for tree_id, split_sums in partial_sums.reduceByKey(
                operator.add, partial_sums.getNumPartitions()
            ).collect():
                trees[tree_id].grow(split_sums)
    finally:
        data.blocks.unpersist()
    return _build_ensemble_model(
        data, RandomForestRegressionModel, estimator, trees, [1.0] * len(trees)
    )


def fit_boosting(data: BinnedDataset, estimator: Estimator) -> Model:
    """Fit gradient-boosted trees using the parameters of a ``GBTClassifier`` or ``GBTRegressor``."""
    is_binary = isinstance(estimator, GBTClassifier)
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    trees, weighted_trees, cached_rdds = [], [], []
    try:
        for tree_id, weight in enumerate(weights):
            if tree_id % TREES_PER_CACHE == 0:
                reset_lineage = tree_id % TREES_PER_LINEAGE == 0
                source_rdd, new_trees = (
                    (data.blocks.values(), weighted_trees[:])
                    if reset_lineage
                    else (cached_rdds[0], weighted_trees[-TREES_PER_CACHE:])
                )
                cached_rdds.append(
                    source_rdd.map(
                        partial(histograms.with_margins, trees=new_trees)
                    ).persist(MARGIN_STORAGE)
                )
            tree, uncached_trees = (
                _Tree(data, estimator.getMinInstancesPerNode()),
                weighted_trees[tree_id - tree_id % TREES_PER_CACHE :],
            )
            compute_sums = partial(
                histograms.boosting_sums,
                tests=data.tests,
                trees=uncached_trees,
                is_first=not tree_id,
                is_binary=is_binary,
            )
            for _ in range(estimator.getMaxDepth()):
                if tree.wanted:
                    block_sums = cached_rdds[-1].mapPartitions(
                        partial(compute_sums, asked=(tree.splits, tree.wanted))
                    )
                    tree.grow(block_sums.reduce(operator.add))
            trees.append(tree)
            weighted_trees.append((tree.splits, weight * tree.means()))
            if cached_rdds[1:]:
                cached_rdds.pop(0).unpersist()
    finally:
        for margins_rdd in cached_rdds:
            margins_rdd.unpersist()
    return _build_ensemble_model(
        data,
        GBTClassificationModel if is_binary else GBTRegressionModel,
        estimator,
        trees,
        weights,
    )
