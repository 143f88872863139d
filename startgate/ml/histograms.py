"""Executor-side histogram aggregation for tree training: left-child sums for every candidate split.

A row's binned features are bit-packed into a few *codes*. A split *test* ``(code, mask, bound)`` sends a row to the
right if the masked bits of that code exceed the bound. The root is node 1, and node n has children 2n and 2n + 1.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, lru_cache, reduce
from itertools import chain

import numpy as np

CODE_BITS = 10
N_NODES = 256
# Maximum number of times a row can be drawn in a bootstrap sample.
MAX_DRAWS = 12
# Number of nodes per block whose rows are cached for reuse by later trees in a forest.
KEPT_NODES = 32
# Nodes shared by at least MANY_TREES trees are aggregated by matrix multiplication, in batches of up to PRODUCT_TREES.
MANY_TREES, PRODUCT_TREES = 32, 128
# Rows per matrix product. At this size, sums of bootstrap counts times int8 labels are exact in float32.
PRODUCT_ROWS = 1_024

Test = tuple[int, int, int]
# The split test of each internal node, with parents before their children.
Splits = Mapping[int, Test]
# The split tests leading to a node, each paired with whether the right branch is taken.
Path = tuple[tuple[Test, bool], ...]


def pack_block(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's codes and labels, downcasting the labels to int8 when that is lossless."""
    *codes, labels = columns
    int8_labels = labels.clip(-128, 127).astype(np.int8)
    return np.array(codes, np.uint16), (
        int8_labels if (int8_labels == labels).all() else labels
    )


def _route_to_nodes(codes: np.ndarray, splits: Splits) -> np.ndarray:
    nodes = np.ones(codes.shape[1], np.uint8)
    for node, (code, mask, bound) in splits.items():
        nodes += (nodes == node).view(np.uint8) * (
            ((codes[code] & mask) > bound).view(np.uint8) + node
        )
    return nodes


def _select_node_rows(
    codes: np.ndarray, splits: Splits, requested_nodes: list[int]
) -> tuple:
    """Return the indices, codes and histogram offsets of the rows that reach a requested node."""
    if not splits:
        return slice(None), codes, np.zeros(1, np.intp)
    nodes = _route_to_nodes(codes, splits)
    offsets = np.zeros(N_NODES, np.intp)
    offsets[requested_nodes] = np.arange(len(requested_nodes)) << CODE_BITS
    rows = np.flatnonzero(np.any([nodes == node for node in requested_nodes], axis=0))
    return rows, codes.take(rows, axis=1), offsets.take(nodes.take(rows))


def _left_split_masks(tests: Sequence[Test]) -> list[np.ndarray]:
    """Return one indicator matrix per code, marking the values that each of its tests sends left."""
    code, mask, bound = np.array(tests, np.uint16).T
    goes_left = (np.arange(2**CODE_BITS, dtype=np.uint16) & mask[:, None]) <= bound[
        :, None
    ]
    return [
        goes_left[code == code_index].astype(float)
        for code_index in range(code.max() + 1)
    ]


def _compute_histograms(
    codes: np.ndarray,
    offsets: np.ndarray,
    values: np.ndarray,
    n_nodes: int,
    left_masks: list,
) -> np.ndarray:
    """Sum weights and weighted labels by test and node. Both share one complex value, so they are added in one pass."""
    sums = []
    for code, left_mask in zip(codes, left_masks):
        histogram = np.zeros(n_nodes << CODE_BITS, complex)
        np.add.at(histogram, offsets + code, values)
        sums.append(
            np.tensordot(
                left_mask, histogram.view(float).reshape(n_nodes, -1, 2), (1, 1)
            )
        )
    return np.concatenate(sums)


def _get_node_path(splits: Splits, node: int) -> Path:
    return tuple(
        sorted(
            (splits[node >> shift + 1], bool(node >> shift & 1))
            for shift in range(node.bit_length() - 1)
        )
    )


def _make_path_lookup(codes: np.ndarray, values: np.ndarray) -> Callable[[Path], tuple]:
    """Return a memoized function that maps a path to the indices, codes and values of the matching rows.

    All trees use the same candidate tests. On large datasets they mostly choose the same splits, so they share nodes too.
    """

    @cache
    def branch_mask(test: Test, goes_right: bool) -> np.ndarray:
        code, mask, bound = test
        return ((codes[code] & mask) > bound) == goes_right

    @lru_cache(KEPT_NODES)
    def lookup_path(path: Path) -> tuple:
        if not path:
            return slice(len(values)), codes.astype(np.intp), values
        rows = np.flatnonzero(
            reduce(np.logical_and, (branch_mask(*step) for step in path))
        )
        return rows, codes.take(rows, axis=1).astype(np.intp), values.take(rows)

    return lookup_path


def _label_packing_factor(labels: np.ndarray) -> int | complex:
    """Return the label multiplier that packs the label sum and the weight sum separably into one number.

    Integer addition is faster than complex addition, but every sum must be exactly representable as a double.
    """
    factor = MAX_DRAWS * len(labels) + 1
    return (
        np.int64(factor) if labels.dtype == np.int8 and 2**8 * factor**2 < 2**53 else 1j
    )


def _compute_weighted_histograms(
    codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, tests: Sequence[Test]
) -> np.ndarray:
    """Sum weights and weighted labels by tree and test, given each tree's sample ``weights``."""
    code, mask, bound = np.array(tests, np.uint16).T
    sums = np.zeros((2, len(weights), len(tests)))
    for start in range(0, len(labels), PRODUCT_ROWS):
        batch = slice(start, start + PRODUCT_ROWS)
        goes_left = (codes[code, batch] & mask[:, None]) <= bound[:, None]
        batch_weights = weights[:, batch]
        sums[0] += batch_weights.astype(np.float32) @ goes_left.astype(np.float32).T
        rows = labels[batch].nonzero()[0]
        sums[1] += (
            batch_weights.take(rows, 1).astype(np.float32)
            @ (goes_left.take(rows, 1) * np.float32(labels[batch][rows])).T
        )
    return np.moveaxis(sums, 0, -1)


def forest_sums(
    blocks: Iterable, tests: Sequence[Test], asked: Mapping[int, tuple], seed: int
) -> Iterable:
    """Compute split sums for each tree's requested nodes. Poisson bootstraps are regenerated from the seed, not stored."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(MAX_DRAWS)]
    )
    poisson_table = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    paths = {
        tree: [_get_node_path(splits, node) for node in requested_nodes]
        for tree, (splits, requested_nodes) in asked.items()
    }
    left_masks = _left_split_masks(tests)
    totals = {}
    tree_order = sorted(paths, key=paths.get)
    shared_paths = [
        path
        for path, n_trees in Counter(chain(*paths.values())).items()
        if n_trees >= MANY_TREES
    ]
    for block_id, (codes, labels) in blocks:
        factor = _label_packing_factor(labels)
        batches = {path: {} for path in shared_paths if labels.dtype == np.int8}
        lookup_path = _make_path_lookup(
            codes, 1 + np.full(len(labels), factor) * labels
        )
        for tree in tree_order:
            draws = (
                np.random.SFC64([seed, tree, *block_id])
                .random_raw(len(labels) // 4 + 1)
                .view(np.uint16)
            )
            histograms = np.zeros(
                (len(codes), len(paths[tree]), 2**CODE_BITS), type(factor)
            )
            for node_index, path in enumerate(paths[tree]):
                rows, node_codes, unweighted_values = lookup_path(path)
                if path in batches:
                    batches[path][tree, node_index] = poisson_table.take(draws[rows])
                    continue
                values = unweighted_values * poisson_table.take(draws[rows])
                for histogram, code in zip(histograms[:, node_index], node_codes):
                    np.add.at(histogram, code, values)
            packed_sums = np.concatenate(
                [
                    left_mask @ (1.0 * code_hist).T
                    for left_mask, code_hist in zip(left_masks, histograms)
                ]
            )
            label_sums, weights = (
                (packed_sums.imag, packed_sums.real)
                if factor == 1j
                else np.divmod(packed_sums.astype(np.int64), factor)
            )
            totals[tree] = totals.get(tree, 0.0) + np.stack(
                [weights, label_sums], axis=-1
            )
            for path, batch in batches.items():
                if len(batch) == PRODUCT_TREES or batch and tree == tree_order[-1]:
                    rows = lookup_path(path)[0]
                    sums = _compute_weighted_histograms(
                        codes[:, rows], labels[rows], np.array([*batch.values()]), tests
                    )
                    for (batch_tree, node_index), node_sums in zip(batch, sums):
                        totals[batch_tree][:, node_index] += node_sums
                    batch.clear()
    return totals.items()


def _update_margins(
    codes: np.ndarray, margins: np.ndarray, trees: Sequence[tuple]
) -> np.ndarray:
    for splits, node_values in trees:
        margins = margins + node_values.take(_route_to_nodes(codes, splits))
    return margins


def with_margins(block: tuple, trees: Sequence[tuple]) -> tuple:
    """Return a block's codes, labels and margins after applying ``trees``, given as (splits, node values) pairs."""
    codes, labels, *prior_margins = block
    return (
        codes,
        labels,
        _update_margins(
            codes, prior_margins[0] if prior_margins else np.zeros(len(labels)), trees
        ),
    )


def boosting_sums(
    blocks: Iterable,
    tests: Sequence[Test],
    asked: tuple,
    trees: Sequence[tuple],
    is_first: bool,
    is_binary: bool,
) -> Iterable[np.ndarray]:
    """Yield each block's split sums: of the labels for the first tree, and of the negative loss gradient for later trees."""
    left_masks, (splits, requested_nodes) = _left_split_masks(tests), asked
    for codes, labels, margins in blocks:
        rows, node_codes, offsets = _select_node_rows(codes, splits, requested_nodes)
        margins = _update_margins(node_codes, margins[rows], trees)
        values = np.ones(len(margins), complex)
        values.imag = (
            labels[rows]
            if is_first
            else 2 * (labels[rows] - (np.tanh(margins) if is_binary else margins))
        )
        yield _compute_histograms(
            node_codes, offsets, values, len(requested_nodes), left_masks
        )
