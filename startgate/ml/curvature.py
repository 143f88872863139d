"""Per-task log loss, gradient and Hessian for a Newton step over polynomial terms.

Terms are pairwise products of the inputs, where the first input is the constant 1. Among rows with similar
binary inputs, most terms are zero or duplicates, so only the non-constant inputs are expanded.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

CHUNK_ROWS = 1_500


def pack(columns: Sequence[np.ndarray], n_numeric: int) -> Iterator[tuple]:
    """Split a block into chunks of similar rows, each as (varying mask, constant values, varying inputs, labels)."""
    *inputs, labels = columns
    matrix = np.array([np.ones(len(labels)), *inputs], np.float32)
    flags = matrix[[0, *range(1 + n_numeric, len(matrix))]] > 0.5
    order = np.lexsort(flags[np.argsort(np.abs(flags.mean(axis=1) - 0.5))])
    for start in range(0, len(order), CHUNK_ROWS):
        row_indices = order[start : start + CHUNK_ROWS]
        chunk = matrix.take(row_indices, axis=1)
        is_varying = chunk.min(axis=1) != chunk.max(axis=1)
        yield is_varying, np.where(is_varying, 1, chunk[:, 0]).astype(float), chunk[
            is_varying
        ], labels[row_indices] == 1


def derivatives(
    pieces: Iterable[tuple], weights: np.ndarray, width: int
) -> list[np.ndarray]:
    """Compute the total log loss, gradient and Hessian at ``weights``, concatenated into one flat array."""
    factors = np.array(np.tril_indices(width + 1))
    loss = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    for is_varying, constants, varying_inputs, labels in pieces:
        inputs = np.vstack([np.ones(len(labels)), varying_inputs])
        terms = np.empty((len(inputs) * (len(inputs) + 1) // 2, len(labels)))
        for i, values in enumerate(inputs):
            np.multiply(inputs[: i + 1], values, out=terms[i * (i + 1) // 2 :][: i + 1])
        # Every model term that is nonzero in this chunk is a scalar multiple of a row of ``terms``.
        nonzero = np.flatnonzero(constants[factors].prod(axis=0))
        scale = constants[factors[:, nonzero]].prod(axis=0)
        low, high = np.sort(
            (np.cumsum(is_varying) * is_varying)[factors[:, nonzero]], axis=0
        )
        term_index = high * (high + 1) // 2 + low

        margin = np.bincount(term_index, weights[nonzero] * scale, len(terms)) @ terms
        probability = (1 + np.tanh(margin / 2)) / 2
        loss += np.logaddexp(0, np.where(labels, -margin, margin)).sum()
        gradient[nonzero] += scale * (terms @ (probability - labels))[term_index]
        terms *= np.sqrt(probability * (1 - probability))
        hessian[np.ix_(nonzero, nonzero)] += (terms @ terms.T)[term_index][
            :, term_index
        ] * np.outer(scale, scale)
    return [np.concatenate([[loss], gradient, hessian.ravel()])]
