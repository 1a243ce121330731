"""Sparse hashed features and utilities for fitting linear models to a bounded sample."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from deedworks.llm.support.arrays import lengths_to_offsets, find_runs, ragged_indices


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one value per column."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1][non_empty]
        )
        return sums

    def transposed_dot(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the product of the transposed matrix with ``row_weights``, i.e. the weighted sum of the rows."""
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            num_columns,
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        row_idx, position = ragged_indices(lengths)
        value_indices = self.offsets[row_indices][row_idx] + position
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[value_indices],
            self.values[value_indices],
        )


def sqrt_term_frequencies(
    rows: np.ndarray, columns: np.ndarray, height: int, bits: int
) -> SparseRows:
    """Build a matrix of square-rooted relative term frequencies from (row, column) occurrences.

    Column indices must be below ``2**bits``. Every non-empty row has unit L2 norm, regardless of text length.
    """
    key_dtype = np.uint32 if height << bits < 2**32 else np.uint64
    keys = np.sort(
        (rows.astype(key_dtype, copy=False) << bits)
        | columns.astype(key_dtype, copy=False)
    )
    starts, counts = find_runs(keys)
    row_starts = np.arange(height + 1, dtype=key_dtype) << bits
    row_totals = np.diff(np.searchsorted(keys, row_starts))
    keys = keys[starts]
    offsets = np.searchsorted(keys, row_starts)
    values = np.sqrt(counts / np.repeat(row_totals, np.diff(offsets)), dtype=np.float32)
    return SparseRows(offsets, (keys & (2**bits - 1)).astype(np.int32), values)


def block_dot(blocks: Sequence[SparseRows], weights: np.ndarray) -> np.ndarray:
    """Compute ``dot`` for a matrix stored as row blocks, which keeps temporary arrays small."""
    return np.concatenate([block.dot(weights) for block in blocks])


def block_transposed_dot(
    blocks: Sequence[SparseRows], row_weights: np.ndarray, num_columns: int
) -> np.ndarray:
    """Compute ``transposed_dot`` for a matrix stored as row blocks."""
    weights_by_block = np.split(
        row_weights, lengths_to_offsets([len(block) for block in blocks])[1:-1]
    )
    total = np.zeros(num_columns)
    for block, block_weights in zip(blocks, weights_by_block, strict=True):
        total += block.transposed_dot(block_weights, num_columns)
    return total


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (step, gradient change) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex ``objective`` returning (value, gradient), using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(steps):
        if not gradient.any():
            break
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 4
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        x, improvement = x + step, value - trial[0]
        value, gradient = trial
        if improvement <= tolerance * value:
            break
    return x
