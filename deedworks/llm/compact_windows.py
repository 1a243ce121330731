"""Compact windows: all subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a hash sequence, the root is the minimum and the values on either side form its subtrees. A
node at ``centre`` whose subtree spans ``left`` to ``right`` is the minimum of every subsequence that contains the
centre and lies within those bounds. One such triple, a compact window, thus represents quadratically many subsequences,
and only about ``2 / (width + 1)`` of all nodes are at least ``width`` wide. See Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation", SIGMOD 2023.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from deedworks.llm.support.arrays import find_runs, sorted_distinct

BORDER = 0


class Windows(NamedTuple):
    """Nodes of a Cartesian tree from left to right, with the inclusive bounds of their subtrees."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Runs(NamedTuple):
    """Subsequences with start positions from ``first`` to ``last`` and minima at ``centres`` (one row per hash)."""

    first: np.ndarray
    last: np.ndarray
    centres: np.ndarray


def _find_wide_nodes(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the nodes whose subtree is at least ``width`` wide, i.e. the sliding-window minima for that width."""
    minima, span = ranks, 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima[find_runs(minima)[0]]


def _find_left_ancestors(ranks: np.ndarray) -> np.ndarray:
    """Return the index of each node's nearest left ancestor (previous smaller value), or -1, using binary lifting."""
    ranks = np.concatenate([np.zeros(1, ranks.dtype), ranks])
    sparse_table = [ranks]
    while (step := 2 ** (len(sparse_table) - 1)) < len(ranks):
        minima = sparse_table[-1]
        sparse_table.append(
            np.minimum(minima, np.concatenate([minima[:step], minima[:-step]]))
        )
    positions = np.arange(len(ranks) - 1)
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level][positions] > ranks[1:]) * 2**level
    return positions - 1


def build_compact_windows(values: np.ndarray, width: int) -> Windows:
    """Build the Cartesian tree of 32-bit ``values``, pruned to the nodes that are at least ``width`` wide.

    Among equal values, the leftmost is the ancestor. No window crosses a ``BORDER`` value. The ancestors of a wide node
    are also wide, so the tree can be pruned first and the cost is independent of its depth.
    """
    nodes = _find_wide_nodes(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64), width
    )
    centres = (nodes & 0xFFFFFFFF).astype(np.int64)
    left = np.append(centres, -1)[_find_left_ancestors(nodes)] + 1
    right = (
        np.append(centres[::-1], len(values))[_find_left_ancestors(nodes[::-1])][::-1]
        - 1
    )
    non_border_mask = nodes >> 32 != BORDER
    return Windows(
        left[non_border_mask], centres[non_border_mask], right[non_border_mask]
    )


def join_intervals(windows_per_hash: Sequence[Windows], width: int) -> Runs:
    """Intersect the windows of several hashes into runs of length-``width`` subsequences that share the same minima."""
    starts_per_hash = [
        np.maximum(windows.left, windows.centre - width + 1)
        for windows in windows_per_hash
    ]
    run_starts = sorted_distinct(np.concatenate(starts_per_hash))
    run_ends_per_hash, centres = [], []
    for windows, window_starts in zip(windows_per_hash, starts_per_hash, strict=True):
        window_indices = np.searchsorted(window_starts, run_starts, "right") - 1
        run_ends_per_hash.append(
            np.minimum(windows.centre, windows.right - width + 1)[window_indices]
        )
        centres.append(windows.centre[window_indices])
    return Runs(run_starts, np.min(run_ends_per_hash, axis=0), np.array(centres))
