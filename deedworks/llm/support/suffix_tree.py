"""Constant-time longest common extension (LCE) queries on a text, using a suffix tree built in linear time."""

import numpy as np


def _build_suffix_tree(text: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm. The last symbol of ``text`` must be unique.

    Return each internal node's children, keyed by first symbol, and its string depth. The root is node 0, and the leaf
    for the suffix at ``start`` is ``~start``. Edge labels are not stored: ``suffix_starts`` records one suffix passing
    through each node, and labels are read from the text at that position.
    """
    children = [{}]
    depths = [0]
    suffix_starts = [0]
    suffix_links = [0]
    # Active point: the longest suffix without a leaf begins at `start` and ends at or below `node`.
    node = start = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while start <= end:
            edges = children[node]
            first_symbol = text[start + depths[node]]
            child = edges.get(first_symbol)
            if child is None:
                edges[first_symbol] = ~start
                suffix_links[unlinked_node], unlinked_node = node, 0
            elif child > 0 and depths[child] <= end - start:
                node = child
                continue
            elif (
                edge_symbol := text[
                    (suffix_starts[child] if child > 0 else ~child) + end - start
                ]
            ) == symbol:
                suffix_links[unlinked_node] = node
                break
            else:
                edges[first_symbol] = suffix_links[unlinked_node] = len(depths)
                unlinked_node = len(depths)
                children.append({edge_symbol: child, symbol: ~start})
                depths.append(end - start)
                suffix_starts.append(start)
                suffix_links.append(0)
            start += 1
            if node:
                node = suffix_links[node]
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int], num_leaves: int
) -> tuple[list[int], list[int]]:
    """Traverse the tree in symbol order. Return the parent depth of each descent and each leaf's tour position."""
    tour, leaf_positions = [], [0] * num_leaves
    stack = [(0, iter(sorted(children[0].items())))]
    while stack:
        depth, unvisited = stack[-1]
        for _, child in unvisited:
            tour.append(depth)
            if child > 0:
                stack.append((depths[child], iter(sorted(children[child].items()))))
                break
            leaf_positions[~child] = len(tour)
        else:
            stack.pop()
    return tour, leaf_positions


class SuffixTree:
    """A suffix tree over positive symbols. ``ranks``, indexed by suffix start, increases in lexicographic order."""

    def __init__(self, symbols: list[int]):
        tour, self.ranks = _euler_tour(
            *_build_suffix_tree([*symbols, 0]), len(symbols) + 1
        )
        self._visits = np.array(self.ranks)
        # Sparse table for range minimum queries: row k holds the minimum depth in each window of 2 ** k steps.
        self._least = np.empty((len(tour).bit_length(), len(tour)), np.int32)
        self._least[0] = tour
        for level in range(1, len(self._least)):
            half = 1 << (level - 1)
            prev_row = self._least[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._least[level, :-half]
            )

    def common_extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the common prefix length (lowest common ancestor depth) for each pair of distinct suffix starts."""
        first = self._visits[first]
        second = self._visits[second]
        low = np.minimum(first, second)
        high = np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._least[level, low], self._least[level, high - (1 << level)]
        )
