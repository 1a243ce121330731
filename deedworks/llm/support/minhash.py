"""MinHash signatures for sets."""

from collections.abc import Sequence

import numpy as np

from deedworks.llm.support.arrays import (
    lengths_to_offsets,
    random_uint64,
    slice_by_budget,
)

# Total number of set elements to permute per block, chosen so the working set fits in the CPU cache.
_BLOCK_SIZE = 2**16


def min_hashes(sets: Sequence[np.ndarray], num_perm: int, seed: int) -> np.ndarray:
    """Return each set's MinHash signature: the minimum of its hashes' low 32 bits under ``num_perm`` permutations.

    The permutations are ``x -> a * x + b`` modulo 2**32 with odd ``a``, as in multiply-shift universal hashing.
    Two sets match at a position with probability equal to their Jaccard similarity. An empty set gets all bits set.
    """
    multipliers, increments = (
        random_uint64(2 * num_perm, seed).astype(np.uint32).reshape(2, num_perm)
    )
    minima = np.full((num_perm, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    for block in slice_by_budget(sizes[non_empty], _BLOCK_SIZE):
        rows = non_empty[block]
        hashes, starts = (
            np.concatenate([sets[row] for row in rows]).astype(np.uint32),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        permuted = np.empty_like(hashes)
        for perm_minima, multiplier, increment in zip(
            minima, multipliers | 1, increments, strict=True
        ):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            perm_minima[rows] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(minima.T)
