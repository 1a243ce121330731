"""Vectorised computation of exact set sizes and overlaps for all passages in a batch of texts."""

import numpy as np
import pyarrow as pa

from deedworks.llm.passages.index import WORD_HASH_DTYPE, PassageSearchConfig
from deedworks.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_runs,
    ragged_indices,
)


def _group_indices_by_value(values: np.ndarray) -> np.ndarray:
    """Return indices that group equal values together, preserving the original order within each group.

    Sorting hashes with the index packed into their low bits is many times faster than a stable sort, which is only
    used as a fallback in the rare case that the remaining hash bits collide.
    """
    index_bits = len(values).bit_length()
    sort_keys = np.sort(
        values.astype(np.uint64) * GOLDEN_GAMMA >> index_bits << index_bits
        | np.arange(len(values), dtype=np.uint64)
    )
    order = (sort_keys & 2**index_bits - 1).view(np.int64)
    hashes = sort_keys >> index_bits
    grouped_values = values[order]
    has_collision = (
        (hashes[1:] == hashes[:-1]) & (grouped_values[1:] != grouped_values[:-1])
    ).any()
    return np.argsort(values, kind="stable") if has_collision else order


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = _group_indices_by_value(values)
    first_indices = np.empty(len(values), np.int64)
    starts, lengths = find_runs(values[order])
    first_indices[order] = np.repeat(order[starts], lengths)
    return first_indices


def count_distinct_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each sliding window of size ``width``."""
    order = _group_indices_by_value(values)
    prev_idx, next_idx = order[:-1], order[1:]
    repeats_in_window = (values[prev_idx] == values[next_idx]) & (
        next_idx - prev_idx < width
    )
    # A value is a duplicate in every window that also contains its previous occurrence.
    entering = np.bincount(
        np.maximum(next_idx[repeats_in_window] - width + 1, 0), minlength=len(values)
    )
    leaving = np.bincount(prev_idx[repeats_in_window] + 1, minlength=len(values))
    return width - np.cumsum(entering - leaving)[: len(values) - width + 1]


def sliding_overlap(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set intersection and union sizes for each sliding window over two equal-length sequences."""
    union = count_distinct_in_windows(
        np.column_stack([left, right]).ravel(), 2 * width
    )[::2]
    return (
        count_distinct_in_windows(left, width)
        + count_distinct_in_windows(right, width)
        - union,
        union,
    )


def pad_texts(
    texts: list[bytes], offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Write each text's word hashes at its offset in one array, padding the gaps with unique sentinel values.

    Returns the array and a mask of its non-padding positions.
    """
    rows, positions = ragged_indices(
        np.array([len(text) // WORD_HASH_DTYPE.itemsize for text in texts])
    )
    words = ~np.arange(length, dtype=np.uint64)
    words[offsets[rows] + positions] = np.frombuffer(b"".join(texts), WORD_HASH_DTYPE)
    return words, words >> 32 == 0


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per field."""
    rows, _ = ragged_indices(lists.value_lengths().to_numpy())
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def compute_overlap_bounds(
    search: PassageSearchConfig,
    shared_mask: np.ndarray,
    shared_counts: np.ndarray,
    sizes: np.ndarray,
    uncovered: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage, return the maximum source size and the start and end of the span of its shared shingles.

    The maximum source size is the most distinct shingles a source can have and still match. It is 0 if no source can
    match, or if the span has no ``uncovered`` word. ``sizes`` is the number of distinct shingles in each passage, and
    ``shared_counts`` is how many of those are shared. ``shared_mask`` and ``shared_counts`` may have one row per source.
    """
    positions = np.arange(shared_mask.shape[-1], dtype=np.int32)
    num_passages = len(sizes)
    starts = np.minimum.accumulate(
        np.where(shared_mask, positions, len(positions))[..., ::-1], axis=-1
    )[..., ::-1][..., :num_passages]
    ends = np.maximum.accumulate(
        shared_mask * (positions + search.shingle_words), axis=-1
    )[..., -num_passages:]
    uncovered_cumsum = lengths_to_offsets(uncovered)
    is_candidate = (100 * shared_counts >= search.min_percent * sizes) & (
        uncovered_cumsum[ends] > uncovered_cumsum[starts]
    )
    return (
        is_candidate
        * (100 * shared_counts // search.min_percent + shared_counts - sizes),
        starts,
        ends,
    )
