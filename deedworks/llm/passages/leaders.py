"""First pass: compare each run with its bucket leader, then check unmatched passages for exact duplicates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.passages.index import WORD_HASH_DTYPE, PassageSearchConfig, run_field
from deedworks.llm.passages.overlap import (
    coverage_mask,
    first_occurrence_indices,
    flatten_struct_lists,
    sliding_overlap,
)
from deedworks.llm.support.arrays import (
    merge_spans,
    mix64,
    lengths_to_offsets,
    slice_by_budget,
    ragged_indices,
)
from deedworks.llm.support.buckets import find_bucket_followers
from deedworks.llm.support.tasks import map_chunks, utf8
from deedworks.llm.support.words import rolling_hashes
from deedworks.sources.scratch import StagingArea

# Words verified per batch, sized so that the working arrays fit in the CPU cache.
_BATCH_WORDS = 2**15
_MATCH_FIELDS = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "source_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "shift": "bigint",
    "similarity": "double",
    "content": "bigint",
}


def build_leader_pairs(followers: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return one row per document and source, with the ``runs`` to compare. ``shift`` aligns a run with the source."""
    centre, source_centre = (
        f"({run_field(run_col, 'first')} + {run_field(run_col, 'to_centre')})"
        for run_col in ("run", "leader_run")
    )
    runs = project(
        followers,
        "doc_id",
        source_id="leader_doc_id",
        first=run_field("run", "first"),
        last=f"{run_field('run', 'first')} + {run_field('run', 'further')}",
        # Self-matches only go through the exact-duplicate check. A zero shift merges them into a few long segments.
        shift=f"IF(doc_id = leader_doc_id, 0, {source_centre} - {centre})",
        # Identical passages collide in every band, so the exact-duplicate check on unmatched ones needs only one band.
        follow_up=f"CAST({run_field('run', 'band')} = 0 AS BIGINT)",
    )
    pairs = runs.filter("doc_id <> source_id OR follow_up = 1").groupBy(
        "doc_id", "source_id"
    )
    slice_bounds = to_aliased_columns(
        own_from="min(first)",
        own_to=f"max(last) + {search.min_words}",
        source_from="greatest(min(first + shift), 0)",
        source_to=f"max(last + shift) + {search.min_words}",
    )
    return pairs.agg(
        *to_aliased_columns(runs="collect_set(struct(first, last, shift, follow_up))"),
        *slice_bounds,
    )


def _with_word_slices(candidates: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add the slices of both texts that the runs cover, to avoid copying a long, frequently matched source in full."""

    def with_slice(df: DataFrame, side: str) -> DataFrame:
        start, end = (
            f"CAST({side}_{bound} * {WORD_HASH_DTYPE.itemsize} AS INT)"
            for bound in ("from", "to")
        )
        return extend(
            df, **{side: f"substring(words, {start} + 1, {end} - {start})"}
        ).drop("words", f"{side}_to")

    sources = project(hashed_docs, "words", source_id="doc_id")
    with_source_slices = with_slice(candidates.join(sources, "source_id"), "source")
    return with_slice(with_source_slices.join(hashed_docs, "doc_id"), "own")


class _PairSide:
    """Word slices for one side (document or source) of a batch of candidate pairs."""

    def __init__(self, pairs: pa.RecordBatch, side: str):
        word_slices = utf8(pairs[side])
        self._offsets = lengths_to_offsets(
            [len(word_slice) // WORD_HASH_DTYPE.itemsize for word_slice in word_slices]
        )
        self._origins = self._offsets[:-1] - pairs[f"{side}_from"].to_numpy()
        self._words = np.append(
            np.frombuffer(b"".join(word_slices), WORD_HASH_DTYPE) + np.uint64(1),
            np.uint64(0),
        )

    def words_at(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the word hashes at the given positions, or 0 where a position is out of bounds."""
        idx = self._origins[rows] + positions
        return self._words[
            np.where(
                (idx >= self._offsets[rows]) & (idx < self._offsets[rows + 1]), idx, -1
            )
        ]


def _merge_adjacent_runs(pairs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs across all bands into segments of (pair index, shift, first start, passage count).

    Also returns a flag per passage: whether to check it for exact duplicates if it fails verification.
    """
    rows, first, last, shift, follow_up = flatten_struct_lists(pairs["runs"])
    alignment_key = first_occurrence_indices(rows * 2**33 + shift) << 32
    starts, ends = merge_spans(alignment_key | first, (alignment_key | last) + 1)
    run_idx = starts >> 32
    offsets = lengths_to_offsets(ends - starts)
    follow_up_starts = (alignment_key | first)[follow_up == 1]
    segment_idx = np.searchsorted(starts, follow_up_starts, "right") - 1
    mask_starts = offsets[segment_idx] + follow_up_starts - starts[segment_idx]
    follow_up_mask = coverage_mask(
        mask_starts, mask_starts + (last - first + 1)[follow_up == 1], offsets[-1]
    )
    return (
        np.column_stack(
            [rows[run_idx], shift[run_idx], starts & 0xFFFFFFFF, ends - starts]
        ),
        follow_up_mask,
    )


def _overlaps(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    passage_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the Jaccard similarity of each passage as a row of numerators and a row of denominators."""
    fractions = np.ones((2, len(passage_starts)), np.int64)
    mismatch_cumsum = lengths_to_offsets(doc_shingles != source_shingles)
    has_mismatch = (
        mismatch_cumsum[passage_starts + width] > mismatch_cumsum[passage_starts]
    )
    if len(starts := passage_starts[has_mismatch]):
        idx = np.flatnonzero(coverage_mask(starts, starts + width, len(doc_shingles)))
        fractions[:, has_mismatch] = np.take(
            sliding_overlap(doc_shingles[idx], source_shingles[idx], width),
            np.searchsorted(idx, starts),
            1,
        )
    return fractions


def _find_shared_positions(
    doc_shingles: np.ndarray, source_shingles: np.ndarray
) -> np.ndarray:
    """Return the positions in ``doc_shingles`` whose value occurs anywhere in ``source_shingles``."""
    is_shared = doc_shingles == source_shingles
    sorted_source = np.sort(source_shingles)
    is_shared[~is_shared] = (
        sorted_source.take(
            np.searchsorted(sorted_source, doc_shingles[~is_shared]), mode="clip"
        )
        == doc_shingles[~is_shared]
    )
    return np.flatnonzero(is_shared)


def _verify_segments(
    search: PassageSearchConfig,
    pairs: pa.RecordBatch,
    sides: list[_PairSide],
    segments: np.ndarray,
    follow_up_mask: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """Yield ``_MATCH_FIELDS`` columns for the verified spans, then for passages to check for exact duplicates.

    The latter are marked with a similarity of 0.
    """
    pair_idx, shift, first, passage_counts = segments.T
    segment_idx, word_offsets = ragged_indices(passage_counts + search.min_words)
    positions = first[segment_idx] + word_offsets
    doc_words = sides[0].words_at(pair_idx[segment_idx], positions)
    doc_shingles = rolling_hashes(doc_words, search.shingle_words)
    source_shingles = rolling_hashes(
        sides[1].words_at(pair_idx[segment_idx], positions + shift[segment_idx]),
        search.shingle_words,
    )

    ids = [
        pairs[name].to_numpy()[pair_idx]
        for name in ("doc_id", "text_hash", "source_id")
    ]
    passage_starts = np.flatnonzero(word_offsets < passage_counts[segment_idx])
    in_bounds = doc_words[passage_starts + search.min_words - 1] != 0
    shared, union = _overlaps(
        doc_shingles, source_shingles, passage_starts, search.width
    )
    is_duplicate = (
        in_bounds
        & (100 * shared >= search.min_percent * union)
        & (ids[0] != ids[2])[segment_idx[passage_starts]]
    )

    def build_match_columns(
        idx: np.ndarray,
        num_words: np.ndarray | int,
        similarity: np.ndarray,
        content_hash: np.ndarray,
    ) -> list:
        id_columns = [column[segment_idx[idx]] for column in ids]
        return [
            *id_columns,
            positions[idx],
            positions[idx] + num_words,
            shift[segment_idx[idx]],
            similarity,
            content_hash,
        ]

    # Trim each span to its outermost shingles shared with the source, so that new words next to a duplicate are kept.
    verified_starts = passage_starts[is_duplicate]
    starts, ends = merge_spans(verified_starts, verified_starts + search.width)
    min_similarity = np.minimum.reduceat(
        shared[is_duplicate] / union[is_duplicate],
        np.searchsorted(verified_starts, starts),
    )
    segment_salt = segment_idx[: len(doc_shingles)].view(np.uint64)
    shared_positions = _find_shared_positions(
        doc_shingles + segment_salt, source_shingles + segment_salt
    )
    starts = shared_positions[np.searchsorted(shared_positions, starts)]
    last_shared = shared_positions[np.searchsorted(shared_positions, ends) - 1]
    yield build_match_columns(
        starts,
        last_shared - starts + search.shingle_words,
        min_similarity,
        np.zeros(len(starts), np.int64),
    )

    fully_covered = (
        is_duplicate
        & (doc_shingles == source_shingles)[passage_starts]
        & (doc_shingles == source_shingles)[passage_starts + search.width - 1]
    )
    unmatched_starts = passage_starts[in_bounds & follow_up_mask & ~fully_covered]
    content_hash = np.zeros(len(unmatched_starts), np.uint64)
    for offset in (*range(0, search.width, search.shingle_words), search.width - 1):
        content_hash = mix64(content_hash + doc_shingles[unmatched_starts + offset])
    yield build_match_columns(
        unmatched_starts,
        search.min_words,
        np.zeros(len(unmatched_starts)),
        content_hash.view(np.int64),
    )


def _verify_pairs(search: PassageSearchConfig, pairs: pa.RecordBatch) -> dict:
    (segments, follow_up_mask), sides = _merge_adjacent_runs(pairs), [
        _PairSide(pairs, "own"),
        _PairSide(pairs, "source"),
    ]
    offsets = lengths_to_offsets(segments[:, -1])
    results = []
    for batch in slice_by_budget(segments[:, -1] + search.min_words, _BATCH_WORDS):
        results += _verify_segments(
            search,
            pairs,
            sides,
            segments[batch],
            follow_up_mask[offsets[batch.start] : offsets[batch.stop]],
        )
    return dict(
        zip(_MATCH_FIELDS, map(np.concatenate, zip(*results, strict=True)), strict=True)
    )


def find_leader_matches(
    candidates: DataFrame,
    hashed_docs: DataFrame,
    search: PassageSearchConfig,
    stage: StagingArea,
) -> DataFrame:
    """Return the verified spans for ``build_leader_pairs``, plus all other exact duplicates. Spans may overlap."""
    pairs = _with_word_slices(candidates, hashed_docs)
    schema = ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in _MATCH_FIELDS.items()
    )
    results = stage.keep(
        map_chunks(pairs, partial(_verify_pairs, search), schema, sized_by="own")
    )
    unmatched = results.filter("similarity = 0").selectExpr(
        "content AS key", "doc_id", "start", "text_hash"
    )
    exact_matches = project(
        find_bucket_followers(unmatched, lambda entries: entries, stage).filter(
            "doc_id <> leader_doc_id"
        ),
        *("doc_id", "text_hash", "start"),
        source_id="leader_doc_id",
        end=f"start + {search.min_words}",
        shift="leader_start - start",
        similarity="1D",
    )
    return results.filter("similarity > 0").drop("content").unionByName(exact_matches)
