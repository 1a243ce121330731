"""Second pass: find the runs that may still match uncovered words, based on the shingles seen in any earlier text."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.passages.index import (
    RUN_FIELDS,
    WORD_HASH_DTYPE,
    PassageSearchConfig,
)
from deedworks.llm.passages.overlap import (
    coverage_mask,
    count_distinct_in_windows,
    first_occurrence_indices,
    flatten_struct_lists,
    pad_texts,
    compute_overlap_bounds,
)
from deedworks.llm.support.arrays import lengths_to_offsets, sorted_distinct
from deedworks.llm.support.buckets import find_bucket_followers
from deedworks.llm.support.tasks import map_chunks, utf8
from deedworks.llm.support.words import rolling_hashes
from deedworks.operators.keyed import skew_join, union_padded
from deedworks.sources.scratch import StagingArea

# ``origin`` is the word offset of a run's context window. ``first``, ``last`` and the ``uncut`` mask are relative to it.
_SCORED_RUN_SCHEMA = (
    "bucket bigint, doc_id bigint, text_hash bigint, origin bigint, "
    "first int, last int, size int, room int, uncut binary"
)


class _ConcatenatedTexts:
    """A batch of texts concatenated with enough padding for any context window, and their runs sorted by position.

    A run's context window (``stretch``) spans all passages around its centre, so the windows of one bucket are aligned.
    ``firsts`` holds the position of each shingle's first occurrence within its own text.
    """

    def __init__(self, search: PassageSearchConfig, chunk: pa.RecordBatch):
        texts = utf8(chunk["words"])
        lengths = np.array([len(text) // WORD_HASH_DTYPE.itemsize for text in texts])
        self.origins = lengths_to_offsets(lengths + search.min_words) + search.min_words
        words, self.real = pad_texts(texts, self.origins, self.origins[-1])
        self.shingles = rolling_hashes(words, search.shingle_words)
        text_salt = np.repeat(
            np.arange(len(texts) + 1, dtype=np.uint64), np.diff(self.origins, prepend=0)
        )
        self.firsts = first_occurrence_indices(
            self.shingles + text_salt[: len(self.shingles)]
        )
        rows, buckets, packed_runs = flatten_struct_lists(chunk["runs"])
        first, last_offset, centre_offset, _ = (
            packed_runs >> bit_offset & 2**bit_width - 1
            for bit_offset, bit_width in RUN_FIELDS.values()
        )
        # An out-of-bounds run belongs to a different text with the same id.
        valid_idx = np.flatnonzero(
            first + last_offset + search.min_words <= lengths[rows]
        )
        first = first + self.origins[rows]
        runs = np.array(
            [
                rows,
                buckets,
                first,
                first + last_offset,
                first + centre_offset - search.width + 1,
            ]
        )
        self.rows, self.buckets, self.first, self.last, self.stretch = runs[
            :, valid_idx[np.argsort(first[valid_idx])]
        ]


def _extract_context_shingles(
    search: PassageSearchConfig, chunk: pa.RecordBatch
) -> dict:
    """Return the shingles in each text's context windows, deduplicated per text."""
    texts = _ConcatenatedTexts(search, chunk)
    idx = np.flatnonzero(
        coverage_mask(
            texts.stretch, texts.stretch + 2 * search.width - 1, len(texts.shingles)
        )
    )
    idx = sorted_distinct(
        texts.firsts[idx[texts.real[idx] & texts.real[idx + search.shingle_words - 1]]]
    )
    rows = np.searchsorted(texts.origins, idx, "right") - 1
    keys = texts.shingles[idx].view(np.int64)
    return {
        "key": keys,
        "doc_id": chunk["doc_id"].take(rows),
        "place": idx - texts.origins[rows],
    }


def _score_batch(search: PassageSearchConfig, chunk: pa.RecordBatch) -> dict:
    """Compute the pruning bounds for each run.

    ``room`` is the maximum size of a source that could match the run, given the shingles of all earlier texts combined.
    ``size`` is the run's minimum size as a source. Both count distinct shingles per passage.
    """
    texts = _ConcatenatedTexts(search, chunk)
    rows, positions = flatten_struct_lists(chunk["known"])
    is_known = np.zeros(len(texts.shingles), bool)
    is_known.put(texts.origins[rows] + positions, True, mode="clip")
    is_known = is_known[texts.firsts]
    rows, starts, ends, _ = flatten_struct_lists(chunk["spans"])
    uncovered = ~coverage_mask(
        texts.origins[rows] + starts, texts.origins[rows] + ends, len(texts.real)
    )
    sizes = count_distinct_in_windows(texts.shingles, search.width)
    # Map all new shingles to a single value, then subtract it from the distinct count.
    new_cumsum = lengths_to_offsets(~is_known)
    has_new = new_cumsum[search.width :] > new_cumsum[: -search.width]
    shared_counts = (
        count_distinct_in_windows(texts.shingles * is_known, search.width) - has_new
    )

    def reduce_ranges(
        ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]

    max_source_sizes = reduce_ranges(
        np.maximum,
        compute_overlap_bounds(search, is_known, shared_counts, sizes, uncovered)[0],
        texts.first,
        texts.last + 1,
    )
    uncovered_bytes = uncovered.tobytes()
    windows = zip(texts.stretch.tolist(), max_source_sizes.tolist(), strict=True)
    return {
        "bucket": texts.buckets,
        **{name: chunk[name].take(texts.rows) for name in ("doc_id", "text_hash")},
        "origin": texts.stretch - texts.origins[texts.rows],
        "first": texts.first - texts.stretch,
        "last": texts.last - texts.stretch,
        "size": reduce_ranges(
            np.minimum, sizes, texts.stretch, texts.stretch + search.width
        ),
        "room": max_source_sizes,
        "uncut": [
            uncovered_bytes[start : start + search.stretch_words] if max_size else None
            for start, max_size in windows
        ],
    }


def score_runs(
    followers: DataFrame,
    hashed_docs: DataFrame,
    leader_matches: DataFrame,
    search: PassageSearchConfig,
    stage: StagingArea,
) -> DataFrame:
    """Score the runs of all buckets whose followers span multiple documents. Returns ``_SCORED_RUN_SCHEMA`` rows."""
    runs = project(
        followers, "doc_id", "run", bucket="xxhash64(leader_doc_id, leader_run)"
    )
    multi_doc_buckets = (
        runs.groupBy("bucket")
        .agg(*to_aliased_columns(several="min(doc_id) < max(doc_id)"))
        .filter("several")
    )
    runs_per_doc = (
        skew_join(runs, multi_doc_buckets, "bucket")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(runs="collect_set(struct(bucket, run))"))
    )
    texts = stage.keep(runs_per_doc.join(hashed_docs, "doc_id"))

    def build_entries(df: DataFrame) -> DataFrame:
        return map_chunks(
            df,
            partial(_extract_context_shingles, search),
            "key bigint, doc_id bigint, place bigint",
            "words",
        )

    known_shingles = project(
        find_bucket_followers(texts, build_entries, stage).filter(
            "doc_id <> leader_doc_id"
        ),
        "doc_id",
        at="struct(place)",
    )
    grouped_by_doc = union_padded(
        known_shingles,
        project(leader_matches, "doc_id", span="struct(start, `end`, text_hash)"),
    ).groupBy("doc_id")
    texts = extend(
        texts.join(
            grouped_by_doc.agg(
                *to_aliased_columns(
                    known="collect_list(at)", spans="collect_list(span)"
                )
            ),
            "doc_id",
            "left",
        ),
        known="coalesce(known, array())",
        spans="filter(coalesce(spans, array()), span -> span.text_hash = text_hash)",
    )
    return stage.keep(
        map_chunks(
            texts, partial(_score_batch, search), _SCORED_RUN_SCHEMA, sized_by="words"
        )
    )
