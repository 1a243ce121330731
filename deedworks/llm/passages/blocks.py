"""Third pass: compare runs that may still match uncovered words with all earlier runs in their bucket, in blocks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from deedworks.functions.expressions import extend, to_aliased_columns
from deedworks.llm.passages.index import WORD_HASH_DTYPE, PassageSearchConfig
from deedworks.llm.passages.overlap import (
    count_distinct_in_windows,
    first_occurrence_indices,
    pad_texts,
    compute_overlap_bounds,
    sliding_overlap,
)
from deedworks.llm.support.arrays import (
    lengths_to_offsets,
    sorted_distinct,
    ragged_indices,
)
from deedworks.llm.support.tasks import utf8
from deedworks.llm.support.words import rolling_hashes
from deedworks.operators.keyed import skew_join, union_padded
from deedworks.sources.scratch import StagingArea

# Each task compares roughly this many runs with the same number of sources.
RUNS_PER_BLOCK = 2**11
# Up to this many sources, a full scan is faster than pruning them first.
_FEW_SOURCES = 2**8
# A matched span and the positions of the ``words`` it newly covers.
_MATCH_TYPE = pa.struct(
    dict.fromkeys(
        ["doc_id", "text_hash", "source_id", "shift", "start", "end"], pa.int64()
    )
    | {"similarity": pa.float64(), "words": pa.list_(pa.int64())}
)


def _strided_rows(values: np.ndarray, columns: int, row_length: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, columns)[::row_length]


class _Block:
    """Context windows for a block of runs and sources from one bucket, as rows of shingle ids, earliest first."""

    def __init__(
        self, search: PassageSearchConfig, block: pa.Table, sources: np.ndarray
    ):
        self.search = search
        self.ids = block["doc_id"].to_numpy()
        self.origins = block["origin"].to_numpy()
        num_rows = len(block)
        row_length = search.stretch_words
        width = search.width
        starts = np.arange(num_rows) * row_length + np.maximum(-self.origins, 0)
        words, _ = pad_texts(utf8(block["stretch"]), starts, num_rows * row_length)
        shingle_ids = first_occurrence_indices(
            rolling_hashes(words, search.shingle_words)
        )
        self._shingles = _strided_rows(shingle_ids, 2 * width - 1, row_length)
        self._sizes = _strided_rows(
            count_distinct_in_windows(shingle_ids, width), width, row_length
        )
        self._sources = sources
        self._slots = np.full(len(shingle_ids), -1)
        self._earlier = self.ids[sources].searchsorted(self.ids)

    @cached_property
    def _postings(self) -> np.ndarray:
        """Sorted inverted index of (shingle, source) pairs, each encoded as a single integer."""
        num_sources = len(self._sources)
        return sorted_distinct(
            (
                self._shingles[self._sources] * num_sources
                + np.arange(num_sources)[:, None]
            ).ravel()
        )

    def _similar(self, shared: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.search.min_percent * union

    def sources_around(self, row: int, words: np.ndarray) -> np.ndarray:
        """Return a superset of the earlier sources that could match a span of the run covering one of ``words``.

        Such a source shares a shingle with the run on both sides of the word, so it is enough to look up the side with
        fewer postings. This skips the many sources whose overlap ends before the word.
        """
        if (num_earlier := self._earlier[row]) <= _FEW_SOURCES:
            return self._sources[:num_earlier]
        keys = self._shingles[row] * len(self._sources)
        starts = np.searchsorted(self._postings, keys)
        counts = np.searchsorted(self._postings, keys + num_earlier) - starts
        cumulative_counts = lengths_to_offsets(counts)
        left_ends = np.minimum(words + 1, len(keys))
        right_starts = np.maximum(words - self.search.shingle_words + 1, 0)
        use_left = (
            cumulative_counts[left_ends]
            <= cumulative_counts[-1] - cumulative_counts[right_starts]
        )
        probe_idx = np.r_[
            : left_ends[use_left].max(initial=0),
            right_starts[~use_left].min(initial=len(keys)) : len(keys),
        ]
        if counts[probe_idx].sum() >= num_earlier:
            return self._sources[:num_earlier]
        shingle_idx, posting_offsets = ragged_indices(counts[probe_idx])
        return self._sources[
            sorted_distinct(
                self._postings[starts[probe_idx][shingle_idx] + posting_offsets]
                % len(self._sources)
            )
        ]

    def _bounds(
        self, row: int, passage_starts: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each source, return a mask of the run's shingles it contains and their distinct count per passage."""
        run_shingles = self._shingles[row]
        slots = self._slots
        width = self.search.width
        slots[run_shingles] = np.arange(len(run_shingles))
        in_source = np.zeros((len(sources), len(run_shingles) + 1), bool)
        in_source[np.arange(len(sources))[:, None], slots[self._shingles[sources]]] = (
            True
        )
        in_passage = np.zeros((len(run_shingles) + 1, width), np.float32)
        in_passage[
            slots[run_shingles[passage_starts[:, None] + np.arange(width)]],
            passage_starts[:, None],
        ] = 1
        shared_mask, slots[run_shingles] = in_source[:, slots[run_shingles]], -1
        return shared_mask, (in_source.astype(np.float32) @ in_passage).astype(np.int32)

    def _overlaps(self, row: int, sources: np.ndarray) -> list[np.ndarray]:
        """Return the exact intersection and union sizes for each source and passage."""
        run_shingles = self._shingles[row]
        width = self.search.width
        overlaps = sliding_overlap(
            np.tile(run_shingles, len(sources)), self._shingles[sources].ravel(), width
        )
        return [_strided_rows(counts, width, len(run_shingles)) for counts in overlaps]

    def spans(
        self,
        row: int,
        passage_starts: np.ndarray,
        sources: np.ndarray,
        uncut: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield (source, start, end, similarity, newly covered words) for each span that adds coverage to a run.

        Sources are processed earliest first. The first few usually cover everything that can be matched, so they are
        verified in batches of increasing size.
        """
        shared_mask, max_shared = self._bounds(row, passage_starts, sources)
        run_sizes = self._sizes[row]
        source_sizes = self._sizes[sources]
        pending = np.flatnonzero(
            self._similar(max_shared, run_sizes + source_sizes - max_shared).any(axis=1)
        )
        uncut, batch_size = uncut.copy(), 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            max_source_sizes, starts, ends = compute_overlap_bounds(
                self.search, shared_mask[batch], max_shared[batch], run_sizes, uncut
            )
            is_candidate = (max_source_sizes >= source_sizes[batch]) & self._similar(
                source_sizes[batch], run_sizes
            )
            if not (has_candidate := is_candidate.any(axis=1)).any():
                continue
            candidate_sources = sources[batch[has_candidate]]
            starts = starts[has_candidate]
            ends = ends[has_candidate]
            shared, union = self._overlaps(row, candidate_sources)
            adds_coverage = is_candidate[has_candidate] & self._similar(shared, union)
            while adds_coverage.any():
                idx = np.unravel_index(adds_coverage.argmax(), adds_coverage.shape)
                start, end = starts[idx], ends[idx]
                yield candidate_sources[idx[0]], start, end, shared[idx] / union[
                    idx
                ], start + np.flatnonzero(uncut[start:end])
                uncut[start:end] = False
                uncovered_cumsum = lengths_to_offsets(uncut)
                adds_coverage &= uncovered_cumsum[ends] > uncovered_cumsum[starts]


def _compare_block(search: PassageSearchConfig, rows: pa.Table) -> Iterator[tuple]:
    """Match the uncovered words of a block's runs to their earliest sources, yielding ``_MATCH_TYPE`` rows."""
    rows = rows.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
    is_source = rows["uncut"].is_null().to_numpy()
    block = _Block(search, rows, np.flatnonzero(is_source))
    for row, run in zip(
        np.flatnonzero(~is_source), rows.filter(~is_source).to_pylist(), strict=True
    ):
        origin = run["origin"]
        first = run["first"]
        last = run["last"]
        uncovered = np.frombuffer(run["uncut"], bool)
        sources = block.sources_around(
            row, first + np.flatnonzero(uncovered[first : last + search.min_words])
        )
        if not len(sources):
            continue
        for source, start, end, similarity, words in block.spans(
            row, np.arange(first, last + 1), sources, uncovered
        ):
            alignment_key = (
                run["doc_id"],
                run["text_hash"],
                block.ids[source],
                block.origins[source] - origin,
            )
            yield *alignment_key, origin + start, origin + end, similarity, origin + words


def select_remaining_candidates(
    scored_runs: DataFrame,
    hashed_docs: DataFrame,
    search: PassageSearchConfig,
    stage: StagingArea,
) -> DataFrame:
    """Return the runs that may still match uncovered words, together with their candidate sources.

    Source rows have a null ``uncut``. Every row includes its context window of word hashes in ``stretch``.
    """

    def with_context_window(runs: DataFrame) -> DataFrame:
        bounds = ("greatest(origin, 0)", f"(origin + {search.stretch_words})")
        start, end = (
            f"CAST({bound} * {WORD_HASH_DTYPE.itemsize} AS INT)" for bound in bounds
        )
        joined = runs.join(hashed_docs, ["doc_id", "text_hash"])
        return extend(
            joined, stretch=f"substring(words, {start} + 1, {end} - {start})"
        ).drop("words")

    bucket_minimums = scored_runs.groupBy("bucket").agg(
        *to_aliased_columns(smallest="min(size)", earliest="min(doc_id)")
    )
    candidates = skew_join(
        scored_runs.where("room > 0"), bucket_minimums, "bucket"
    ).where("room >= smallest AND doc_id > earliest")
    candidates = stage.keep(candidates.drop("size", "room", "smallest", "earliest"))
    max_doc_ids = candidates.groupBy("bucket").agg(
        *to_aliased_columns(latest="max(doc_id)")
    )
    sources = skew_join(
        scored_runs.select("bucket", "doc_id", "text_hash", "origin"),
        max_doc_ids,
        "bucket",
    ).where("doc_id < latest")
    # Deduplicate sources with identical context windows, keeping the earliest.
    grouped_sources = with_context_window(sources).groupBy(
        "bucket", "stretch", *to_aliased_columns(lead="least(origin, 0)")
    )
    deduped_sources = grouped_sources.agg(
        *to_aliased_columns(source="min(struct(doc_id, origin))")
    ).select("bucket", "stretch", "source.*")
    return stage.keep(union_padded(with_context_window(candidates), deduped_sources))


def compare_in_blocks(
    runs: DataFrame, search: PassageSearchConfig, block_runs: int
) -> DataFrame:
    """Compare every block of runs with every block of sources in the same bucket and return the matched spans."""

    def compare(block: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(list(_compare_block(search, block)), _MATCH_TYPE)
        )

    side_predicates = {"own": "uncut IS NOT NULL", "source": "uncut IS NULL"}
    block_counts = {
        side: f"ceil(count_if({predicate}) / {block_runs})"
        for side, predicate in side_predicates.items()
    }
    blocked_runs = skew_join(
        runs, runs.groupBy("bucket").agg(*to_aliased_columns(**block_counts)), "bucket"
    )
    for side, predicate in side_predicates.items():
        block_ids = f"IF({predicate}, array(pmod(xxhash64(doc_id, origin), {side})), sequence(0L, {side} - 1))"
        blocked_runs = extend(
            blocked_runs, **{f"{side}_block": f"explode({block_ids})"}
        ).drop(side)
    # The join's partitioning by bucket satisfies the groupBy, so repartition or a bucket's blocks all land in one task.
    block_keys = ("bucket", "own_block", "source_block")
    blocked_runs = blocked_runs.repartition(
        int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block_keys
    )
    matches = blocked_runs.groupBy(*block_keys).applyInArrow(
        compare, from_arrow_type(_MATCH_TYPE)
    )
    earliest_span = to_aliased_columns(
        span="min(struct(source_id, shift, start, `end`, similarity))"
    )
    grouped_by_word = extend(matches, word="explode(words)").groupBy(
        "doc_id", "text_hash", "word"
    )
    return grouped_by_word.agg(*earliest_span).select("doc_id", "text_hash", "span.*")
