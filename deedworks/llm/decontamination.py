"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with their offsets. A document span of the same length can
only reach the containment threshold if it has a shingle from the set's *prefix*: its k + 1 rarest shingles, where k is
the number allowed to be missing. Shingles are therefore ranked by corpus frequency and only the prefixes are joined
with the documents. Candidates are pruned by length and position, and the rest are verified word by word. The corpus is
scanned twice and never shuffled, and the benchmark may be of any size.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.support.arrays import ragged_indices
from deedworks.llm.support.staging import join_ids, steps
from deedworks.llm.support.tasks import map_chunks, utf8
from deedworks.llm.support.words import PUNCTUATION_TABLE, Words, split_words
from deedworks.operators.keyed import skew_join
from deedworks.sources.scratch import StagingArea, keep

_FILTER_BITS = 26
_ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_PROBE_TYPE = (
    "struct<shingle: bigint, position: int, context_start: int, context: binary>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches where a
    document has at least ``min_containment_percent`` of its shingles at the same offsets; 100 requires an exact match.
    A document is contaminated if it has a match and matches cover at least ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment_percent: int = 100
    min_hit_percent: int = 5


@dataclass(frozen=True)
class _Sieve:
    """An 8 MB single-hash Bloom filter applied before the exact join: no false negatives and few false positives."""

    bits: np.ndarray
    sizes: list[int]

    @staticmethod
    def of(shingles: DataFrame) -> "_Sieve":
        slots = project(
            shingles, "size", slot=f"shiftrightunsigned(shingle, {64 - _FILTER_BITS})"
        )
        bitmask_aggs = to_aliased_columns(
            bits="bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))",
            sizes="bit_or(shiftleft(1L, size))",
        )
        bitmap_words = (
            slots.groupBy(*to_aliased_columns(word="slot div 64"))
            .agg(*bitmask_aggs)
            .toArrow()
        )
        bits = np.zeros(2**_FILTER_BITS // 64, np.int64)
        bits[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        size_mask = int(np.bitwise_or.reduce(bitmap_words["sizes"].to_numpy()))
        return _Sieve(
            bits,
            [size for size in range(size_mask.bit_length()) if size_mask >> size & 1],
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, hashes and sizes of the shingles that pass the filter, sorted by position."""
        matches = [np.zeros((3, 0), np.int64)]
        for size in self.sizes:
            ngrams = words.grams(size)
            slots = (ngrams >> (64 - _FILTER_BITS)).view(np.int64)
            positions = np.flatnonzero(
                self.bits[slots >> 6] >> (slots & 63) & words.begins_gram(size)
            )
            matches.append(
                np.array(
                    [
                        positions,
                        ngrams[positions].view(np.int64),
                        np.full(len(positions), size),
                    ]
                )
            )
        matches = np.hstack(matches)
        return tuple(matches[:, np.argsort(matches[0])])


def _extract_windows(rule: ContaminationRule, items: pa.RecordBatch) -> dict:
    words = split_words(utf8(items["text"]), PUNCTUATION_TABLE)
    item_indices, offsets = ragged_indices(
        np.where(
            words.counts > 0, np.maximum(words.counts - rule.window_words, 0) + 1, 0
        )
    )
    starts = words.bounds[item_indices] + offsets
    lengths = np.minimum(words.counts[item_indices], rule.window_words)
    sizes = np.minimum(lengths, rule.shingle_words)
    ngrams_by_size = {
        size: words.grams(size).view(np.int64) for size in set(sizes.tolist())
    }
    phrases = list(map(words.phrase, starts, lengths))
    return {
        "item_id": items["item_id"].take(item_indices),
        "window_id": [blake2b(phrase, digest_size=16).digest() for phrase in phrases],
        "phrase": phrases,
        "size": sizes,
        "shingles": [
            ngrams_by_size[size][start : start + length - size + 1]
            for start, length, size in zip(starts, lengths, sizes, strict=True)
        ],
    }


def _count_shingles(sieve: _Sieve, chunk: pa.RecordBatch) -> dict:
    _, shingles, _ = sieve.passing(split_words(utf8(chunk["text"]), PUNCTUATION_TABLE))
    return dict(
        zip(
            ("shingle", "frequency"),
            np.unique(shingles, return_counts=True),
            strict=True,
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each distinct window's prefix shingles with their ``offset``, excluding those absent from the corpus."""
    distinct_windows = extend(
        windows.dropDuplicates(["window_id"]), members="size(shingles)"
    )
    window_shingles = distinct_windows.selectExpr(
        "window_id",
        "phrase",
        "size",
        "members",
        "posexplode(shingles) AS (offset, shingle)",
    )
    partial_counts = map_chunks(
        docs.select("text"),
        partial(_count_shingles, _Sieve.of(window_shingles)),
        "shingle long, frequency long",
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        *to_aliased_columns(frequency="sum(frequency)")
    )
    ranked_df = extend(
        skew_join(window_shingles, frequencies, "shingle", "left"),
        needed=f"greatest(ceil(members * {rule.min_containment_percent} / 100), 1)",
        rarity="row_number() OVER (PARTITION BY window_id ORDER BY frequency NULLS FIRST, shingle, `offset`)",
    )
    return ranked_df.filter("rarity <= members - needed + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _probe_texts(sieve: _Sieve, rule: ContaminationRule, chunk: pa.RecordBatch) -> dict:
    """Return each text's candidate prefix shingles, with the surrounding words that a matching window could cover."""
    words = split_words(utf8(chunk["text"]), PUNCTUATION_TABLE)
    positions, shingles, sizes = sieve.passing(words)
    text_start = words.bounds[words.owners[positions]]
    text_end = words.bounds[words.owners[positions] + 1]
    context_radius = np.where(sizes == rule.shingle_words, rule.window_words - sizes, 0)
    context_start = np.maximum(positions - context_radius, text_start)
    context_end = np.minimum(positions + sizes + context_radius, text_end)
    fields = {
        "shingle": shingles,
        "position": (positions - text_start).astype(np.int32),
        "context_start": (context_start - text_start).astype(np.int32),
        "context": pa.array(
            map(words.phrase, context_start, context_end - context_start), pa.binary()
        ),
    }
    probes = pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds),
        pa.record_batch(fields).to_struct_array(),
    )
    return {"row": chunk["row"], "n_words": words.counts, "probes": probes}


def _find_occurrences(probes_df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the verified window matches as ``row``, ``window_id``, ``start`` and ``end``."""
    candidates = extend(
        probes_df.selectExpr("row", "n_words", "inline(probes)").join(
            prefixes, "shingle"
        ),
        length="members + size - 1",
        start="position - `offset`",
    )
    in_bounds_df = extend(
        candidates.filter("n_words >= length").filter(
            "start BETWEEN 0 AND n_words - length"
        ),
        found="slice(split(CAST(context AS STRING), ' '), start - context_start + 1, length)",
        wanted="split(CAST(phrase AS STRING), ' ')",
    )
    # Count the shingles that match at their offset by tracking the current run of consecutive matching words.
    run_length_expr = "IF(same, seen.streak + 1, 0)"
    merge_expr = f"named_struct('streak', {run_length_expr}, 'total', seen.total + IF({run_length_expr} >= size, 1, 0))"
    word_matches_expr = "zip_with(found, wanted, (a, b) -> a = b)"
    match_count_expr = f"aggregate({word_matches_expr}, named_struct('streak', 0, 'total', 0), (seen, same) -> {merge_expr}).total"
    return project(
        in_bounds_df.filter(f"{match_count_expr} >= needed"),
        "row",
        "window_id",
        "start",
        end="start + length",
    )


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Return, for each row with matches, the merged intervals as ``spans`` and the matched ``item_ids``."""
    intervals = occurrences.groupBy("row").agg(
        *to_aliased_columns(places="collect_set(struct(start, `end`))")
    )
    intervals = project(
        intervals,
        "row",
        starts="sort_array(places.start)",
        ends="sort_array(places.end)",
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts_expr = "filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1))"
    ends_expr = (
        "filter(ends, (stop, n) -> n = size(ends) - 1 OR get(starts, n + 1) > stop)"
    )
    spans = project(
        intervals,
        "row",
        spans=f"zip_with({starts_expr}, {ends_expr}, (a, b) -> named_struct('start', a, 'end', b))",
    )
    matched_items = (
        occurrences.select("row", "window_id")
        .distinct()
        .join(windows.select("window_id", "item_id"), "window_id")
    )
    return spans.join(
        matched_items.groupBy("row").agg(
            *to_aliased_columns(item_ids="sort_array(collect_set(item_id))")
        ),
        "row",
    )


def _with_row_key(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select the join key ``row`` and ``extra_columns``. Rows with equal keys have the same contamination result."""
    return project(
        docs,
        row="struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text) AS text_hash)",
        **extra_columns,
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, staging: StagingArea
) -> DataFrame:
    items = project(benchmark, "text", item_id="CAST(item_id AS STRING)").distinct()
    schema = "item_id string, window_id binary, phrase binary, size int, shingles array<bigint>"
    windows = staging.keep(map_chunks(items, partial(_extract_windows, rule), schema))
    prefixes = staging.keep(_select_prefix_shingles(windows, docs, rule))
    schema = f"row {_ROW_KEY_TYPE}, n_words bigint, probes array<{_PROBE_TYPE}>"
    probes_df = staging.keep(
        map_chunks(
            _with_row_key(docs, text="text"),
            partial(_probe_texts, _Sieve.of(prefixes), rule),
            schema,
        )
    )
    hits = _aggregate_hits(
        staging.keep(_find_occurrences(probes_df, prefixes)), windows
    )
    hit_counts = project(
        probes_df.join(hits, "row", "left"),
        *("row", "n_words"),
        n_hit="coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0)",
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
    )
    return extend(
        hit_counts,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {rule.min_hit_percent} * n_words",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each document's full text against the ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches), the matched ``spans`` as
    0-based word offsets, ``item_ids`` as sorted, distinct strings, and ``contaminated``. Text is split on ASCII
    punctuation and whitespace, and A to Z are lower-cased; null text has no words. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. Each row is scored on its own text, so ids may be null or duplicated.
    Other columns are ignored. Empty input gives an empty result.
    """
    with steps(docs.sparkSession) as staging:
        return keep(
            _score_contamination(docs, benchmark, rule, staging).selectExpr(
                "row.doc_id", "* EXCEPT (row)"
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    with steps(docs.sparkSession) as staging:
        contaminated_keys = keep(
            _score_contamination(docs, benchmark, rule, staging)
            .filter("contaminated")
            .select("row")
        )
    keyed_docs = _with_row_key(docs, doc="struct(*)")
    return join_ids(
        keyed_docs, contaminated_keys, contaminated_keys.count(), "row", "left_anti"
    ).select("doc.*")
