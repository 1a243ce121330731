"""Substring deduplication: find and remove passages that are exact or near duplicates of those in earlier documents.

1. For each of several hash functions, compact windows group the passages of a text by their min-hash shingle.
2. An interval join across the hashes of an LSH band yields runs of passages that share the band's full signature.
3. Spark buckets the runs by signature and pairs each run with the earliest one in its bucket, the leader.
4. Each pair is verified against the actual words, using the exact Jaccard similarity of every passage in the run.
5. Passages not covered by the leader are grouped by exact content. Identical passages always have the same signatures
   and fail verification together, so no exact duplicate is missed.
6. Runs that still have uncovered words are compared with all other earlier runs in their bucket, in every band and in
   bounded-size blocks. A shingle count first prunes those that cannot match, which eliminates large buckets of
   documents that only share a line.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.passages.blocks import (
    RUNS_PER_BLOCK,
    select_remaining_candidates,
    compare_in_blocks,
)
from deedworks.llm.passages.index import (
    PassageSearchConfig,
    hash_document_words,
    index_entries,
)
from deedworks.llm.passages.leaders import build_leader_pairs, find_leader_matches
from deedworks.llm.passages.rating import score_runs
from deedworks.llm.support.arrays import merge_spans
from deedworks.llm.support.buckets import find_bucket_followers
from deedworks.llm.support.staging import stage_with_texts, steps
from deedworks.llm.support.tasks import map_chunks, make_text_udf
from deedworks.llm.support.words import WHITESPACE_TABLE, split_words
from deedworks.operators.keyed import union_padded
from deedworks.sources.scratch import keep


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans that have the same source and alignment (gaps and islands)."""
    alignment_keys = ["doc_id", "text_hash", "source_id", "shift"]
    window_spec = f"PARTITION BY {', '.join(alignment_keys)} ORDER BY start, `end`"
    prev_max_end = f"max(`end`) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    islands = extend(
        extend(spans, opens=f"start > {prev_max_end}"),
        island=f"count_if(opens) OVER ({window_spec})",
    )
    merged = islands.groupBy(*alignment_keys, "island").agg(
        *to_aliased_columns(
            start="min(start)", end="max(`end`)", similarity="min(similarity)"
        )
    )
    return merged.select(
        *alignment_keys[:2], "start", "end", "source_id", "similarity", "shift"
    )


def find_duplicate_passages(
    docs: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
    block_runs: int = RUNS_PER_BLOCK,
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a lower id.

    Each row has ``doc_id``, ``start`` and exclusive ``end`` as zero-based word offsets, ``source_id``,
    ``source_start``, and the minimum verified ``similarity`` over the span.

    Words are split on ASCII whitespace, and A to Z are lowercased. Texts are never truncated; a null text has no words.
    Rows with a null id are skipped. Rows that share an id are never matched with each other and are distinguished by
    ``text_hash``, the ``xxhash64`` of the text. Other columns are ignored. ``block_runs`` bounds memory per task and
    does not affect the result. Empty input produces empty output.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    entry_schema = "key bigint, doc_id bigint, run bigint"
    build_entries = partial(
        map_chunks, function=partial(index_entries, search), columns=entry_schema
    )
    with steps(docs.sparkSession) as stage:
        followers = find_bucket_followers(docs, build_entries, stage)
        candidates, texts = stage_with_texts(
            build_leader_pairs(followers, search), ["doc_id", "source_id"], docs, stage
        )
        hashed_docs = stage.keep(hash_document_words(texts))
        leader_matches = stage.keep(
            _merge_overlapping_spans(
                find_leader_matches(candidates, hashed_docs, search, stage)
            )
        )
        remaining = select_remaining_candidates(
            score_runs(followers, hashed_docs, leader_matches, search, stage),
            hashed_docs,
            search,
            stage,
        )
        spans = _merge_overlapping_spans(
            leader_matches.unionByName(compare_in_blocks(remaining, search, block_runs))
        )
        return keep(extend(spans, source_start="start + shift").drop("shift"))


def _remove_spans(texts: list[bytes], repeats: pa.Array) -> dict:
    words = split_words(texts, WHITESPACE_TABLE)
    removed_counts = np.zeros(len(texts), np.int64)
    cleaned_texts = [None] * len(texts)
    for row, spans in enumerate(repeats.to_pylist()):
        if spans:
            starts, ends = merge_spans(
                *(
                    np.array([span[field] for span in spans])
                    for field in ("start", "end")
                )
            )
            word_starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.origins[row]
            )
            offsets = np.append(word_starts, len(texts[row]))
            retained_ranges = zip(
                [0, *offsets[ends]], [*offsets[starts], offsets[-1]], strict=True
            )
            removed_counts[row], cleaned_texts[row] = (ends - starts).sum(), b"".join(
                texts[row][start:end] for start, end in retained_ranges
            )
    return {
        "n_words": words.counts,
        "removed_words": removed_counts,
        "rest": cleaned_texts,
    }


def remove_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages``, keeping only the first occurrence of each.

    For each input row, returns ``doc_id``, ``n_words``, ``removed_words``, ``source_ids`` (the documents it
    duplicates), ``n_repeaters`` (the number of documents that duplicate it), ``shares_passage`` (whether either
    applies), the removed ``spans``, and the remaining ``text``. Texts without duplicates, including nulls, are
    unchanged; a full duplicate becomes empty.
    """
    duplicates = find_duplicate_passages(docs, search)
    duplicate_spans = project(
        duplicates,
        "doc_id",
        span="struct(start, `end`, source_id, source_start, similarity, text_hash)",
    )
    source_links = project(
        duplicates.select("source_id", "doc_id").distinct(),
        doc_id="source_id",
        repeater="doc_id",
    )
    grouped_by_doc = union_padded(duplicate_spans, source_links).groupBy("doc_id")
    doc_matches = keep(
        grouped_by_doc.agg(
            *to_aliased_columns(
                spans="sort_array(collect_list(span))", n_repeaters="count(repeater)"
            )
        )
    )
    text_spans_expr = (
        "filter(coalesce(spans, array()), span -> span.text_hash = text_hash)"
    )
    joined = extend(
        project(docs, "doc_id", "text", text_hash="xxhash64(text)").join(
            doc_matches, "doc_id", "left"
        ),
        spans=f"transform({text_spans_expr}, s -> struct(s.start, s.end, s.source_id, s.source_start, s.similarity))",
        n_repeaters="coalesce(n_repeaters, 0)",
    )
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "n_words bigint, removed_words bigint, rest binary",
    )
    return project(
        joined.withColumn("cut", remove_spans_udf("text", "spans")),
        *("doc_id", "cut.n_words", "cut.removed_words"),
        source_ids="array_sort(array_distinct(spans.source_id))",
        n_repeaters="n_repeaters",
        shares_passage="cut.removed_words > 0 OR n_repeaters > 0",
        spans="spans",
        text="coalesce(CAST(cut.rest AS STRING), text)",
    )
