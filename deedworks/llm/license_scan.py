"""Licence text detection by diagonal voting, using only built-in Spark functions.

Word n-grams from each document are joined to template n-grams on their hash. Each match votes for a *diagonal*: its
position in the document minus its position in the template. An exact copy puts all its votes on one diagonal, while
inserted or deleted words shift later votes to a nearby diagonal. Neighbouring diagonals are merged into a band. Within
a band, the best chain of matches that preserves both document and template order forms a span, which is kept if it is
similar enough to its template. Spurious matches nearby are left out of the chain.
"""

import re
from collections.abc import Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    extend,
    inline_table,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.llm.license_templates import TEMPLATES, LicenseTemplate
from deedworks.sources.scratch import keep

NGRAM_WORDS = 3
# Broadcast the templates if their total word count is within this limit; otherwise use a shuffle join.
MAX_BROADCAST_WORDS = 500_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, {literal(_WORD_PATTERN)}, 0)"
_PAIR_COLUMNS = ("row_id", "template", "label", "length", "min_similarity")
_BAND_PARTITION = f"PARTITION BY {', '.join(_PAIR_COLUMNS)}, band"


def _count_words(template: LicenseTemplate) -> int:
    return len(re.findall(_WORD_PATTERN, template.text.encode().lower().decode()))


def _explode_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode the ``words`` array into one row per ``position`` and n-gram size, with the n-gram hash in ``gram``.

    Columns ``w0``, ``w1``, ... hold the words starting at that position.
    """
    word_cols = [f"w{offset}" for offset in range(max(sizes))]
    shifted = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in range(len(word_cols))
    )
    other_cols = [column for column in texts.columns if column != "words"]
    ngrams = texts.selectExpr(
        *other_cols, f"posexplode_outer(arrays_zip({shifted})) AS (position, run)"
    )
    ngrams = ngrams.select(*other_cols, "position", "run.*").toDF(
        *other_cols, "position", *word_cols
    )
    hashes = ", ".join(
        f"{size}, xxhash64({', '.join(word_cols[:size])})" for size in sizes
    )
    return ngrams.selectExpr("*", f"stack({len(sizes)}, {hashes}) AS (gram_size, gram)")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], sizes: Sequence[int]
) -> DataFrame:
    """Return each template n-gram as a ``known`` struct. A template shorter than n words yields a single n-gram."""
    rows = (
        (index, template.label, template.text, template.min_similarity)
        for index, template in enumerate(templates)
    )
    templates_df = inline_table(
        spark,
        rows,
        template="int",
        label="string",
        text="string",
        min_similarity="double",
    )
    tokenised = project(
        templates_df, "template", "label", "min_similarity", words=_WORDS
    )
    ngrams = _explode_ngrams(extend(tokenised, length="size(words)"), sizes)
    complete_ngrams = ngrams.filter(
        f"gram_size = least(length, {max(sizes)}) AND position + gram_size <= length"
    )
    return project(complete_ngrams, known="struct(*)")


def _compute_alignment_votes(
    docs: DataFrame, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Return one row per vote, and at least one row per document, in a single pass over the texts."""
    lengths = [_count_words(template) for template in templates]
    if not lengths or not all(lengths):
        raise ValueError("Expected at least one template, and words in each.")
    sizes = sorted({min(length, gram_words) for length in lengths})
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, sizes)
    if sum(lengths) <= MAX_BROADCAST_WORDS:
        template_ngrams = F.broadcast(template_ngrams)
    tokenised = project(
        docs, "doc_id", row_id="monotonically_increasing_id()", words=_WORDS
    )
    doc_ngrams = _explode_ngrams(
        extend(tokenised, n_words="CAST(size(words) AS BIGINT)"), sizes
    )
    # The hash only finds candidates. Compare the words as well to rule out hash collisions.
    same_words = " AND ".join(
        f"(known.gram_size <= {offset} OR w{offset} = known.w{offset})"
        for offset in range(max(sizes))
    )
    joined = doc_ngrams.join(
        template_ngrams, F.expr(f"gram = known.gram AND {same_words}"), "left"
    )
    filtered = joined.filter("known IS NOT NULL OR coalesce(position, 0) = 0")
    template_cols = [
        f"known.{field}"
        for field in ("template", "label", "length", "min_similarity", "gram_size")
    ]
    doc_cols = ("row_id", "doc_id", "n_words", "position")
    return project(
        filtered, *doc_cols, *template_cols, diagonal="position - known.position"
    )


def _find_matching_segments(votes: DataFrame) -> DataFrame:
    """Return each diagonal's contiguous matching segments, in bands with enough matched words to form a span."""
    diagonal_window = (
        f"OVER (PARTITION BY {', '.join(_PAIR_COLUMNS)}, diagonal ORDER BY position)"
    )
    flagged = extend(
        votes,
        opens=f"IF(position - lag(position) {diagonal_window} <= gram_size, 0, 1)",
    )
    segments = extend(flagged, stretch=f"sum(opens) {diagonal_window}").groupBy(
        *_PAIR_COLUMNS, "diagonal", "stretch"
    )
    segments = segments.agg(
        *to_aliased_columns(
            start="min(position)", stop="max(position + gram_size)", votes="count(*)"
        )
    )

    # A passage whose alignment shifts by more than this many words cannot reach min_similarity.
    max_shift = "floor(length / min_similarity) - length"
    pair_window = (
        f"OVER (PARTITION BY {', '.join(_PAIR_COLUMNS)} ORDER BY diagonal, start)"
    )
    flagged = extend(
        segments,
        opens=f"IF(diagonal - lag(diagonal) {pair_window} <= {max_shift}, 0, 1)",
    )
    bands = extend(
        extend(flagged, band=f"sum(opens) {pair_window}"),
        words=f"sum(stop - start) OVER ({_BAND_PARTITION})",
    )
    return bands.filter("words / length >= min_similarity")


def _select_verified_spans(votes: DataFrame, max_span_words: int) -> DataFrame:
    """Return one row per verified span of at most ``max_span_words`` words, keeping the best of overlapping spans."""
    lookahead_window = f"OVER ({_BAND_PARTITION} ORDER BY start RANGE BETWEEN 1 FOLLOWING AND {max_span_words} FOLLOWING)"
    start_segments = extend(
        _find_matching_segments(votes),
        later=f"sort_array(collect_list(struct(start, stop, diagonal, votes)) {lookahead_window})",
    )
    template_positions = "flatten(transform(later, it -> sequence(it.start - it.diagonal, it.stop - it.diagonal - 1)))"
    start_segments = start_segments.filter(
        f"(stop - start + size(array_distinct({template_positions}))) / length >= min_similarity"
    )

    # From each start segment, find the best chain ending at each later one. Text or template overlaps count once.
    added_words = "next.stop - greatest(next.start, chain.stop, chain.stop - chain.diagonal + next.diagonal)"
    extended_chain = f"struct(chain.words + {added_words} AS words, chain.votes + next.votes AS votes, next.stop, next.diagonal)"
    best_chain = f"array_max(transform(filter(chains, chain -> {added_words} > 0), chain -> {extended_chain}))"
    initial_chains = "array(struct(stop - start AS words, votes, stop, diagonal))"
    chains = f"aggregate(later, {initial_chains}, (chains, next) -> concat(chains, array_compact(array({best_chain}))))"
    chain_score = "struct(it.words / greatest(length, it.stop - start) AS similarity, -it.stop AS back, it.votes)"
    # Wrap the search in a generator so that predicate pushdown does not copy it into every filter on its result.
    spans = extend(
        start_segments,
        top=f"explode(array(array_max(transform({chains}, it -> {chain_score}))))",
    )
    spans = project(
        spans,
        *_PAIR_COLUMNS,
        "band",
        "diagonal",
        "start",
        "top.similarity",
        "top.votes",
        end="-top.back",
    )

    rank_key = "struct(similarity, -start AS earlier, diagonal, `end`)"
    overlap_window = f"OVER ({_BAND_PARTITION} ORDER BY start RANGE BETWEEN {max_span_words} PRECEDING AND {max_span_words} FOLLOWING)"
    verified = extend(
        spans.filter("similarity >= min_similarity"),
        rivals=f"collect_list({rank_key}) {overlap_window}",
    )
    return verified.filter(
        f"NOT exists(rivals, it -> it > {rank_key} AND -it.earlier < `end` AND start < it.end)"
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``licenses`` (the spans matching a template, sorted by start) for each row.

    Each span has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template`` index and ``label``, its
    ``votes``, and its ``similarity``: the matched word count divided by the length of the template or the span,
    whichever is longer. Words are split on ASCII punctuation and whitespace, and A-Z are lowercased. Texts are scanned
    in full; a null text has no words. Rows are processed independently, so ids may be null or duplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    votes = keep(_compute_alignment_votes(docs, templates, gram_words))
    max_span_words = max(
        ceil(_count_words(template) / template.min_similarity) for template in templates
    )
    spans = _select_verified_spans(
        votes.filter("template IS NOT NULL").repartition("row_id"), max_span_words
    )
    sorted_spans = "sort_array(collect_list(struct(start, `end`, template, label, votes, similarity)))"
    licenses_per_row = spans.groupBy("row_id").agg(
        *to_aliased_columns(licenses=sorted_spans)
    )
    all_docs = (
        votes.select("row_id", "doc_id", "n_words")
        .distinct()
        .join(licenses_per_row, "row_id", "left")
    )
    return project(
        all_docs, "doc_id", "n_words", licenses="coalesce(licenses, array())"
    )
