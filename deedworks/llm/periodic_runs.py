"""Detect and collapse periodic repetitions in text, which are typical of spam and degenerate model output.

A *run* is a maximal periodic sequence of words: no adjacent word extends it with the same smallest period. Exactly one
rotation of its period is a Lyndon word, its *root*. Under one of two opposite word orderings, the root is also the
longest Lyndon word starting at its position, so two candidates per word cover all runs of any period. Each candidate is
extended to the right using a suffix tree of the text, and to the left using a suffix tree of the reversed text.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend
from deedworks.llm.support.suffix_tree import SuffixTree
from deedworks.llm.support.tasks import make_text_udf

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice.")


def _find_lyndon_ends(ranks: list[int]) -> list[int]:
    """Return the end of the longest Lyndon word at each position, which is the next suffix with a lower rank."""
    ends, stack = [len(ranks)] * len(ranks), []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def find_runs_in_words(words: list[bytes], rule: RunRule) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, sorted by start and then by period."""
    symbols = list(map({}.setdefault, words, count(1)))
    forward_tree = SuffixTree(symbols)
    num_words = len(words)
    ranks = forward_tree.ranks[:num_words]
    starts = np.tile(np.arange(num_words), 2)
    ends = np.array(
        _find_lyndon_ends(ranks) + _find_lyndon_ends([-rank for rank in ranks]),
        np.int64,
    )
    periods, run_ends = ends - starts, ends + forward_tree.common_extensions(
        starts, ends
    )
    min_lengths = np.maximum(rule.min_words, rule.min_repeats * periods)

    # Each run is reported from its first root, whose left extension is shorter than one period.
    candidate_idx = np.flatnonzero(run_ends - starts + periods > min_lengths)
    if not len(candidate_idx):
        return []
    starts, ends, periods, run_ends, min_lengths = (
        values[candidate_idx]
        for values in (starts, ends, periods, run_ends, min_lengths)
    )
    left_extensions = SuffixTree(symbols[::-1]).common_extensions(
        num_words - starts, num_words - ends
    )
    runs = np.column_stack(
        [starts - left_extensions, run_ends - starts + left_extensions, periods]
    )
    valid_runs = runs[
        (left_extensions < periods) & (runs[:, 1] >= min_lengths)
    ].tolist()
    return sorted(map(tuple, valid_runs), key=lambda run: (run[0], run[2]))


def _analyse_batch(rule: RunRule, texts: list[bytes]) -> dict:
    result = {"n_words": [], "runs": [], "collapsed": []}
    for text in texts:
        words = text.split()
        runs = find_runs_in_words(words, rule)
        keep_mask = np.ones(len(words), bool)
        for start, length, period in runs:
            keep_mask[start + period : start + length] = False
        result["n_words"].append(len(words))
        result["runs"].append(runs)
        result["collapsed"].append(
            b" ".join(compress(words, keep_mask.tolist())).decode(errors="replace")
        )
    return result


def _build_analysis_column(docs: DataFrame, rule: RunRule) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_analyse_batch, rule), _RESULT_SCHEMA
    )("text").alias("found")


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row, without a shuffle.

    Each run has a ``start`` (zero-based word offset), a ``length`` and a ``period``. Runs may overlap or nest, and are
    sorted by start and then by period. ``collapsed`` drops every word after the first period of any run and joins the
    rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. Texts are never truncated and need a few hundred bytes of
    memory per word; a null or blank text has no words. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored. Empty input produces empty output.
    """
    return docs.select("doc_id", _build_analysis_column(docs, rule)).select(
        "doc_id", "found.*"
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in ``text``, preserving all other columns. Null texts and texts without runs are unchanged."""
    analysed = docs.select(
        F.struct("*").alias("doc"), _build_analysis_column(docs, rule)
    )
    text = F.expr("IF(size(found.runs) > 0, found.collapsed, doc.text)")
    return analysed.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise the output of ``find_runs``: the run count, the run with the most repetitions, and two SHA-256 digests.

    Ties go to the first run. The four columns describing that run are null if the text has no runs.
    """
    most_repeated_expr = (
        "IF(best.length * run.period >= run.length * best.period, best, run)"
    )
    serialised_runs_expr = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return extend(
        runs_df,
        top=f"aggregate(runs, get(runs, 0), (best, run) -> {most_repeated_expr})",
    ).selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2({serialised_runs_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
