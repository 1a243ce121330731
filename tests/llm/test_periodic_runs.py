"""Tests for periodic run detection against a brute-force search over all periods and positions."""

from hashlib import sha256
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    find_runs_in_words,
    summarise_runs,
)
from deedworks.llm.support.suffix_tree import SuffixTree
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents_frame,
    generate_text,
)
from tests.support import collect_sorted

PERIODIC_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 6)), max_size=6
).map(
    lambda parts: [
        symbol for unit, num_repeats in parts for symbol in unit * num_repeats
    ]
)


def runs_by_brute_force(words: list, rule: RunRule = RunRule()) -> list[tuple]:
    min_period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(rule.min_words, rule.min_repeats * period):
                    min_period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


@settings(deadline=None, database=None, max_examples=60)
@given(PERIODIC_SEQUENCES.filter(len))
def test_suffix_tree_computes_ranks_and_longest_common_prefixes(symbols):
    tree = SuffixTree(symbols)
    starts = range(len(symbols) + 1)
    assert sorted(starts, key=tree.ranks.__getitem__) == sorted(
        starts, key=lambda start: symbols[start:]
    )
    pairs = list(combinations(starts, 2))
    expected = [
        len(commonprefix([symbols[first:], symbols[second:]]))
        for first, second in pairs
    ]
    assert tree.common_extensions(*np.array(pairs).T).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    PERIODIC_SEQUENCES,
    st.integers(1, 5),
    st.sampled_from([RunRule(), RunRule(2, 2), RunRule(9, 3)]),
)
def test_runs_match_brute_force(words, num_repeats, rule):
    assert find_runs_in_words(words * num_repeats, rule) == runs_by_brute_force(
        words * num_repeats, rule
    )


def test_runs_match_brute_force_on_short_binary_strings_and_fibonacci_word():
    fibonacci = ["a", "ab"]
    for _ in range(12):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [
        fibonacci[-1],
        *(words for size in range(11) for words in product("ab", repeat=size)),
    ]:
        assert find_runs_in_words(list(words), RunRule(2, 2)) == runs_by_brute_force(
            words, RunRule(2, 2)
        )


def test_collapses_nested_and_overlapping_runs_and_reports_first_most_repeated_run(
    spark,
):
    rows = [
        (1, "x " + "a a a a a a b\n" * 4 + "y"),
        (2, "a b " * 4 + "c b " * 3 + "c A"),
        (3, "la La la La la La la"),
    ]
    runs_df = find_runs(documents_frame(spark, rows))
    nested_runs = [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert collect_sorted(runs_df) == [
        (1, 30, nested_runs, "x a b y"),
        (2, 16, [(0, 8, 2), (7, 8, 2)], "a b c A"),
        (3, 7, [], rows[2][1]),
    ]
    summary = collect_sorted(summarise_runs(runs_df))
    assert [row[1:6] for row in summary] == [
        (5, 1, 6, 1, 6000),
        (2, 0, 8, 2, 4000),
        (0, None, None, None, None),
    ]
    assert summary[1][6:] == (
        sha256(b"0,8,2\n7,8,2\n").hexdigest(),
        sha256(b"a b c A").hexdigest(),
    )


def test_handles_edge_case_rows(spark):
    long_period_text = " ".join([generate_text("loop", 20_000)] * 4)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (98, long_period_text),
        (99, "ha\t" * 6),
        (99, "ha\t" * 6),
    ]
    expected_runs = {
        "la " * 3000: (0, 3000, 1),
        long_period_text: (0, 80_000, 20_000),
        "ha\t" * 6: (0, 6, 1),
    }
    run_rows = collect_sorted(find_runs(documents_frame(spark, rows)))
    collapsed_rows = collect_sorted(collapse_runs(documents_frame(spark, rows)))
    for (doc_id, text), run_row, collapsed_row in zip(
        rows, run_rows, collapsed_rows, strict=True
    ):
        words = (text or "").encode().split()
        run = expected_runs.get(text)
        collapsed_text = b" ".join(words[: run and run[2]]).decode()
        assert run_row == (doc_id, len(words), [run] if run else [], collapsed_text)
        assert collapsed_row == (
            doc_id,
            collapsed_text if run else text,
            *CLASHING_COLUMNS,
        )
    assert collect_sorted(summarise_runs(find_runs(documents_frame(spark, [])))) == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
