"""Tests for compact windows and duplicate passage detection against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm.compact_windows import BORDER, build_compact_windows, join_intervals
from deedworks.llm.passages import (
    PassageSearchConfig,
    blocks,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from deedworks.llm.passages.blocks import compare_in_blocks
from deedworks.llm.passages.index import WORD_HASH_DTYPE, index_entries
from deedworks.llm.passages.overlap import first_occurrence_indices, sliding_overlap
from deedworks.llm.support.arrays import GOLDEN_GAMMA
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents_frame,
    jaccard,
    generate_text,
    shingles,
    spaced_words,
)
from tests.support import create_frame, collect_sorted

hypothesis_settings = settings(deadline=None, database=None)


def tree_by_recursion(
    values: list[int], left: int, right: int, width: int
) -> list[tuple]:
    if right - left + 1 < width:
        return []
    centre = min(range(left, right + 1), key=values.__getitem__)
    node = [] if values[centre] == BORDER else [(left, centre, right)]
    left_nodes, right_nodes = (
        tree_by_recursion(values, *bounds, width)
        for bounds in ((left, centre - 1), (centre + 1, right))
    )
    return left_nodes + node + right_nodes


@hypothesis_settings
@given(st.lists(st.integers(0, 12), max_size=80), st.integers(1, 9))
def test_compact_windows_match_cartesian_tree_nodes_of_min_width(values, width):
    windows = build_compact_windows(np.array(values, np.uint64), width)
    assert list(zip(*windows, strict=True)) == tree_by_recursion(
        values, 0, len(values) - 1, width
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), max_size=60),
    st.integers(1, 9),
)
def test_joined_intervals_cover_each_subsequence_once_with_its_minima(pairs, width):
    hashes = np.array(pairs, np.uint64).reshape(-1, 2).T
    runs = join_intervals(
        [build_compact_windows(values, width) for values in hashes], width
    )
    rows = zip(runs.first, runs.last, *runs.centres, strict=True)
    assert [
        (start, *centres)
        for first, last, *centres in rows
        for start in range(first, last + 1)
    ] == [
        (start, *(start + hashes[:, start : start + width].argmin(axis=1)))
        for start in range(len(pairs) - width + 1)
    ]


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5, max_size=40),
    st.integers(1, 5),
)
def test_sliding_overlap_matches_set_intersection_and_union(pairs, width):
    first, second = np.array(pairs).T
    sets = [
        (set(first[i : i + width]), set(second[i : i + width]))
        for i in range(len(pairs) - width + 1)
    ]
    assert list(zip(*sliding_overlap(first, second, width), strict=True)) == [
        (len(a & b), len(a | b)) for a, b in sets
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 6), max_size=40), st.booleans())
def test_first_occurrence_indices_are_exact_despite_hash_collisions(
    values, force_collisions
):
    if force_collisions:
        values = [value * pow(int(GOLDEN_GAMMA), -1, 2**64) % 2**64 for value in values]
    assert first_occurrence_indices(np.array(values, np.uint64)).tolist() == list(
        map(values.index, values)
    )


@pytest.mark.parametrize("seed", range(4))
def test_pruning_candidate_sources_preserves_all_spans(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    config = PassageSearchConfig()
    rows = []
    for doc_id in range(400):
        words = np.arange(config.stretch_words, dtype=WORD_HASH_DTYPE)
        mutated = (
            (words < rng.integers(30))
            | (words > rng.integers(65, 95))
            | (rng.random(len(words)) < 0.01)
        )
        words[mutated] += 100 * rng.integers(1, 4, mutated.sum(), WORD_HASH_DTYPE)
        uncut = mutated.tobytes() if doc_id % 3 == 2 else None
        run = {
            "first": int(rng.integers(20)),
            "last": int(rng.integers(20, 46)),
            "uncut": uncut,
        }
        rows.append(
            {
                "doc_id": doc_id,
                "text_hash": 0,
                "origin": 0,
                "stretch": words.tobytes(),
                **run,
            }
        )

    def find_spans(pruning_threshold: int) -> list[tuple]:
        monkeypatch.setattr(blocks, "_FEW_SOURCES", pruning_threshold)
        return [
            (*span, *words)
            for *span, words in blocks._compare_block(
                config, pa.Table.from_pylist(rows)
            )
        ]

    unpruned_spans = find_spans(len(rows))
    assert len(unpruned_spans) > 100
    assert find_spans(0) == unpruned_spans


@pytest.fixture(scope="module")
def quilts():
    """Build texts from overlapping excerpts of one word pool.

    Many excerpts are too short to count as duplicates but long enough to produce false candidates.
    """
    rng = random.Random(3)
    pool = generate_text("pool", 1500).split()

    def sample_excerpt(max_words: int) -> str:
        start = rng.randrange(len(pool) - max_words)
        return " ".join(
            [
                *pool[start : start + rng.randint(25, max_words)],
                generate_text(rng.random(), rng.randint(1, 30)),
            ]
        )

    texts = [
        " ".join(sample_excerpt(38 if i < 60 else 75) for _ in range(3))
        for i in range(130)
    ]
    return dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "la " * 70,
                "ho hum " * 60,
                f"{generate_text(0, 9)} {'ho hum ' * 26}",
            ]
        )
    )


@pytest.fixture(scope="module")
def repeats(cluster, quilts):
    return find_duplicate_passages(documents_frame(cluster, quilts.items())).collect()


def test_finds_all_exact_duplicate_passages(quilts, repeats):
    covered_positions = defaultdict(set)
    first_doc_ids = {}
    duplicate_count = 0
    for duplicate in repeats:
        covered_positions[duplicate.doc_id].update(
            range(duplicate.start, duplicate.end)
        )
    for doc_id, text in quilts.items():
        words = spaced_words(text)
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                duplicate_count += 1
                assert covered_positions[doc_id].issuperset(range(start, start + 50)), (
                    doc_id,
                    start,
                )
    assert duplicate_count > 300


def test_reports_no_false_positives(quilts, repeats):
    for duplicate in repeats:
        length = duplicate.end - duplicate.start
        passage = spaced_words(quilts[duplicate.doc_id])[
            duplicate.start : duplicate.end
        ]
        source = spaced_words(quilts[duplicate.source_id])[
            max(duplicate.source_start, 0) : duplicate.source_start + length
        ]
        assert duplicate.source_id < duplicate.doc_id
        assert len(passage) == length >= 44
        assert (
            min(duplicate.similarity, jaccard(shingles(passage), shingles(source)))
            >= 0.75
        )


def test_removes_near_duplicate_passages_and_preserves_surrounding_text(spark):
    rows = []
    for i in range(60):
        words = generate_text(i, 70).split()
        edited_words = words[:35] + [["other"], [], ["two", "more"]][i % 3] + words[36:]
        rows.append((i, " ".join([generate_text((i, 1), 40), *words])))
        rows.append(
            (
                100 + i,
                " ".join(
                    [
                        generate_text((i, 2), 30),
                        *edited_words,
                        generate_text((i, 3), 30),
                    ]
                ),
            )
        )
    result = {
        row.doc_id: row
        for row in remove_duplicate_passages(documents_frame(spark, rows)).collect()
    }
    for i in range(60):
        assert (result[i].removed_words, result[i].n_repeaters) == (0, 1)
        assert result[100 + i].source_ids == [i]
        assert result[100 + i].text.startswith(generate_text((i, 2), 30))
        assert result[100 + i].text.endswith(generate_text((i, 3), 30))
    assert sum(result[100 + i].removed_words for i in range(60)) >= 0.97 * 60 * 70


def changed_at(text: str, *positions: int) -> str:
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def boilerplate():
    """Build synthetic texts sharing boilerplate lines of 35 to 40 words: unrelated texts, then near-duplicate pairs."""
    lines = [
        generate_text(("line", num_words), num_words) for num_words in range(35, 41)
    ]
    texts = [
        f"{generate_text((i, 1), 20)} {lines[i % 6]} {generate_text((i, 2), 20)}"
        for i in range(90)
    ]
    passages = [
        " ".join(f"{lines[i % 6]} {generate_text((i, 3), 15)}".split()[:50])
        for i in range(60)
    ]
    texts += [
        f"{generate_text((i, 4), i % 5)} {passage}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        f"{changed_at(passage, 48)} {generate_text((i, 5), i % 7)}"
        for i, passage in enumerate(passages)
    ]
    return dict(enumerate(texts))


def near_repeats_by_brute_force(texts: dict[int, str]) -> set[tuple]:
    """Return the (doc_id, word position) pairs of passages with Jaccard similarity >= 0.75 to one in an earlier text.

    Each match extends from its first shared shingle to its last.
    """
    earlier_passages, duplicate_positions = [], set()
    for doc_id, text in texts.items():
        words = spaced_words(text)
        shingle_hashes = [
            hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
        ]
        passages = [
            set(shingle_hashes[start : start + 46]) for start in range(len(words) - 49)
        ]
        sources = [
            source
            for source in earlier_passages
            if not source.isdisjoint(shingle_hashes)
        ]
        for (start, passage), source in product(enumerate(passages), sources):
            if jaccard(passage, source) >= 0.75:
                shared = [
                    position
                    for position in range(start, start + 46)
                    if shingle_hashes[position] in source
                ]
                duplicate_positions.update(
                    (doc_id, position) for position in range(shared[0], shared[-1] + 5)
                )
        earlier_passages += passages
    return duplicate_positions


def covered_word_positions(duplicates: list) -> set[tuple]:
    return {
        (duplicate.doc_id, position)
        for duplicate in duplicates
        for position in range(duplicate.start, duplicate.end)
    }


def signatures(text: str) -> set[int]:
    return set(
        index_entries(
            PassageSearchConfig(), pa.record_batch({"doc_id": [0], "text": [text]})
        )["key"]
    )


def test_finds_near_duplicates_when_earlier_unrelated_texts_share_boilerplate(
    cluster, boilerplate
):
    docs = documents_frame(cluster, boilerplate.items())
    expected = near_repeats_by_brute_force(boilerplate)
    assert len(expected) == 60 * 48
    # By chance, one near-duplicate differs from its source in every LSH band, so the two never share a bucket.
    candidate_ids = {
        doc_id
        for doc_id in range(150, 210)
        if signatures(boilerplate[doc_id]) & signatures(boilerplate[doc_id - 60])
    }
    assert len(candidate_ids) == 59
    duplicates = find_duplicate_passages(docs).collect()
    assert {(row.doc_id, row.source_id) for row in duplicates} == {
        (doc_id, doc_id - 60) for doc_id in candidate_ids
    }
    assert covered_word_positions(duplicates) == {
        (doc_id, position) for doc_id, position in expected if doc_id in candidate_ids
    }
    assert sorted(find_duplicate_passages(docs, block_runs=4).collect()) == sorted(
        duplicates
    )


def test_passage_removal_handles_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *[
            (1, passage),
            (1, passage),
            (2, f"Für\tuns:\n{passage.upper().replace('É', 'é')}  🏠 end"),
        ],
        *[
            (2, "another text"),
            (3, None),
            (4, ""),
            (5, long_text),
            (6, long_text),
            (None, passage),
        ],
    ]
    result = remove_duplicate_passages(documents_frame(spark, rows))
    assert collect_sorted(
        result, "doc_id", "n_words", "removed_words", "source_ids", "text"
    ) == [
        *[
            (None, 50, 0, [], passage),
            (1, 50, 0, [], passage),
            (1, 50, 0, [], passage),
            (2, 2, 0, [], "another text"),
        ],
        *[
            (2, 54, 50, [1], "Für\tuns:\n🏠 end"),
            (3, 0, 0, [], None),
            (4, 0, 0, [], ""),
        ],
        *[(5, 90_000, 0, [], long_text), (6, 90_000, 90_000, [5], "")],
    ]


def test_block_comparison_repartitions_by_bucket_and_block_pair(cluster, capsys):
    runs = create_frame(
        cluster,
        [(1, 1, 1, 0, None)],
        "bucket long, doc_id long, text_hash long, origin long, uncut binary",
    )
    compare_in_blocks(runs, PassageSearchConfig(), 2).explain()
    exchange_pattern = r"hashpartitioning\(bucket#\w+, own_block#\w+, source_block#\w+, 4\), REPARTITION_BY_NUM"
    assert re.search(exchange_pattern, capsys.readouterr().out)
