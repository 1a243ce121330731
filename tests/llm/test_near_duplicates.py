"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from deedworks.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from deedworks.llm.support.linking import BLOCK_BYTES, group_by_prefix_filter
from deedworks.llm.support.staging import MAX_BROADCAST_IDS
from deedworks.sources.scratch import staging
from tests.llm.texts import (
    CLASHING_COLUMNS,
    clusters_by_brute_force,
    documents_frame,
    make_near_duplicate_rows,
    generate_text,
    replace_words,
)
from tests.support import collect_sorted

TEXT = generate_text("text", 80)
OTHER = generate_text("other", 80)
EDGE_CASE_ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (3, OTHER),
    (3, None),
    (4, replace_words(OTHER, 1, 0)),
    (5, None),
    (None, TEXT),
]


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(bits=2, chunks=4, chunk_size=12, chunk_errors=2)],
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**index.bits, (300, index.length)).astype(index.dtype)
    # Worst case: give every chunk one more error than allowed, then remove a single error.
    ranks = rng.random((300, index.chunks, index.chunk_size)).argsort(axis=2)
    errors = (ranks <= index.chunk_errors).reshape(300, -1)
    assert not (index.keys(signatures) == index.keys(signatures ^ errors)).any()
    assert not index.proposes(~errors).any()
    for row in errors:
        row[rng.choice(np.flatnonzero(row))] = False
    assert (errors.sum(axis=1) == index.max_distance).all()
    assert (index.keys(signatures) == index.keys(signatures ^ errors)).any(axis=1).all()
    assert index.proposes(~errors).all()


def test_miss_probability_is_negligible_at_similarity_threshold():
    assert HammingIndex().miss_probability(0.75) < 3e-5
    assert HammingIndex().miss_probability(0.4) > 0.999


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 12_000])
def test_clusters_match_brute_force_regardless_of_block_size(cluster, block_bytes):
    rows = make_near_duplicate_rows()
    actual = collect_sorted(
        find_near_duplicates(documents_frame(cluster, rows), block_bytes=block_bytes)
    )
    assert actual == [(*row, row[0] == row[2]) for row in clusters_by_brute_force(rows)]


def test_prefix_filter_prunes_texts_that_only_share_a_passage(spark):
    # Each text has the shared passage's 75 shingles, plus one unique shingle per additional word.
    rows = [
        (doc_id, f"{generate_text('passage', 79)} {generate_text(doc_id, doc_id)}")
        for doc_id in range(1, 40)
    ]
    with staging(spark) as stage:
        candidate_groups = collect_sorted(
            group_by_prefix_filter(HammingIndex(), documents_frame(spark, rows), stage)
        )
    assert candidate_groups == [(1, doc_id) for doc_id in range(1, 25)]


def test_prefix_filter_splits_templated_pages_into_near_duplicate_pairs(cluster):
    pages = [
        f"{generate_text('template', 244)} {generate_text(doc_id, 60)}"
        for doc_id in range(240)
    ]
    rows = list(
        enumerate(
            [
                *pages,
                *(
                    replace_words(pages[doc_id], 1 + doc_id % 3, doc_id)
                    for doc_id in range(60)
                ),
            ]
        )
    )
    with staging(cluster) as stage:
        candidate_groups = collect_sorted(
            group_by_prefix_filter(
                HammingIndex(), documents_frame(cluster, rows), stage
            )
        )
    assert candidate_groups == [
        (doc_id, doc_id + id_offset) for doc_id in range(60) for id_offset in (0, 240)
    ]
    assert collect_sorted(
        find_near_duplicates(documents_frame(cluster, rows)).drop("kept")
    ) == clusters_by_brute_force(rows)


def test_handles_null_and_duplicate_ids(spark):
    assert collect_sorted(
        find_near_duplicates(documents_frame(spark, EDGE_CASE_ROWS))
    ) == [
        *[
            (None, 76, None, True),
            (1, 76, 1, True),
            (1, 76, 1, True),
            (2, 76, 1, False),
        ],
        *[(3, 0, 3, True), (3, 76, 3, True), (4, 76, 3, False), (5, 0, 5, True)],
    ]


def test_heavily_duplicated_row_is_compared_once(spark):
    result_df = find_near_duplicates(
        documents_frame(spark, [(1, TEXT), *[(2, replace_words(TEXT, 1, 0))] * 5000])
    )
    assert collect_sorted(result_df.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 1),
        (2, 1, 5000),
    ]


@pytest.mark.parametrize("broadcast_ids", [MAX_BROADCAST_IDS, 0])
def test_deduplication_keeps_one_full_row_per_cluster(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(
        "deedworks.llm.support.staging.MAX_BROADCAST_IDS", broadcast_ids
    )
    deduplicated_df = drop_near_duplicates(documents_frame(spark, EDGE_CASE_ROWS))
    assert collect_sorted(deduplicated_df) == [
        (*row, *CLASHING_COLUMNS)
        for row in [(None, TEXT), (1, TEXT), (3, OTHER), (5, None)]
    ]
