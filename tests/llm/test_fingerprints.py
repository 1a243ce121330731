"""Test that MinHash fingerprints estimate Jaccard similarity and that LSH banding matches an all-pairs comparison."""

import pytest

from deedworks.llm.fingerprints import (
    compare_texts,
    fingerprint,
    estimate_jaccard,
    match_fingerprints,
)
from deedworks.llm.support.arrays import random_uint64
from deedworks.llm.support.words import shingle_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    clusters_by_brute_force,
    documents_frame,
    jaccard,
    make_near_duplicate_rows,
    generate_text,
    replace_words,
    shingles,
    spaced_words,
)
from tests.support import create_frame, collect_sorted


def test_estimate_jaccard_approximates_exact_similarity(spark):
    pairs = [
        (n, generate_text(n, 300), replace_words(generate_text(n, 300), n, n))
        for n in (0, 1, 3, 10, 20, 40, 80, 300)
    ]
    pairs_df = create_frame(spark, pairs, "changes int, a string, b string")
    fingerprints_df = pairs_df.select(
        "changes",
        fingerprint(spark, "a").alias("a"),
        fingerprint(spark, "b").alias("b"),
    )
    estimates = [
        value
        for _, value in collect_sorted(
            fingerprints_df.select("changes", estimate_jaccard("a", "b"))
        )
    ]
    assert estimates == pytest.approx(
        [jaccard(shingles(a.split()), shingles(b.split())) for _, a, b in pairs],
        abs=0.12,
    )
    assert (estimates[0], estimates[-1]) == (1, 0)
    assert collect_sorted(
        pairs_df.select("changes", compare_texts(spark, "a", "b").alias("both")),
        "changes",
        "both.*",
    ) == [
        (changes, [a, b], [1, value])
        for (changes, a, b), value in zip(
            collect_sorted(fingerprints_df), estimates, strict=True
        )
    ]


def test_fingerprints_are_equal_iff_shingle_sets_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    fingerprints_df = documents_frame(spark, enumerate(texts)).select(
        "doc_id", fingerprint(spark, "text")
    )
    fingerprints = [value for _, value in collect_sorted(fingerprints_df)]
    doc_shingles = [frozenset(shingles(spaced_words(text))) for text in texts]
    assert {len(value) for value in fingerprints} == {512}
    assert (
        len(set(zip(doc_shingles, map(bytes, fingerprints), strict=True)))
        == len(set(doc_shingles))
        == len(set(map(bytes, fingerprints)))
    )


def test_match_fingerprints_agrees_with_brute_force(spark):
    rows = make_near_duplicate_rows()
    result_df = match_fingerprints(
        documents_frame(spark, [*rows, rows[0], (None, rows[0][1])]), block_bytes=40_000
    )
    expected = clusters_by_brute_force(rows)
    assert collect_sorted(result_df) == [
        (None, 116, None),
        *sorted(expected + [row for row in expected if row[0] == rows[0][0]]),
    ]


def test_empty_input(spark):
    assert collect_sorted(match_fingerprints(documents_frame(spark, []))) == []
    assert (
        collect_sorted(documents_frame(spark, []).select(fingerprint(spark, "text")))
        == []
    )


def test_fingerprint_stores_min_hash_for_each_permutation(spark):
    texts = [generate_text(1, 60), "Two words", "", None]
    coefficients = [int(raw) % 2**32 for raw in random_uint64(256, 1)]
    fingerprints_df = documents_frame(spark, enumerate(texts)).select(
        "doc_id", fingerprint(spark, "text")
    )
    for (_, value), text in zip(collect_sorted(fingerprints_df), texts, strict=True):
        hashes = [
            int(shingle_sets([" ".join(shingle).encode()], 5)[0][0])
            for shingle in shingles(spaced_words(text))
        ]
        permutations = zip(coefficients[:128], coefficients[128:], strict=True)
        min_hashes = (
            min((((a | 1) * x + b) % 2**32 for x in hashes), default=2**32 - 1)
            for a, b in permutations
        )
        assert value == b"".join(
            min_hash.to_bytes(4, "little") for min_hash in min_hashes
        )
