"""Tests for the utilities shared by the text operators."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworks.llm.support import staging
from deedworks.llm.support.arrays import merge_spans, random_uint64, slice_by_budget
from deedworks.llm.support.buckets import find_bucket_followers
from deedworks.llm.support.linear import minimise, sqrt_term_frequencies
from deedworks.llm.support.minhash import min_hashes
from deedworks.llm.support.sampling import labelled_sample
from deedworks.llm.support.tasks import BATCH_BYTES, prepare_workers
from deedworks.llm.support.words import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    shingle_sets,
    split_words,
)
from deedworks.session import overridden
from tests.llm.texts import (
    bare_words,
    documents_frame,
    generate_text,
    shingles,
    spaced_words,
)
from tests.support import create_frame, collect_sorted
from tests.tasks import task_log

hypothesis_settings = settings(deadline=None, database=None)
TOKENIZATION_MODES = {spaced_words: WHITESPACE_TABLE, bare_words: PUNCTUATION_TABLE}
TEXTS = st.lists(st.text("aAbé家 \t\n.\x00\x1c", max_size=60), max_size=6)


@hypothesis_settings
@given(TEXTS)
@pytest.mark.parametrize("plainly", TOKENIZATION_MODES)
def test_word_hashes_are_equal_iff_words_are_equal(plainly, texts):
    words = split_words([text.encode() for text in texts], TOKENIZATION_MODES[plainly])
    expected = [word for text in texts for word in plainly(text)]
    assert words.counts.tolist() == [len(plainly(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@hypothesis_settings
@given(TEXTS)
def test_shingle_set_is_independent_of_other_texts_in_batch(texts):
    for text, shingle_set in zip(
        texts, shingle_sets([text.encode() for text in texts], 5), strict=True
    ):
        assert len(shingle_set) == len(shingles(spaced_words(text)))
        assert shingle_set.tolist() == shingle_sets([text.encode()], 5)[0].tolist()


def test_long_word_hash_depends_on_every_byte():
    words = [b"x" * position + b"y" + b"x" * (40 - position) for position in range(41)]
    assert len(set(split_words(words, WHITESPACE_TABLE).hashes)) == 41


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_spans_preserves_covered_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = [
        position
        for start, end in zip(merged_starts, merged_ends, strict=True)
        for position in range(start, end)
    ]
    assert covered == sorted(
        {start + offset for start, length in spans for offset in range(length)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_slices_respect_budget_and_cover_all_rows():
    slices = slice_by_budget(np.array([4, 6, 1, 30, 0, 2]), 10)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    sets = [random_uint64(80, seed) for seed in range(2000)]
    match_counts = (
        min_hashes([s[:70] for s in sets], 160, 1)
        == min_hashes([s[10:] for s in sets], 160, 1)
    ).sum(axis=1)
    assert match_counts.mean() == pytest.approx(160 * 0.75, abs=0.5)
    assert match_counts.var() == pytest.approx(160 * 0.75 * 0.25, rel=0.15)


def test_bucket_followers_are_paired_with_leader_across_partitions_and_batches(cluster):
    rng = random.Random(2)
    entries = [
        (7 if i % 3 else rng.randrange(-400, 400), rng.randrange(500), i)
        for i in range(4000)
    ]
    leader_by_key = {entry[0]: entry[1:] for entry in sorted(entries, reverse=True)}
    entries_df = create_frame(
        cluster, entries, "key bigint, doc_id bigint, place bigint"
    )
    with overridden(
        cluster, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ), staging.steps(cluster) as stage:
        followers = collect_sorted(
            find_bucket_followers(entries_df, lambda x: x, stage)
        )
    assert followers == sorted(
        (*entry[1:], *leader_by_key[entry[0]])
        for entry in entries
        if entry[1:] != leader_by_key[entry[0]]
    )


def test_broadcasts_ids_only_up_to_threshold(cluster, capsys):
    for count, expected in (
        (staging.MAX_BROADCAST_IDS, True),
        (staging.MAX_BROADCAST_IDS + 1, False),
    ):
        cluster.range(9).join(
            staging.broadcast_if_small(cluster.range(3), count), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expected


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key", ["{}", "named_struct('id', {})"])
def test_large_id_join_matches_plain_join_and_avoids_shuffling_unmatched_rows(
    cluster, tmp_path, monkeypatch, how, key
):
    rows_df = cluster.range(20_000).selectExpr(
        "id AS text", f"{key.format('int(nullif(id div 2, 0))')} AS key"
    )
    ids_df = cluster.range(0, 12_000, 40).selectExpr(
        f"{key.format('nullif(id, 0)')} AS key", "-id AS class_id"
    )
    expected_df = rows_df.join(ids_df, "key", how)
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", 10)
    with task_log(cluster, tmp_path / "log") as tasks:
        actual = Counter(staging.join_ids(rows_df, ids_df, 300, "key", how).collect())
    assert actual == Counter(expected_df.collect())
    assert sum(task.rows_shuffled for task in tasks) < 2000


def test_limits_arrow_batch_size_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(conf_key, "1g")
    for session in (default_session, tuned_session):
        prepare_workers(session)
    assert (default_session.conf.get(conf_key), tuned_session.conf.get(conf_key)) == (
        str(BATCH_BYTES),
        "1g",
    )


def test_sparse_matrix_products_match_dense():
    features = sqrt_term_frequencies(
        np.array([0, 0, 0, 0, 2]), np.array([1, 3, 3, 3, 0]), height=4, bits=2
    )
    dense = np.sqrt([[0, 0.25, 0, 0.75], [0, 0, 0, 0], [1, 0, 0, 0], [0, 0, 0, 0]])
    vector = np.array([1.0, 2.0, 3.0, 4.0])
    assert features.dot(vector) == pytest.approx(dense @ vector)
    assert features.transposed_dot(vector, 4) == pytest.approx(vector @ dense)
    assert features.take(np.array([2, 1, 0])).dot(vector) == pytest.approx(
        dense[[2, 1, 0]] @ vector
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimise(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        100,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)


def test_sample_is_bounded_balanced_untruncated_and_deterministic(spark):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(1200)] + [
        (1200, None),
        (None, "no id"),
    ]
    docs = documents_frame(spark, rows)
    labels = docs.selectExpr("doc_id", "IF(doc_id % 10 = 0, 'rare', 'common') AS label")
    sample = labelled_sample(docs, labels, max_rows=100, max_bytes=10**6)
    assert len(sample.texts) == 100
    assert min(Counter(sample.labels).values()) >= 35
    assert sample.totals == {"rare": 121, "common": 1080}
    assert {text.decode() for text in sample.texts} <= {text for _, text in rows}
    smaller_sample = labelled_sample(
        docs.repartition(3), labels, max_rows=100, max_bytes=2000
    )
    assert 1800 < sum(map(len, smaller_sample.texts)) <= 2000
    assert smaller_sample.texts == sample.texts[: len(smaller_sample.texts)]


def test_sample_includes_every_label_with_usable_text(spark):
    texts_by_label = {
        "long": [generate_text(n, 300 + n) for n in range(3)],
        "blank": [*[""] * 900, "one"],
        "short": list("abcdefg"),
    }
    rows = list(
        enumerate(
            (text, label) for label, texts in texts_by_label.items() for text in texts
        )
    )
    docs = create_frame(
        spark,
        ((doc_id, *row) for doc_id, row in rows),
        "doc_id bigint, text string, label string",
    )

    def count_sampled_labels(max_rows: int, max_bytes: int) -> Counter:
        return Counter(labelled_sample(docs, docs, max_rows, max_bytes).labels)

    assert (
        count_sampled_labels(9, 100)
        == count_sampled_labels(3, 10**6)
        == {"long": 1, "blank": 1, "short": 1}
    )
    assert count_sampled_labels(9, 5500) == {"long": 2, "blank": 1, "short": 5}
    with pytest.raises(ValueError, match="cannot hold all 3 labels"):
        count_sampled_labels(2, 10**6)
