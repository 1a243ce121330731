"""Tests for the ordinal regression quality model, using synthetic texts with fewer filler words at higher grades."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from deedworks.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    log_loss,
    score_quality,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents_frame,
    generate_text,
)
from tests.support import create_frame, collect_sorted

FILLER_SHARES = {1: 0.6, 2: 0.35, 3: 0.15, 5: 0.02}
VOCABULARY = generate_text("vocabulary", 300).split()


def generate_graded_text(grade: int, seed: int, num_words: int = 200) -> str:
    rng = random.Random(seed)
    filler_share = FILLER_SHARES[grade]
    return " ".join(
        rng.choice(["um", "er"] if rng.random() < filler_share else VOCABULARY)
        for _ in range(num_words)
    )


def grade_of(doc_id: int) -> int:
    return list(FILLER_SHARES)[doc_id % 4]


def ratings_frame(spark, rows):
    return create_frame(spark, rows, "doc_id bigint, grade double")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents_frame(
        spark,
        [
            *(
                (doc_id, generate_graded_text(grade_of(doc_id), doc_id))
                for doc_id in range(400)
            ),
            (400, None),
        ],
    )
    ratings = [(doc_id, grade_of(doc_id)) for doc_id in range(400)]
    invalid_ratings = [(400, 4), (999, 4), (None, 4), (0, None), (1, float("nan"))]
    return fit_quality_model(
        docs, ratings_frame(spark, ratings + ratings[:9] + invalid_ratings)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=23)
    levels = np.arange(20) % 4
    weights = rng.random(20)

    def loss(params):
        return log_loss(params[:20], params[20:], levels, weights)

    numeric_gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(23)
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(numeric_gradient, abs=1e-5)


def test_loss_matches_cumulative_link_negative_log_likelihood():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20)
    raw_thresholds = rng.normal(size=3)
    levels = np.arange(20) % 4
    weights = rng.random(20)
    thresholds = [
        -math.inf,
        *accumulate(
            [
                raw_thresholds[0],
                *(math.log(1 + math.exp(gap)) for gap in raw_thresholds[1:]),
            ]
        ),
        math.inf,
    ]
    expected = 0
    for score, level, weight in zip(scores, levels, weights, strict=True):
        upper_cdf, lower_cdf = (
            1 / (1 + math.exp(score - threshold))
            for threshold in (thresholds[level + 1], thresholds[level])
        )
        expected -= weight * math.log(upper_cdf - lower_cdf)
    assert log_loss(scores, raw_thresholds, levels, weights)[0] == pytest.approx(
        expected
    )


def test_learns_grade_present_only_in_very_long_texts(spark):
    rows = [
        (
            doc_id,
            (
                generate_graded_text(5, doc_id, 30_000)
                if doc_id < 2
                else generate_graded_text(1, doc_id)
            ),
        )
        for doc_id in range(20)
    ]
    ratings_df = ratings_frame(
        spark, [(doc_id, 5 if doc_id < 2 else 1) for doc_id, _ in rows]
    )
    fitted_model = fit_quality_model(
        documents_frame(spark, rows), ratings_df, max_bytes=300_000
    )
    assert collect_sorted(
        score_quality(documents_frame(spark, rows), fitted_model, 5).filter("keep"),
        "doc_id",
    ) == [(0,), (1,)]


def test_predicts_grades_of_unseen_texts(spark, model):
    docs = documents_frame(
        spark,
        (
            (doc_id, generate_graded_text(grade_of(doc_id), doc_id))
            for doc_id in range(1000, 1200)
        ),
    )
    scored = score_quality(docs, model, min_grade=3).collect()
    assert (
        np.mean([abs(row.expected_grade - grade_of(row.doc_id)) for row in scored])
        < 0.15
    )
    assert np.mean([row.keep == (grade_of(row.doc_id) >= 3) for row in scored]) >= 0.97


def test_tail_probabilities_decrease_with_grade_and_sum_to_expected_grade(model):
    assert model.grades.tolist() == list(FILLER_SHARES)
    assert (np.diff(model.thresholds) > 0).all()
    texts = [generate_graded_text(grade_of(i), i, 20).encode() for i in range(40)]
    tail_probs = np.array(
        [model.predict(texts, grade)["tail_probability"] for grade in range(1, 7)]
    )
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    assert tail_probs.sum(axis=0) == pytest.approx(
        model.predict(texts, 1)["expected_grade"]
    )


def test_prediction_does_not_truncate_long_texts(model):
    assert (
        model.predict(
            [
                f"{generate_graded_text(5, 1, 3000)} {generate_graded_text(1, 2, 60_000)}".encode()
            ],
            3,
        )["tail_probability"]
        < 0.1
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(None, "um"), *enumerate(EDGE_CASE_TEXTS), (99, "er"), (99, "er")]
    scored = collect_sorted(score_quality(documents_frame(spark, rows), model, 3))
    for (doc_id, text), (scored_id, grade, tail_prob, keep) in zip(
        rows, scored, strict=True
    ):
        assert (
            doc_id == scored_id and 1 <= grade <= 5 and keep == (0.5 <= tail_prob <= 1)
        )
        assert (text or "").strip() or (grade, tail_prob) == (1, 0)


def test_filter_preserves_input_columns(spark, model):
    docs = documents_frame(
        spark,
        [(1, generate_graded_text(1, 1)), (2, generate_graded_text(5, 2)), (3, None)],
    )
    assert collect_sorted(
        filter_by_quality(docs, model, 3), "doc_id", *CLASHING_COLUMNS
    ) == [(2, *CLASHING_COLUMNS)]


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (1, None, None, True)), ([(1, 2)], (1, 2, 0, False))]
)
def test_scores_with_model_fitted_on_zero_or_one_grade(spark, rated, expected):
    docs = documents_frame(spark, [(1, "any text")])
    assert collect_sorted(
        score_quality(docs, fit_quality_model(docs, ratings_frame(spark, rated)), 3)
    ) == [expected]
