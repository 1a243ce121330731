"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each text, and ordered thresholds map the score to a grade:
``P(grade >= g) = sigmoid(score - threshold[g])``. All grades share the weights, so rare grades benefit from the other
grades' training data and the cumulative probabilities are always monotonic.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import project
from deedworks.llm.support.arrays import mix64, slice_by_budget
from deedworks.llm.support.linear import (
    SparseRows,
    minimise,
    sqrt_term_frequencies,
    block_dot,
    sigmoid,
    block_transposed_dot,
)
from deedworks.llm.support.sampling import Sample, labelled_sample
from deedworks.llm.support.tasks import CHUNK_BYTES, make_text_udf
from deedworks.llm.support.words import PUNCTUATION_TABLE, split_words

_HASH_BITS = 20
_STEM_BYTES = 7
# Pseudo-count added to each feature, split by the overall grade distribution, so rare features do not look predictive.
_SMOOTHING_PRIOR = 10.0
# Maps each byte to its character class to produce token shapes: "Stop!" becomes "Aaaa!".
_TOKEN_SHAPE_TABLE = bytes(
    ord(
        "a"
        if code > 127 or char.islower()
        else "A" if char.isupper() else " " if char.isspace() else char
    )
    for code, char in enumerate(
        "0" if chr(code).isdigit() else chr(code) for code in range(256)
    )
)


def _extract_features(texts: Sequence[bytes]) -> SparseRows:
    """Extract hashed word, stem and token shape features, plus one feature for consecutive repeated words."""
    words = split_words(texts, PUNCTUATION_TABLE)
    shapes = split_words(texts, _TOKEN_SHAPE_TABLE)
    stem_starts = words.starts[words.ends - words.starts > _STEM_BYTES]
    stems = replace(words, starts=stem_starts, ends=stem_starts + _STEM_BYTES)
    repeat_rows = words.owners[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (words.owners[1:] == words.owners[:-1])
    ]
    rows = np.concatenate([words.owners, stems.owners, shapes.owners, repeat_rows])
    hashes = np.concatenate(
        [
            words.hashes,
            stems.hashes,
            mix64(shapes.hashes),
            np.zeros(len(repeat_rows), np.uint64),
        ]
    )
    return sqrt_term_frequencies(
        rows, hashes >> (64 - _HASH_BITS), len(texts), _HASH_BITS
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model: shared ``weights``, ascending ``grades`` and the ``thresholds`` between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: Sequence[bytes], min_grade: float) -> dict:
        """Return each text's ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``."""
        if not len(self.grades):
            return dict.fromkeys(
                ("expected_grade", "tail_probability"), [None] * len(texts)
            )
        features = _extract_features(texts)
        scores = np.where(
            np.diff(features.offsets) > 0, features.dot(self.weights), -np.inf
        )
        threshold_probs = sigmoid(scores[:, None] - self.thresholds)
        tail_probs = np.column_stack(
            [np.ones(len(texts)), threshold_probs, np.zeros(len(texts))]
        )
        return {
            "expected_grade": self.grades[0]
            + (threshold_probs * np.diff(self.grades)).sum(axis=1),
            "tail_probability": tail_probs[:, np.searchsorted(self.grades, min_grade)],
        }

    def column(self, spark: SparkSession, min_grade: float) -> Column:
        """Return a struct column that applies ``predict`` to the ``text`` column."""
        schema = "expected_grade double, tail_probability double"
        return make_text_udf(
            spark, lambda texts: self.predict(texts, min_grade), schema
        )("text")


def _build_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Build ascending thresholds from unconstrained parameters: the first threshold, then softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def log_loss(
    scores: np.ndarray,
    raw_thresholds: np.ndarray,
    levels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Return the weighted negative log-likelihood and its gradients with respect to ``scores`` and ``raw_thresholds``.

    ``levels`` holds the grade index of each sample.
    """
    cutpoints = np.concatenate([[-np.inf], _build_thresholds(raw_thresholds), [np.inf]])
    upper = cutpoints[levels + 1] - scores
    lower = cutpoints[levels] - scores
    # Express sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
    gap_factor = np.maximum(-np.expm1(lower - upper), 1e-12)
    loss = sample_weights @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    )
    grad_upper = sample_weights * (1 - 1 / gap_factor - sigmoid(-upper))
    grad_lower = sample_weights * (1 / gap_factor - 1 + sigmoid(lower))
    grad_cutpoints = (
        np.bincount(levels + 1, grad_upper, len(cutpoints))
        + np.bincount(levels, grad_lower, len(cutpoints))
    )[1:-1]
    grad_raw_thresholds = np.cumsum(grad_cutpoints[::-1])[::-1] * np.concatenate(
        [[1.0], sigmoid(raw_thresholds[1:])]
    )
    return loss, -(grad_upper + grad_lower), grad_raw_thresholds


def _compute_feature_relevance(
    blocks: Sequence[SparseRows], levels: np.ndarray
) -> np.ndarray:
    """Return each feature's largest absolute log ratio between its frequencies below and above any threshold."""
    ones = np.ones(len(levels))
    doc_freq = block_transposed_dot(
        [replace(block, values=np.float32(1)) for block in blocks], ones, 2**_HASH_BITS
    )
    # Weight each text by its feature value, relative to the mean over the texts that contain the feature.
    inverse_mean = doc_freq / np.maximum(
        block_transposed_dot(blocks, ones, 2**_HASH_BITS), 1e-12
    )
    relevance = np.zeros(2**_HASH_BITS)
    for level in range(1, levels.max() + 1):
        masks = [levels < level, levels >= level]
        below, above = (
            block_transposed_dot(blocks, mask, 2**_HASH_BITS) * inverse_mean
            + _SMOOTHING_PRIOR * mask.mean()
            for mask in masks
        )
        log_ratio = np.abs(
            np.log(below / masks[0].sum()) - np.log(above / masks[1].sum())
        )
        relevance = np.maximum(relevance, log_ratio)
    return relevance


def fit_sample(sample: Sample, penalty: float) -> QualityModel:
    """Fit by L2-penalised maximum likelihood, weighting each text by the inverse sampling rate of its grade."""
    grades, levels = np.unique(np.array(sample.labels, float), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(2**_HASH_BITS, np.float32), grades, np.zeros(0))
    sample_counts = Counter(sample.labels)
    sample_weights = np.array(
        [sample.totals[grade] / sample_counts[grade] for grade in sample.labels]
    )
    sample_weights /= sample_weights.mean()
    chunks = slice_by_budget(np.array([*map(len, sample.texts)]), CHUNK_BYTES)
    blocks = [_extract_features(sample.texts[chunk]) for chunk in chunks]

    # Only observed features get a parameter. Scaling by relevance regularises the predictive ones less.
    is_observed = block_transposed_dot(blocks, np.ones(len(levels)), 2**_HASH_BITS) > 0
    scale = _compute_feature_relevance(blocks, levels)[is_observed]
    compact_indices = (np.cumsum(is_observed) - 1).astype(np.int32)
    blocks = [
        replace(block, columns=compact_indices[block.columns]) for block in blocks
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, raw_thresholds = np.split(params, [len(scale)])
        loss, grad_scores, grad_raw_thresholds = log_loss(
            block_dot(blocks, scale * raw_weights),
            raw_thresholds,
            levels,
            sample_weights,
        )
        grad_raw_weights = (
            scale * block_transposed_dot(blocks, grad_scores, len(scale))
            + penalty * raw_weights
        )
        return loss + penalty * (raw_weights @ raw_weights) / 2, np.concatenate(
            [grad_raw_weights, grad_raw_thresholds]
        )

    raw_weights, raw_thresholds = np.split(
        minimise(objective, np.zeros(len(scale) + len(grades) - 1), steps=60),
        [len(scale)],
    )
    weights = np.zeros(2**_HASH_BITS, np.float32)
    weights[is_observed] = scale * raw_weights
    return QualityModel(weights, grades, _build_thresholds(raw_thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 2**24,
    penalty: float = 0.01,
) -> QualityModel:
    """Train on ``ratings`` (``doc_id`` and a numeric ``grade``), sampling up to ``max_rows`` texts and ``max_bytes``.

    The sample is stratified equally by grade and reweighted to the true grade distribution. Each grade gets at least
    one full text, even if that exceeds ``max_bytes``. Ratings with a missing id, grade or text are ignored. A document
    with several distinct grades counts once per grade.
    """
    labels = project(ratings, "doc_id", label="CAST(grade AS DOUBLE)").filter(
        "abs(label) < double('infinity')"
    )
    return fit_sample(labelled_sample(docs, labels, max_rows, max_bytes), penalty)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_grade``, ``tail_probability`` of reaching ``min_grade``, and ``keep``.

    Texts are not truncated. A null or blank text gets the lowest grade with probability 1. A model trained without
    ratings returns null scores and keeps every row. Scores depend only on the text, so ids may be null or duplicated,
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = docs.select(
        "doc_id", model.column(docs.sparkSession, min_grade).alias("scores")
    )
    return project(
        scored,
        "doc_id",
        "scores.*",
        keep=f"(scores.tail_probability >= {min_probability}) IS NOT FALSE",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that ``score_quality`` would keep, unchanged."""
    scored = docs.select(
        F.struct("*").alias("doc"),
        model.column(docs.sparkSession, min_grade).alias("scores"),
    )
    return scored.filter(
        f"(scores.tail_probability >= {min_probability}) IS NOT FALSE"
    ).select("doc.*")
