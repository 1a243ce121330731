"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. Each within-family classifier is trained on only its two
languages, so it can focus on the features that distinguish closely related languages. In the second stage, a text is
scored only by the classifiers of its predicted family.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import literal, project
from deedworks.llm.support.arrays import random_uint64, slice_by_budget
from deedworks.llm.support.linear import (
    SparseRows,
    minimise,
    sqrt_term_frequencies,
    block_dot,
    sigmoid,
    block_transposed_dot,
)
from deedworks.llm.support.sampling import labelled_sample
from deedworks.llm.support.tasks import CHUNK_BYTES, make_text_udf

UNDETERMINED = "und"
HAS_LETTER = "text RLIKE " + literal(r"\p{L}")

# Language families by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_HASH_BITS = 16
_NGRAM_BYTE_SIZES = (2, 4)
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
# SVM cost parameter C: the weight of the squared hinge loss relative to the L2 penalty.
_SVM_COST = 2.0
# Scales a margin to log-odds: a margin of 1 gives 98% confidence.
_ODDS_PER_MARGIN = 4.0


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of ASCII digits, punctuation and whitespace into one space."""
    return b" ".join(
        text.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_LETTER_TRANSLATION_TABLE)
        .split()
    )


def _has_letter(text: bytes) -> bool:
    return any(
        match[0].isalpha()
        for match in _WORD_CHARACTER.finditer(text.decode(errors="ignore"))
    )


def _extract_features(texts: Sequence[bytes]) -> SparseRows:
    """Return hashed n-gram features for texts already processed by ``_normalise_text``."""
    # Separate texts with four spaces so that no n-gram contains letters from two texts.
    joined = b"".join(b"   " + text + b" " for text in texts) + b"   "
    windows = np.ndarray(len(joined) - 3, "<u4", joined, strides=(1,)).copy()
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 4 for text in texts]
    )
    multipliers = random_uint64(len(_NGRAM_BYTE_SIZES), 0).astype(np.uint32) | 1
    hashes = [
        (windows >> 8 * (4 - size)) * multiplier
        for size, multiplier in zip(_NGRAM_BYTE_SIZES, multipliers, strict=True)
    ]
    return sqrt_term_frequencies(
        np.tile(row_ids, len(hashes)),
        np.concatenate(hashes) >> (32 - _HASH_BITS),
        len(texts),
        _HASH_BITS,
    )


def _fit_svm(blocks: Sequence[SparseRows], labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - labels * block_dot(blocks, weights), 0)
        weighted_features = block_transposed_dot(blocks, labels * slack, len(weights))
        return (
            weights @ weights / 2 + _SVM_COST * slack @ slack,
            weights - 2 * _SVM_COST * weighted_features,
        )

    return minimise(
        objective, np.zeros(2**_HASH_BITS), steps=40, tolerance=1e-3
    ).astype(np.float32)


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with one SVM per pair of ``classes``, in ``combinations`` order."""

    classes: list[str]
    machines: list[np.ndarray]

    @staticmethod
    def fit(examples: Mapping[str, list[SparseRows]]) -> "OneVersusOne":
        """Fit each pairwise SVM using only the examples of its two classes."""
        classes, classifiers = sorted(examples), []
        for pair in combinations(classes, 2):
            labels = np.repeat(
                [1.0, -1.0], [sum(map(len, examples[name])) for name in pair]
            )
            classifiers.append(
                _fit_svm([block for name in pair for block in examples[name]], labels)
            )
        return OneVersusOne(classes, classifiers)

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index of the class with the most votes and its lowest pairwise confidence.

        Ties are broken by that confidence, then by class order.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, weights in zip(
            combinations(range(len(self.classes)), 2), self.machines, strict=True
        ):
            margins = features.dot(weights)
            for class_index, margin in zip(pair, (margins, -margins), strict=True):
                votes[class_index] += margin > 0
                min_margins[class_index] = np.minimum(min_margins[class_index], margin)
        confidence = sigmoid(_ODDS_PER_MARGIN * min_margins)
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage model with a family classifier and one language classifier per family."""

    families: OneVersusOne
    within: list[OneVersusOne]

    def predict(self, texts: Sequence[bytes]) -> dict:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero([_has_letter(text) for text in texts])
        if len(valid_rows) and self.within:
            features = _extract_features(
                [_normalise_text(texts[row]) for row in valid_rows]
            )
            families, family_scores = self.families.predict(features)
            for family, classifier in enumerate(self.within):
                rows = np.flatnonzero(families == family)
                predictions, confidence = classifier.predict(features.take(rows))
                languages[valid_rows[rows]] = np.array(classifier.classes, object)[
                    predictions
                ]
                scores[valid_rows[rows]] = family_scores[rows] * confidence
        return {"lang_pred": languages, "score": scores}

    def column(self, spark: SparkSession) -> Column:
        """Return a struct column that applies ``predict`` to the ``text`` column."""
        return make_text_udf(spark, self.predict, "lang_pred string, score double")(
            "text"
        )


def _split_into_examples(text: bytes) -> list[bytes]:
    """Split a text into examples of 2, 6, 24, 96, ... words so that training also covers short texts."""
    words = _normalise_text(text).split()
    examples = []
    start = 0
    end = 2
    while start < len(words):
        examples.append(b" ".join(words[start:end]))
        start, end = end, 4 * end
    return examples


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 4000,
    max_bytes: int = 2**21,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample capped at ``max_rows`` and ``max_bytes``.

    The sample is split equally between languages; the defaults suit about ten. Each language gets at least one full
    text, even if that exceeds ``max_bytes``. Rows with no id, no language or no letters are skipped. If there are no
    usable rows, as with an empty table, the model predicts ``und`` for every text.
    """
    sample = labelled_sample(
        docs, project(docs, "doc_id", label="lang"), max_rows, max_bytes, HAS_LETTER
    )
    by_language: dict[str, list[bytes]] = {}
    for text, language in zip(sample.texts, sample.labels, strict=True):
        by_language.setdefault(language, []).extend(_split_into_examples(text))

    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    by_family: dict[str, dict[str, list[SparseRows]]] = {}
    for language, examples in by_language.items():
        blocks = [
            _extract_features(examples[chunk])
            for chunk in slice_by_budget(np.array([*map(len, examples)]), CHUNK_BYTES)
        ]
        by_family.setdefault(language_to_family.get(language, language), {})[
            language
        ] = blocks
    family_classifier = OneVersusOne.fit(
        {family: sum(languages.values(), []) for family, languages in by_family.items()}
    )
    return LanguageModel(
        family_classifier,
        [OneVersusOne.fit(by_family[family]) for family in family_classifier.classes],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row's full text, without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0. Predictions depend only on the text, so ids may be
    null or duplicated, and other columns are ignored. Empty input produces empty output.
    """
    return docs.select("doc_id", model.column(docs.sparkSession).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with a score of at least ``min_score``.

    By default, any language the model was trained on is accepted.
    """
    predictions = docs.select(
        F.struct("*").alias("doc"), model.column(docs.sparkSession).alias("guess")
    )
    language = F.col("guess.lang_pred")
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return predictions.filter(is_allowed & (F.col("guess.score") >= min_score)).select(
        "doc.*"
    )
