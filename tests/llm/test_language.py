"""Test language identification on synthetic languages, some of which are closely related."""

import random
from itertools import combinations

import numpy as np
import pytest

from deedworks.llm.language import (
    OneVersusOne,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from deedworks.llm.support.linear import sqrt_term_frequencies
from tests.llm.texts import CLASHING_COLUMNS, EDGE_CASE_TEXTS, documents_frame
from tests.support import create_frame, collect_sorted

# Languages in the same family share all but one of their syllables.
SYLLABLES = {
    **{
        name: ["ka", "lo", "mi", "tu", "ren", unique_syllable]
        for name, unique_syllable in (("n1", "sø"), ("n2", "sö"), ("n3", "zo"))
    },
    **{
        name: ["ба", "во", "ги", "ду", "жел", unique_syllable]
        for name, unique_syllable in (("s1", "ці"), ("s2", "цы"))
    },
    "alone": ["xu", "qi", "zha", "wen"],
}
FAMILIES = {"north": ("n1", "n2", "n3", "unseen"), "south": ("s1", "s2")}


def generate_language_text(language: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled_frame(spark, rows):
    return create_frame(spark, rows, "doc_id bigint, text string, lang string")


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (
            doc_id,
            generate_language_text(languages[doc_id % 6], doc_id),
            languages[doc_id % 6],
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "no id", "xx"),
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "no language", None),
    ]
    return fit_language_model(
        labelled_frame(spark, make_labelled_rows(range(240)) * 2 + invalid_rows),
        FAMILIES,
    )


def test_each_family_has_one_binary_classifier_per_language_pair(model):
    assert model.families.classes == ["alone", "north", "south"]
    assert [
        (classifier.classes, len(classifier.machines)) for classifier in model.within
    ] == [
        (["alone"], 0),
        (["n1", "n2", "n3"], 3),
        (["s1", "s2"], 1),
    ]


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    held_out_rows = make_labelled_rows(range(1000, 1300))
    predictions = collect_sorted(
        identify_languages(
            documents_frame(
                spark, ((doc_id, text.upper()) for doc_id, text, _ in held_out_rows)
            ),
            model,
        )
    )
    assert (
        sum(
            predicted[1] == expected[2]
            for predicted, expected in zip(predictions, held_out_rows, strict=True)
        )
        >= 297
    )


def test_prediction_uses_full_text(model):
    assert model.predict(
        [
            f"{generate_language_text('s1', 1, 2000)} {generate_language_text('n2', 2, 40_000)}".encode()
        ]
    )["lang_pred"] == ["n2"]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "kalo"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "² ½ Ⅳ ！"),
        (99, "² ½ Ⅳ ！"),
    ]
    predictions = collect_sorted(
        identify_languages(documents_frame(spark, rows), model)
    )
    for (doc_id, text), (actual_id, language, score) in zip(
        rows, predictions, strict=True
    ):
        assert doc_id == actual_id
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_by_language_preserves_input_columns(spark, model):
    docs = documents_frame(
        spark,
        [
            (1, generate_language_text("n1", 1)),
            (2, generate_language_text("s2", 2)),
            (3, None),
            (4, "1 + 1"),
        ],
    )
    assert collect_sorted(
        filter_by_language(docs, model), "doc_id", *CLASHING_COLUMNS
    ) == [(1, *CLASHING_COLUMNS), (2, *CLASHING_COLUMNS)]
    assert collect_sorted(filter_by_language(docs, model, ["s2"]), "doc_id") == [(2,)]
    assert collect_sorted(filter_by_language(docs, model, min_score=1)) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "kalo", "n1")], "n1")]
)
def test_fits_model_with_zero_or_one_language(spark, rows, expected):
    assert fit_language_model(labelled_frame(spark, rows)).predict([b"any text"])[
        "lang_pred"
    ] == [expected]


@pytest.mark.parametrize("short_texts", [0, 24])
def test_learns_language_that_occurs_only_in_very_long_texts(spark, short_texts):
    long_rows = [(i, generate_language_text("n1", i, 60_000), "n1") for i in range(6)]
    rows = [
        *long_rows,
        *((-1 - i, generate_language_text("s1", i), "s1") for i in range(short_texts)),
    ]
    predictions = fit_language_model(labelled_frame(spark, rows)).predict(
        [text.encode() for _, text, _ in rows]
    )
    assert list(predictions["lang_pred"]) == [language for *_, language in rows]
    assert predictions["score"].min() > 0.5


def test_one_versus_one_voting_breaks_ties_by_min_margin_then_class_order():
    rng = np.random.default_rng(0)
    pairs = list(combinations(range(4), 2))
    # Row i has only feature i, so a classifier's weight for that feature is its margin for that row.
    features = sqrt_term_frequencies(
        np.arange(256), np.arange(256, dtype=np.uint64), 256, 8
    )
    weights = rng.choice([-1, -0.5, 0, 0.5, 1], (len(pairs), 256))
    predictions, _ = OneVersusOne(list("abcd"), list(weights)).predict(features)
    for predicted, margins in zip(predictions, weights.T, strict=True):
        class_margins = [
            [
                m if label == a else -m
                for (a, b), m in zip(pairs, margins)
                if label in (a, b)
            ]
            for label in range(4)
        ]
        assert predicted == max(
            range(4),
            key=lambda label: (
                sum(m > 0 for m in class_margins[label]),
                min(class_margins[label]),
            ),
        )
