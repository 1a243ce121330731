"""Test exact licence text matching and fuzzy matching within each template's similarity threshold."""

import random
from itertools import accumulate, product

import pytest

from deedworks.llm import license_scan
from deedworks.llm.license_scan import find_licenses
from deedworks.llm.license_templates import (
    LICENSE_GRANTS,
    KEY_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)
from tests.llm.texts import EDGE_CASE_TEXTS, bare_words, documents_frame, generate_text
from tests.support import sort_rows, collect_sorted


def phrase_matches_by_brute_force(
    text: str | None, templates: list[LicenseTemplate]
) -> list[tuple]:
    words = bare_words(text)
    phrases = [(bare_words(template.text), template.label) for template in templates]
    return sorted(
        (start, start + len(phrase), label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


@pytest.mark.parametrize("broadcast_words", [0, license_scan.MAX_BROADCAST_WORDS])
def test_exact_phrase_matches_agree_with_brute_force(
    cluster, monkeypatch, broadcast_words
):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_WORDS", broadcast_words)
    rng = random.Random(7)
    fragments = [
        "CC",
        "by",
        "cc-by",
        "General Public",
        "LICENSE",
        "all rights",
        "reserved",
        "é",
        "K",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} (CC BY)", "cc by " * 2000]
    rows = [*enumerate(texts), (1, "cc by"), (1, "cc by"), (None, "cc by")]
    templates = [
        *KEY_PHRASES,
        LicenseTemplate("k", "K"),
        LicenseTemplate("one", "one"),
        LicenseTemplate("echo", "cc by cc by cc"),
    ]
    actual = find_licenses(documents_frame(cluster, rows), templates).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_words,
            sorted((span.start, span.end, span.label) for span in row.licenses),
        )
        for row in actual
    ) == sort_rows(
        (doc_id, len(bare_words(text)), phrase_matches_by_brute_force(text, templates))
        for doc_id, text in rows
    )


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(1, 7)}\n# {template.text.upper()}\n{generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    for template_index, spans in collect_sorted(
        find_licenses(documents_frame(spark, enumerate(texts))), "doc_id", "licenses"
    ):
        (matched_span,) = (span for span in spans if span.template == template_index)
        assert (matched_span.start, matched_span.end - 7, matched_span.similarity) == (
            7,
            len(bare_words(TEMPLATES[template_index].text)),
            1,
        )


def test_merges_nearby_alignment_diagonals_and_drops_low_similarity_spans(spark):
    words = generate_text("terms", 40).split()
    cases = [
        (words[:20] + ["two", "more"] + words[20:], [(0, 42, 40 / 42)]),
        (words[:10] + words[11:30] + words[32:], [(0, 37, 37 / 40)]),
        (words[:15] + ["other"] + words[16:], [(0, 40, 39 / 40)]),
        (words + words, [(0, 40, 1), (40, 80, 1)]),
        (words[:30], [(0, 30, 0.75)]),
        (words[:29], []),
        (words[20:] + words[:20], []),
        (words[:20] + generate_text("aside", 14).split() + words[20:], []),
    ]
    docs = documents_frame(
        spark,
        ((doc_id, " ".join(doc_words)) for doc_id, (doc_words, _) in enumerate(cases)),
    )
    actual = collect_sorted(
        find_licenses(
            docs, [*LICENSE_GRANTS, LicenseTemplate("own", " ".join(words), 0.75)]
        ),
        "doc_id",
        "licenses",
    )
    assert [[(s.start, s.end, s.similarity) for s in spans] for _, spans in actual] == [
        spans for _, spans in cases
    ]


def best_alignment_score(doc_words: list[str], template_words: list[str]) -> float:
    """Return the highest similarity of any span, using the longest common subsequence of words in shared trigrams."""
    trigram_starts = product(range(len(doc_words) - 2), range(len(template_words) - 2))
    matches = {
        (i + offset, j + offset)
        for i, j in trigram_starts
        if doc_words[i : i + 3] == template_words[j : j + 3]
        for offset in range(3)
    }
    best_score = 0
    for start in {i for i, _ in matches}:
        lcs_row = [0] * (len(template_words) + 1)
        for i in range(start, len(doc_words)):
            candidates = (
                max(lcs_row[j + 1], lcs_row[j] + ((i, j) in matches))
                for j in range(len(template_words))
            )
            lcs_row = list(accumulate(candidates, max, initial=0))
            best_score = max(
                best_score, lcs_row[-1] / max(len(template_words), i + 1 - start)
            )
    return best_score


def sample_template_fragments(words: list[str], rng: random.Random) -> list[str]:
    """Return template fragments in random order, each followed by up to two filler words."""
    starts = rng.choices(range(len(words)), k=rng.randrange(6))
    return [
        word
        for start in starts
        for word in [
            *words[start : start + rng.randint(3, 7)],
            *"xy"[: rng.randrange(3)],
        ]
    ]


def test_surrounding_text_does_not_lower_exact_match_similarity(spark):
    rng, cases = random.Random(1), []
    for template in LICENSE_GRANTS * 40:
        words = bare_words(template.text)
        cases.append(
            (
                template,
                " ".join(
                    [
                        *sample_template_fragments(words, rng),
                        *words,
                        *sample_template_fragments(words, rng),
                    ]
                ),
            )
        )
    docs = documents_frame(spark, enumerate(text for _, text in cases))
    for (template, _), (_, spans) in zip(
        cases, collect_sorted(find_licenses(docs), "doc_id", "licenses"), strict=True
    ):
        assert (TEMPLATES.index(template), 1) in [
            (span.template, span.similarity) for span in spans
        ]


def test_fuzzy_match_similarity_equals_best_alignment_score(compiling):
    rng, tokenized_docs = random.Random(2), []
    words = [
        *generate_text("head", 14).split(),
        *"of the work".split(),
        *generate_text("tail", 16).split(),
        *"of the work".split(),
    ]
    for _ in range(150):
        edited_words = list(words)
        for position in rng.sample(range(len(words)), rng.randrange(6)):
            edited_words[position : position + rng.randrange(3)] = (
                sample_template_fragments(words, rng)[: rng.randrange(5)]
            )
        tokenized_docs.append(
            [
                *sample_template_fragments(words, rng),
                *edited_words,
                *sample_template_fragments(words, rng),
            ]
        )
    docs = documents_frame(compiling(), enumerate(map(" ".join, tokenized_docs)))
    result_df = find_licenses(docs, [LicenseTemplate("own", " ".join(words), 0.7)])
    scores = [best_alignment_score(doc_words, words) for doc_words in tokenized_docs]
    assert 0 < sum(score < 0.7 for score in scores) < 75
    expected = [
        (doc_id, score if score >= 0.7 else None) for doc_id, score in enumerate(scores)
    ]
    assert (
        collect_sorted(result_df, "doc_id", "array_max(licenses.similarity)")
        == expected
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="words in each"):
        find_licenses(documents_frame(spark, []), [LicenseTemplate("blank", "...")])
