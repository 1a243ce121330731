"""Test benchmark contamination detection against a brute-force comparison of every window at every position."""

import random

import pytest

from deedworks.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    bare_words,
    documents_frame,
    generate_text,
)
from tests.support import create_frame, sort_rows, collect_sorted

QUESTION = generate_text("question", 20)


def benchmark_frame(spark, *items):
    return create_frame(spark, items, "item_id bigint, text string").selectExpr(
        "*", "0 AS size", "0 AS doc_id"
    )


def contamination_by_brute_force(
    text: str | None, items: list[tuple], rule: ContaminationRule
) -> tuple:
    words = bare_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        window_size = min(len(item := bare_words(item)), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for window in [
            item[start : start + window_size]
            for start in range(len(item) - window_size + 1)
            if item
        ]:
            for start in range(len(words) - window_size + 1):
                shingle_matches = [
                    words[start + n : start + n + shingle_size]
                    == window[n : n + shingle_size]
                    for n in range(window_size - shingle_size + 1)
                ]
                if 100 * sum(shingle_matches) >= rule.min_containment_percent * len(
                    shingle_matches
                ):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        20 * len(matched_positions) >= max(len(words), 1),
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(window_words=7), ContaminationRule(9, 2, 70)]
)
def test_contamination_matches_brute_force(cluster, rule):
    rng = random.Random(4)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randint(6, 14))) for item_id in range(14)]
    items += [
        (3, make_random_text(8)),
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "..."),
        (23, "One"),
        (None, "two: WORDS"),
    ]
    rows = list(
        enumerate(
            [
                *(make_random_text(rng.randrange(60)) for _ in range(120)),
                *EDGE_CASE_TEXTS[:-1],
            ]
        )
    )
    rows += [rows[5], (5, items[2][1]), (None, items[4][1]), (None, None)]
    result_df = find_contamination(
        documents_frame(cluster, rows), benchmark_frame(cluster, *items), rule
    )
    expected = sort_rows(
        (doc_id, *contamination_by_brute_force(text, items, rule))
        for doc_id, text in rows
    )
    assert collect_sorted(result_df.drop("spans")) == expected
    assert 20 < sum(row[-1] for row in expected) < 120


def test_contamination_depends_on_matched_word_ratio_over_full_text(spark):
    thirteen_words, twelve_words = (
        " ".join(QUESTION.split()[2:end]) for end in (15, 14)
    )
    texts = [
        f"{generate_text(1, 247)} {thirteen_words}",
        f"{generate_text(1, 248)} {thirteen_words}",
        twelve_words,
        f"{EDGE_CASE_TEXTS[-1]} {QUESTION}",
    ]
    result_df = find_contamination(
        documents_frame(spark, enumerate(texts)), benchmark_frame(spark, (1, QUESTION))
    )
    assert collect_sorted(result_df, "doc_id", "spans", "contaminated") == [
        (0, [(247, 260)], True),
        (1, [(248, 261)], False),
        (2, [], False),
        (3, [(90_000, 90_020)], False),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(None, None), (None, "fine"), (1, "fine"), (1, "fine")]
    docs = documents_frame(
        spark,
        [*clean_rows, (1, QUESTION), (None, QUESTION), (2, QUESTION), (2, QUESTION)],
    )
    assert collect_sorted(
        drop_contaminated(docs, benchmark_frame(spark, (1, QUESTION)))
    ) == [(*row, *CLASHING_COLUMNS) for row in clean_rows]
    assert drop_contaminated(docs, benchmark_frame(spark)).count() == 8
