"""Synthetic test texts and naive reference implementations for checking the text operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_frame

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
    doc row key kept keep score scores guess start length words size label rank spans secrets file blob_id
""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text whose word sequence is unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        " \t\r\n",
        "?!",
        "42",
        "one",
        "ONE",
        "Two words",
        "\x00",
        "no break here",
    ],
    *[
        "İK K ẞ Σ",
        "Жервак 🏠 家",
        "x" * 70_000,
        "la " * 3000,
        generate_text("very long", 90_000),
    ],
]


def documents_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns whose names could collide with an operator's own."""
    return create_frame(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", *(f"'{n}' AS `{n}`" for n in CLASHING_COLUMNS)
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    schemas = {
        "documents": {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        },
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    }
    folder.mkdir(exist_ok=True)
    for name, column_types in schemas.items():
        records = [
            dict(zip(column_types, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def bare_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace and punctuation."""
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def shingles(words: list[str]) -> set[tuple]:
    """Return the set of five-word shingles. Shorter, non-empty input yields a single shingle."""
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    return len(left & right) / max(len(left | right), 1)


def clusters_by_brute_force(rows: list[tuple]) -> list[tuple]:
    """Return (id, shingle count, lowest id in cluster) per document, linking all pairs with Jaccard similarity >= 0.75."""
    shingle_sets = {doc_id: shingles(spaced_words(text)) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold variants, a transitive chain, exact duplicates, non-duplicates and edge cases, with random ids."""
    variants = [
        replace_words(generate_text("crowd", 120), i % 7, i) for i in range(150)
    ]
    chain = [
        " ".join(generate_text("chain", 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    words = generate_text("edge", 104).split()
    boundary_cases = [" ".join(words), " ".join(words[:79]), " ".join(words[-78:])]
    non_duplicates = [
        f"{generate_text('footer', 40)} {generate_text(i, 25)}" for i in range(40)
    ]
    texts = [
        *variants,
        *chain,
        *boundary_cases,
        *non_duplicates,
        *[generate_text("copy", 30)] * 60,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][9:],
    ]
    return list(
        zip(
            random.Random(1).sample(range(-(2**40), 2**40), len(texts)),
            texts,
            strict=True,
        )
    )
