"""End-to-end tests for the queries that apply the operators to a data directory."""

import re
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest

from deedworks.llm import queries
from deedworks.llm.__main__ import main
from deedworks.llm.license_templates import KEY_PHRASES
from deedworks.plain_sql import load_plain_sql
from tests.llm.test_license_scan import phrase_matches_by_brute_force
from tests.llm.test_packing import encode_text
from tests.llm.texts import bare_words, read_rows, shingles, spaced_words, write_corpus
from tests.support import sort_rows, collect_sorted, run_concurrently

BUILT_IN_ONLY_QUERIES = [
    queries.shard_assignment,
    queries.secret_findings,
    queries.license_findings,
]
QUERIES_WITH_SQL = [queries.benchmark_contamination, queries.near_duplicates]
ML_QUERIES = [queries.quality_grades, queries.document_languages]
ALL_QUERIES = [
    queries.repeated_passages,
    *QUERIES_WITH_SQL,
    *ML_QUERIES,
    *BUILT_IN_ONLY_QUERIES,
    queries.packed_pieces,
]


@pytest.fixture(scope="module")
def result_of(compiling, sample_dir):
    futures = run_concurrently(
        lambda query: query(compiling(), sample_dir).collect(), ALL_QUERIES
    )
    return lambda query: sorted(futures[query].result(), key=lambda row: row[:2])


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sorted(read_rows(sample_dir, "documents", "doc_id", "text")))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        assert result_of(query) == sort_rows(
            connection.execute(load_plain_sql(query.__name__)).fetchall()
        )
        assert list(result_of(query)[0].asDict()) == [
            column[0] for column in connection.description
        ]


def test_no_duplicate_passages_remain_across_documents(result_of, texts):
    def count_duplicate_words(all_texts) -> int:
        first_doc_indices, duplicate_positions = {}, set()
        for doc_index, words in enumerate(map(spaced_words, all_texts)):
            for start in range(len(words) - 49):
                if (
                    first_doc_indices.setdefault(
                        hash(tuple(words[start : start + 50])), doc_index
                    )
                    != doc_index
                ):
                    duplicate_positions.update(
                        (doc_index, position) for position in range(start, start + 50)
                    )
        return len(duplicate_positions)

    result = result_of(queries.repeated_passages)
    input_duplicate_count = count_duplicate_words(texts.values())
    assert count_duplicate_words(row.text for row in result) == 0
    assert 0 < input_duplicate_count <= sum(row.removed_words for row in result)


def test_removed_words_belong_to_passages_mostly_contained_in_a_source(
    result_of, texts
):
    for row in result_of(queries.repeated_passages):
        words, removable_positions = spaced_words(texts[row.doc_id]), set()
        for source in (
            shingles(spaced_words(texts[source_id])) for source_id in row.source_ids
        ):
            for start in range(len(words) - 49):
                if len(
                    (passage := shingles(words[start : start + 50])) & source
                ) >= 0.75 * len(passage):
                    removable_positions.update(range(start, start + 50))
        removed_positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        assert (
            removed_positions <= removable_positions
            and len(removed_positions) == row.removed_words
        )
        assert spaced_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]


def test_quality_keep_rates_on_held_out_documents(spark, large_dir):
    grades_df = queries.quality_grades(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    held_out_df = grades_df.where("held_out").selectExpr(
        "IF(toxic = 1, -1, quality) AS kind", "int(keep) AS keep"
    )
    keep_rates = dict(held_out_df.groupBy("kind").avg("keep").collect())
    assert keep_rates[-1] < 0.05 and keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_language_accuracy_on_held_out_documents(result_of, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    result = result_of(queries.document_languages)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "aaa", "xx") if crc32(str(n).encode()) % 5 else (n, "zzz", "leak")
        for n in range(50)
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert set(collect_sorted(predictions_df, "lang_pred")) == {("xx",)}


def test_shard_assignment(result_of, texts):
    result = result_of(queries.shard_assignment)
    assert [row[:4] for row in result] == [
        (n, len(t.encode()) + 1, crc32(t.encode()), "key") for n, t in texts.items()
    ]
    shard_sizes = Counter(row.shard for row in result)
    assert sorted((row.shard, row.slot) for row in result) == [
        (n, slot) for n in range(16) for slot in range(shard_sizes[n])
    ]
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {16}


def test_license_findings(result_of, texts):
    result = result_of(queries.license_findings)
    for row, text in zip(result, texts.values(), strict=True):
        matches = phrase_matches_by_brute_force(text, KEY_PHRASES)
        starts = [match[0] for match in matches] or [None]
        labels = sorted({match[2] for match in matches})
        assert row[1:6] == (
            len(bare_words(text)),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in result
    }


def test_packed_pieces(result_of, texts):
    result = result_of(queries.packed_pieces)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*encode_text(text), 2], "<u4")
        pieces = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(piece), crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    assert [row[:5] for row in result] == expected
    assert sum(row.length for row in result) > 0.99 * 4096 * len(
        {row.sequence_id for row in result}
    )


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_built_in_queries_run_no_python_on_executors(spark, tiny_dir, query, capsys):
    query(spark, tiny_dir).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    futures = run_concurrently(
        lambda query: query(spark.newSession(), data_dir).collect(), ALL_QUERIES
    )
    assert [future.result() for future in futures.values()] == [[]] * len(ALL_QUERIES)


def test_cli_saves_results_and_lists_queries(spark, tiny_dir, tmp_path, capsys):
    main(["shard_assignment", tiny_dir, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_rows(tiny_dir, "documents", "doc_id")
    )
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in ALL_QUERIES} <= set(
        capsys.readouterr().out.split()
    )
