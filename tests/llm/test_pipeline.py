"""Tests that each corpus pipeline stage takes effect and that clean documents pass through unchanged."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from deedworks.sources.scratch import keep
from tests.llm.test_packing import encode_text
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents_frame,
    generate_text,
    replace_words,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted

BENCHMARK_QUESTION = generate_text("question", 30)
CLEAN_ROWS = [
    *((doc_id, generate_text(doc_id, 80)) for doc_id in range(10)),
    (10, EDGE_CASE_TEXTS[-1]),
    (None, generate_text("no id", 9)),
]
# The password is a dummy test value.
LEAKING = (30, "log in with password=made-up-1 today")
REDACTED = (30, "log in with [REDACTED] today")
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(20, None), (21, ""), (22, "12 + 34")],
    "near_dedup": [
        CLEAN_ROWS[0],
        (23, CLEAN_ROWS[1][1]),
        (24, replace_words(CLEAN_ROWS[2][1], 1, 0)),
    ],
    "decontamination": [(25, f"{generate_text('before', 90)} {BENCHMARK_QUESTION}")],
}
ROWS = [
    *CLEAN_ROWS,
    LEAKING,
    *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
]


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_QUESTION)])
    expected = list(ROWS)
    docs = documents_frame(spark, ROWS).selectExpr(
        "*", "IF(doc_id = 3, NULL, 'en') AS lang", "length(text) AS n_chars"
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir))
        for row in DROPPED_ROWS_BY_STAGE.get(name, []):
            expected.remove(row)
        if name == "secret_scan":
            expected[expected.index(LEAKING)] = REDACTED
        assert docs.dtypes == input_dtypes
        assert collect_sorted(docs.drop("lang")) == sort_rows(
            (*row, *CLASHING_COLUMNS, len(row[1])) for row in expected
        )


def test_full_pipeline_packs_retained_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(*row, "en") for row in ROWS],
        benchmark=[(1, BENCHMARK_QUESTION)],
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*encode_text(text), 2] for doc_id, text in [*CLEAN_ROWS, REDACTED]
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_sorted(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_language_filter_keeps_valid_documents_when_all_labels_are_null(spark, caplog):
    docs = documents_frame(
        spark, [*CLEAN_ROWS, *DROPPED_ROWS_BY_STAGE["language_id"]]
    ).selectExpr("*", "string(NULL) AS lang")
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id", "text"
    ) == sort_rows(CLEAN_ROWS)
    assert "none is dropped for its language" in caplog.text


def test_configured_secret_ledger_persists_across_runs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.SECRET_LEDGER_CONF_KEY, str(tmp_path))
    row_counts = []
    for _ in range(2):
        redacted_df = corpus_pipeline.blank_out_secrets(
            session, documents_frame(session, [LEAKING]), ""
        )
        assert collect_sorted(redacted_df, "doc_id", "text") == [REDACTED]
        row_counts.append(
            session.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        )
    assert row_counts[0] == row_counts[1] > 0
