"""Tests that reading a CSV file in parallel splits matches Python's ``csv`` reader. All data is synthetic."""

import csv
import gzip
import random

import pytest
from deedworks.sources import csv_records
from deedworks.sources.csv_records import read_csv
from tests.support import collect_sorted
from tests.tasks import task_log

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    " ",
    "\\",
    "é🏠",
    "\x00",
    "￿",
    "word",
    "a,b,c\n",
    "x" * 90,
]


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize(
    ("split_bytes", "ending"), [(257, "\r\n"), (600, "\n"), (2**27, "\r\n")]
)
def test_result_is_independent_of_split_size(spark, tmp_path, split_bytes, ending):
    rng = random.Random(split_bytes)
    records = [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6)))
            for _ in range(rng.randint(2, 3))
        ]
        for _ in range(200)
    ]
    records[50][1] = "a field over many ranges\n" * 90
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows([["c", "a", "b"], *records])
    result_df = read_csv(
        session_with_split_size(spark, split_bytes),
        str(tmp_path / "large.csv"),
        ["a", "b", "c"],
    )
    assert collect_sorted(
        result_df, "record_no", "field_count", "is_broken", "c", "a", "b"
    ) == [
        (record_no, len(record), False, *(field or None for field in [*record, ""][:3]))
        for record_no, record in enumerate(records, 1)
    ]


@pytest.mark.parametrize("split_bytes", [61, 300, 2**27])
def test_arbitrary_quoting_matches_sequential_reader(spark, tmp_path, split_bytes):
    fragments = random.Random(split_bytes).choices(
        ['"', '"', ",", ",", "\n", "\n", "x", '12" tiles', "é"], k=1200
    )
    (tmp_path / "wild.csv").write_text(
        "a,b,c\n" + "".join(fragments) + "\n", encoding="utf-8"
    )
    with (tmp_path / "wild.csv").open(newline="", encoding="utf-8") as file:
        records = {
            record_no: record
            for record_no, record in enumerate(csv.reader(file))
            if record_no and record
        }
    actual = read_csv(
        session_with_split_size(spark, split_bytes), str(tmp_path), ["a", "b", "c"]
    ).collect()
    assert sorted(row.record_no for row in actual) == list(records)
    assert sum(not row.is_broken for row in actual) > 50
    for row in actual:
        expected = records[row.record_no]
        assert next(csv.reader(f"{row.record}\n".splitlines(keepends=True))) == expected
        assert row.is_broken or [row.a, row.b, row.c] == [
            field or None for field in [*expected, "", ""][:3]
        ]


def test_inch_marks_are_literal_and_unclosed_quote_corrupts_only_next_record(
    spark, tmp_path
):
    (tmp_path / "cut.csv").write_text(
        'a,b\n1,12" tiles\n2,"cut\n3,"next"\n4,"sound,\n""too"""\n5,6" x 8"\n'
    )
    assert collect_sorted(
        read_csv(session_with_split_size(spark, 16), str(tmp_path), ["a", "b"]),
        "a",
        "IF(is_broken, 'broken', b)",
    ) == [
        ("1", '12" tiles'),
        ("2", "broken"),
        ("4", 'sound,\n"too"'),
        ("5", '6" x 8"'),
    ]


def test_reads_single_file_in_parallel_with_minimal_shuffle(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "".join(f'{i},"two\nlines"\n' for i in range(20_000))
    )
    session = session_with_split_size(spark, 20_000)
    with task_log(session, tmp_path / "log") as tasks:
        result_df = read_csv(session, str(tmp_path / "large.csv"), ["a", "b"])
        assert collect_sorted(
            result_df, "count_if(a + 1 = record_no AND b = 'two\\nlines')", "count(*)"
        ) == [(20_000, 20_000)]
    assert max(task.rows_scanned for task in tasks) < 3000
    assert sum(task.rows_shuffled for task in tasks) < 300


def test_handles_mixed_headers_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,b\r\n1,"x\r\n"\r\n\r\n2,no last line end')
    (tmp_path / "2.csv").write_bytes(b"a,b\n")
    (tmp_path / "3.csv").write_bytes(b"")
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(b'"b",other,a\ny,,3\r\n'))
    assert collect_sorted(
        read_csv(spark, str(tmp_path), ["a", "b"]), "record_no", "a", "b"
    ) == [
        (1, "1", "x\r\n"),
        (3, "2", "no last line end"),
        (4, "3\r", "y"),
    ]
    assert collect_sorted(read_csv(spark, [], ["a"])) == []
    with pytest.raises(ValueError, match="header lacks other"):
        read_csv(spark, str(tmp_path), ["other"])


def test_flags_malformed_records_and_fails_when_unclosed_quote_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cut.csv").write_text('a,b\n1,2,3\n4,5\n6,"cut\noff\n' + "7,8\n" * 50)
    result_df = read_csv(spark, str(tmp_path), ["a"])
    assert collect_sorted(result_df, "a", "is_broken") == [
        ("1", True),
        ("4", False),
        ("6", True),
    ]
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    with pytest.raises(Exception, match="stray quote"):
        read_csv(spark, str(tmp_path), ["a"]).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_well_formed_records_are_parsed_without_field_regex(
    spark, tmp_path, monkeypatch, ending
):
    monkeypatch.setattr(csv_records, "_FIELD", "'(matches nothing)'")
    rng = random.Random(7)
    records = [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    with (tmp_path / "regular.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([["a", "b", "c"], *records])
    result_df = read_csv(
        session_with_split_size(spark, 2**27), str(tmp_path), ["a", "b", "c"]
    )
    assert collect_sorted(result_df, "record_no", "is_broken", "a", "b", "c") == [
        (record_no, False, *(field or None for field in record))
        for record_no, record in enumerate(records, 1)
    ]


def test_replaces_invalid_utf8_in_well_formed_and_irregular_records(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b'a,b\ncaf\xe9,"x"\ncaf\xe9,6"\n')
    result_df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert collect_sorted(result_df, "hex(a)", "b") == [
        ("636166EFBFBD", '6"'),
        ("636166EFBFBD", "x"),
    ]
