"""Tests that reading and writing deal files preserves every character. The malformed files are synthetic."""

import csv
from datetime import date

import pytest

from deedworks.feed.parsing import read_feed
from deedworks.schema import DEAL_FEED, FEED_FIELDS
from deedworks.sources.deal_files import (
    MALFORMED,
    read_deal_files,
    read_unnumbered_files,
    write_deal_files,
)
from tests.support import sort_rows, collect_sorted, table_frame

EDGE_CASE_TEXTS = [
    *[
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "\\",
        '\\"',
        "x\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        " ",
        "\t",
    ],
    *[
        "007",
        "null",
        "NULL",
        "\\N",
        "NaN",
        "#note",
        "\x00",
        "Жервак 🏠",
        "\N{BYTE ORDER MARK}x",
        "y" * 200_000,
    ],
]


def write_csv(path, header, *records):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])


@pytest.mark.parametrize("files", [1, 5])
def test_round_trip(spark, awkward_dir, tmp_path, files):
    edge_case_rows = [
        {"row_seq": -index, **dict.fromkeys(FEED_FIELDS, text)}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    feed_df = read_feed(spark, awkward_dir).unionByName(
        table_frame(spark, "deal_feed", *edge_case_rows)
    )
    write_deal_files(feed_df.repartition(files), str(tmp_path))
    expected = sort_rows(
        tuple(None if value == "" else value for value in row)
        for row in feed_df.collect()
    )
    assert len(list(tmp_path.glob("*.csv"))) == files
    assert collect_sorted(read_deal_files(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("endings", [["\r\n"], ["\n"], ["\r\n", "\n"]])
def test_preserves_quoted_line_breaks_with_lf_and_crlf_endings(
    spark, tmp_path, endings
):
    padding = "," * (len(FEED_FIELDS) - 1)
    records = [
        ",".join(DEAL_FEED.columns),
        f'1,2025-01-01,"a\r\nb"{padding}last',
        f'2,2025-01-01,"c\nd"{padding}"e\r"',
    ]
    for index, ending in enumerate(endings):
        (tmp_path / f"day [{index}].csv").write_bytes(
            ending.join([*records, f"3,2025-01-01,f{padding}", ""]).encode()
        )
    actual = collect_sorted(
        read_deal_files(spark, str(tmp_path)),
        "row_seq",
        FEED_FIELDS[0],
        FEED_FIELDS[-1],
    )
    assert actual == sorted(
        [(1, "a\r\nb", "last"), (2, "c\nd", "e\r"), (3, "f", None)] * len(endings)
    )


def test_malformed_records_raise_unless_keep_malformed_is_set(spark, tmp_path):
    values = ["x"] * len(FEED_FIELDS)
    records = [
        [1, "2025-01-01", *values],
        [2, "2025-01-01", "cut short"],
        ["three", "2025-01-01", *values],
    ]
    write_csv(tmp_path / "day.csv", DEAL_FEED.columns, *records)
    with pytest.raises(Exception, match="MALFORMED"):
        read_deal_files(spark, str(tmp_path)).collect()
    rows = read_deal_files(spark, str(tmp_path), keep_malformed=True).collect()
    assert {row.row_seq: row[MALFORMED] is None for row in rows} == {
        1: True,
        2: False,
        None: False,
    }


def test_rejects_reordered_header(spark, tmp_path):
    write_csv(
        tmp_path / "day.csv",
        ["row_seq", "file_date", *reversed(FEED_FIELDS)],
        [1, "2025-01-01", *FEED_FIELDS],
    )
    with pytest.raises(Exception, match="header"):
        read_deal_files(spark, str(tmp_path)).collect()


def test_unnumbered_files_are_read_by_column_name_in_file_order(spark, tmp_path):
    for name in ("b", "a"):
        records = [
            [f"{name}{line} {field}" for field in reversed(FEED_FIELDS)]
            for line in range(3)
        ]
        write_csv(tmp_path / f"{name}.csv", reversed(FEED_FIELDS), *records)
    feed_df = read_unnumbered_files(spark, str(tmp_path), date(2025, 1, 1))
    assert feed_df.columns == [*DEAL_FEED.columns, MALFORMED]
    expected = [f"{name}{line} list_price" for name in "ab" for line in range(3)]
    assert collect_sorted(feed_df, "row_seq", "list_price") == list(
        enumerate(expected, 1)
    )
