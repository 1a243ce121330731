"""Gap detection finds the widest gaps between keys, and filtering out those gaps never drops a key."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from deedworks.operators.gaps import is_outside_gaps, widest_gaps
from tests.support import create_frame, collect_sorted


def test_widest_gaps_match_brute_force_for_numeric_and_string_keys(cluster):
    ids = random.Random(4).sample(range(10**9), 400)
    expected = sorted(
        sorted(pairwise(sorted(ids)), key=lambda pair: pair[0] - pair[1])[:12]
    )
    rows = [(key_id, f"LEASE-TX-{key_id:09d}") for key_id in ids]
    keys_df = create_frame(
        cluster, [*rows, *rows[:1] * 300, (None, None)], "id bigint, code string"
    )
    assert widest_gaps(keys_df.select("id"), 12) == expected
    assert widest_gaps(keys_df.select("code"), 12) == [
        tuple(map(dict(rows).get, pair)) for pair in expected
    ]


def test_gap_filter_excludes_only_values_strictly_inside_gaps(spark):
    gaps = [(2, 9), (9, 10), (10, 14), (20, 22), (30, 49)]
    expected = [
        (value,)
        for value in range(50)
        if not any(lower < value < upper for lower, upper in gaps)
    ]
    assert (
        collect_sorted(spark.range(50).filter(is_outside_gaps(F.col("id"), gaps)))
        == expected
    )


def test_gap_filter_keeps_edge_case_keys(compiling):
    spark = compiling()
    string_keys = [
        "",
        " ",
        "\x00",
        "a",
        "a" * 5000,
        "a" * 5000 + "b",
        "é",
        "￿",
        "🏠",
        "${env:HOME}'\\",
    ]
    for values, sql_type in (
        (string_keys, "string"),
        ([-(2**63), 0, 2**63 - 1], "bigint"),
        ([7], "int"),
        ([], "int"),
    ):
        keys_df = create_frame(spark, zip(values), f"later {sql_type}")
        gaps = widest_gaps(keys_df)
        assert gaps == list(pairwise(sorted(values)))
        assert collect_sorted(
            keys_df.filter(is_outside_gaps(F.col("later"), gaps))
        ) == collect_sorted(keys_df)
