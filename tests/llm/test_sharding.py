"""Tests for rendezvous hashing properties and contiguous slot assignment."""

from collections import Counter
from math import log

import pytest
from xxhash import xxh64_intdigest

from deedworks.llm.sharding import (
    assign_shards,
    plan_shard_moves,
    compute_shard,
    write_shards,
)
from tests.llm.texts import CLASHING_COLUMNS, EDGE_CASE_TEXTS, documents_frame
from tests.support import sort_rows, collect_sorted

NUM_RECORDS = 40_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def test_assigns_each_key_to_shard_with_lowest_score(spark):
    weights = {3: 1, 10: 2.5, 11: 6.5}

    def compute_score(key: int, shard: int) -> float:
        # Spark hashes the first argument with seed 42 and uses the running hash as the seed for each later argument.
        hashed = xxh64_intdigest(
            shard.to_bytes(4, "little"), xxh64_intdigest(str(key).encode(), 42)
        )
        return -log((hashed + 0.5) / 2**64) / weights[shard]

    assigned_df = spark.range(-500, 500).select("id", compute_shard("id", weights))
    assert collect_sorted(assigned_df) == [
        (key, min(weights, key=lambda shard: compute_score(key, shard)))
        for key in range(-500, 500)
    ]


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = dict(
        records.groupBy(compute_shard("doc_id", {3: 1, 10: 2.5, 11: 6.5}))
        .count()
        .collect()
    )
    assert sizes == pytest.approx(
        {3: 0.1 * NUM_RECORDS, 10: 0.25 * NUM_RECORDS, 11: 0.65 * NUM_RECORDS}, rel=0.05
    )


def test_adding_shard_moves_records_from_every_shard_to_new_shard_only(records):
    moves = Counter(
        collect_sorted(plan_shard_moves(records, 16, 17), "from_shard", "to_shard")
    )
    assert set(moves) == {(shard, 16) for shard in range(16)}
    assert moves.total() == pytest.approx(NUM_RECORDS / 17, rel=0.08)


def test_records_move_only_from_removed_or_downweighted_shard(records):
    assert set(
        collect_sorted(plan_shard_moves(records, 3, {0: 1, 2: 1}), "from_shard")
    ) == {(1,)}
    assert set(
        collect_sorted(plan_shard_moves(records, 3, {0: 0.5, 1: 1, 2: 1}), "from_shard")
    ) == {(0,)}


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_type(records):
    assignments = collect_sorted(assign_shards(records, 5), "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]
    int_key_df = records.repartition(3).selectExpr("int(doc_id) AS doc_id")
    assert (
        collect_sorted(assign_shards(int_key_df, 5), "shard", "slot", "doc_id")
        == assignments
    )


@pytest.mark.parametrize("spread_by", [[], ["text"]])
def test_preserves_edge_case_rows(spark, spread_by):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "again"),
        (1, "again"),
        (None, "a"),
        (None, "b"),
    ]
    docs = documents_frame(spark, rows).selectExpr(
        "*", "'old' AS shard", "map(1, 2) AS record", "0 AS draw"
    )
    assigned_df = assign_shards(docs, 2, spread_by=spread_by)
    assert collect_sorted(
        assigned_df, "doc_id", "text", *CLASHING_COLUMNS
    ) == sort_rows((*row, *CLASHING_COLUMNS) for row in rows)
    assert len(set(collect_sorted(assigned_df, "shard", "slot"))) == len(rows)
    assert len(set(collect_sorted(assigned_df, "doc_id", "shard"))) == len(dict(rows))


def test_write_shards_returns_row_count_per_shard(spark, records, tmp_path):
    sizes = dict(write_shards(records, str(tmp_path / "out"), 3).collect())
    assert sizes == {
        shard: spark.read.parquet(str(tmp_path / "out" / f"shard={shard}")).count()
        for shard in range(3)
    }
    assert sum(sizes.values()) == NUM_RECORDS
    assert (
        collect_sorted(write_shards(records.limit(0), str(tmp_path / "none"), 3)) == []
    )


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("inf")}])
def test_rejects_invalid_shard_layouts(shards):
    with pytest.raises(ValueError, match="at least one shard"):
        compute_shard("doc_id", shards)
