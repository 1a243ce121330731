"""Check the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from deedworks.catalog import JOB_GROUPS, JOBS
from deedworks.operators.identity import Mention, get_or_create
from deedworks.operators.keyed import (
    first_row_per_key,
    skew_join,
    regroup_after_skew_join,
)
from deedworks.plans.imports import flatten_exports
from deedworks.session import overridden
from deedworks.sources.tables import ExportFolder
from tests.support import run_concurrently

ANALYSES = [
    job.__name__
    for group in (
        "Client reports",
        "Management reports",
        "Further analyses",
        "Derive one table from the feed",
    )
    for job in JOB_GROUPS[group]
]

# These jobs use unpartitioned windows over small results: five agents, one row per office, one row per month.
SMALL_GLOBAL_WINDOWS = {
    "top_agents_by_commission",
    "office_closing_rank",
    "monthly_revenue_growth",
}


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def results(cluster, tiny_dir):
    return run_concurrently(lambda name: JOBS[name](cluster, tiny_dir), ANALYSES)


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_cross_join_python_udf_or_large_global_window(
    results, name, capsys
):
    plan = get_query_plan(results[name].result(), capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    unpartitioned_window = re.search(
        r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plan
    )
    assert bool(unpartitioned_window) == (name in SMALL_GLOBAL_WINDOWS)


def test_status_and_date_filters_are_pushed_down(results, capsys):
    plan = get_query_plan(results["best_quarter_to_sell"].result(), capsys)
    assert "EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(closing_date,2023-10-01)" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "build_property_features",
            "row_seq:bigint,mls_listing_number:string,property_features_list:string",
        ),
        (
            "top_agents_by_commission",
            "listing_agent_id:bigint,commission:struct<total_amount:decimal(10,2),created_at:timestamp_ntz>",
        ),
    ],
)
def test_unused_columns_are_pruned(results, name, columns, capsys):
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(
        results[name].result(), capsys
    )


@pytest.fixture
def crowded(cluster):
    """Return a DataFrame where a third of the rows share one key. IDs are hashed so compression cannot hide the skew."""
    return cluster.range(0, 60_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_first_row_per_key_applies_partial_limit_before_shuffle(crowded, capsys):
    assert "row_number(), 1, Partial" in get_query_plan(
        first_row_per_key(crowded, ["key"], ["id"]), capsys
    )


def test_skew_join_splits_hot_key_even_when_followed_by_aggregation(
    cluster, crowded, capsys
):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(cluster, scaled_down_conf):
        joined_df = skew_join(crowded, crowded.groupBy("key").count(), "key")
        hot_keys_df = regroup_after_skew_join(
            joined_df, ["key"], total="sum(count)", lowest="min(id)"
        ).where("total > 1")
        assert [(row.key, row.total) for row in hot_keys_df.collect()] == [
            (0, 20_000**2)
        ]
    assert "skew=true" in get_query_plan(hot_keys_df, capsys)


def test_rows_are_not_shuffled_by_low_cardinality_key(cluster, capsys):
    df = cluster.range(100).selectExpr(
        "id AS row_seq", "string(id % 3) AS office", "string(id) AS home"
    )
    references = {
        "office_id": Mention("offices", "office", few=True),
        "home_id": Mention("homes", "home"),
    }
    plan = get_query_plan(get_or_create(df, references, {}, {}), capsys)
    assert "BroadcastHashJoin LeftOuter" in plan
    assert re.search(r"NOT \(kind#\d+ = 0\)", plan)
    assert "hashpartitioning(office" not in plan


def test_listings_are_not_shuffled_by_property_type(spark, tiny_dir, capsys):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan = get_query_plan(
            flatten_exports(ExportFolder(spark, tiny_dir))["properties"], capsys
        )
    assert "hashpartitioning" not in plan


def test_commission_ledger_does_not_rescan_raw_feed(results):
    assert not [
        path
        for path in results["build_commission_ledger"].result().inputFiles()
        if "deal_feed" in path
    ]
