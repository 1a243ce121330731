"""Tests that the cost of a batch, delete or report scales with the data it touches, not with the store size."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from deedworks.functions.expressions import project
from deedworks.plain_sql import load_plain_sql
from deedworks.plans.imports import import_exports
from deedworks.plans.maintain import apply_delivery
from deedworks.reports.market import best_quarter_to_sell, monthly_revenue_growth
from deedworks.schema import DEAL_FEED, STATUS_UPDATES
from deedworks.sources import layout
from deedworks.sources.layout import BUCKETS_SETTING, Layout
from deedworks.sources.store import Store
from deedworks.sources.tables import ExportFolder
from tests.support import (
    VALID_FEED_ROW,
    assert_matches_sql,
    create_frame,
    collect_sorted,
    table_frame,
)
from tests.tasks import task_log

TODAY = date(2025, 10, 1)
BATCH_SIZE = 10_000


def make_feed_and_updates(keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build feed rows and status updates for the ``filled_store`` rows with the given ids."""
    overrides = {
        "transaction_id": "'TX-' || id",
        "mls_listing_number": "'ML' || id",
        "row_seq": "id",
    }
    overrides["client_contact_details"] = "id || '@clients.example | 1'"
    feed_df = project(
        keys_df,
        **{field: f"'{value}'" for field, value in VALID_FEED_ROW.items()} | overrides,
    )
    id_exprs = dict.fromkeys(("update_id", "transaction_id", "lead_id"), "id")
    timestamp_exprs = dict.fromkeys(("changed_at", "received_at"), "'2025-10-02'")
    updates_df = project(
        keys_df,
        **id_exprs,
        **timestamp_exprs,
        new_status="IF(hash(id) > 0, 'completed', 'converted')",
    )
    return DEAL_FEED.conform(feed_df, TODAY), STATUS_UPDATES.conform(updates_df, TODAY)


@pytest.fixture(scope="module")
def numbers(cluster, tmp_path_factory):
    """Create a 64-bucket table in a session with automatic broadcast joins disabled."""
    spark = cluster.newSession()
    spark.conf.set(BUCKETS_SETTING, 64)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    draft = Store(spark, str(tmp_path_factory.mktemp("numbers"))).draft()
    draft.overwrite(
        "numbers",
        spark.range(320_000).selectExpr("id", "'n' || id AS name"),
        Layout("name"),
    )
    return draft.commit()


@pytest.mark.parametrize("column", ["name", "id"])
def test_lookup_shuffles_only_keys(numbers, tmp_path, column):
    keys_df = (
        numbers.store.spark.range(0, 320_000, 32)
        .selectExpr("id", "'n' || id AS name")
        .select(column)
    )
    with task_log(numbers.store.spark, tmp_path / "log") as tasks:
        assert len(numbers.rows_for("numbers", keys_df).collect()) == BATCH_SIZE
    assert sum(task.rows_shuffled for task in tasks) < 2.1 * BATCH_SIZE


def test_lookup_above_broadcast_limit_returns_same_rows(numbers, monkeypatch, capsys):
    monkeypatch.setattr(layout, "MAX_BROADCAST_KEY_BYTES", 100)
    result_df = numbers.rows_for("numbers", numbers.store.spark.range(319_996, 320_009))
    assert collect_sorted(result_df) == [(i, f"n{i}") for i in range(319_996, 320_000)]
    result_df.explain()
    (broadcast_join,) = set(re.findall(r"Broadcast\w*Join .*", capsys.readouterr().out))
    assert "_sieve_word" in broadcast_join


def test_lookup_above_broadcast_limit_avoids_full_table_shuffle(
    numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_KEY_BYTES", 100)
    with task_log(numbers.store.spark, tmp_path / "log") as tasks:
        assert (
            len(
                numbers.rows_for(
                    "numbers", numbers.store.spark.range(0, 320_000, 32)
                ).collect()
            )
            == BATCH_SIZE
        )
    assert sum(task.rows_shuffled for task in tasks) < 5 * BATCH_SIZE


def test_skips_key_gap_search_when_full_scan_is_cheaper(numbers):
    spark = numbers.store.spark
    table_df = numbers["numbers"]
    for num_keys, expected_calls in ((3, 1), (300_000, 0)):
        with patch.object(
            layout, "widest_gaps", wraps=layout.widest_gaps
        ) as widest_gaps_spy:
            assert (
                layout.PLAIN_LAYOUT.matching(
                    table_df, spark.range(num_keys), layout.GAPS_FROM_BYTES
                ).count()
                == num_keys
            )
        assert widest_gaps_spy.call_count == expected_calls


def test_skips_bloom_filter_when_keys_are_larger_than_table(
    numbers, monkeypatch, capsys
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_KEY_BYTES", 100)
    result_df = numbers.rows_for("numbers", numbers.store.spark.range(319_996, 900_000))
    assert collect_sorted(result_df) == [(i, f"n{i}") for i in range(319_996, 320_000)]
    result_df.explain()
    assert "_sieve_word" not in capsys.readouterr().out


def test_small_lookup_prunes_buckets(numbers, tmp_path):
    keys_df = create_frame(
        numbers.store.spark, [("n1",), ("n99999",), ("${env:HOME}'\\",)], "name string"
    )
    with task_log(numbers.store.spark, tmp_path / "log") as tasks:
        assert collect_sorted(numbers.rows_for("numbers", keys_df)) == [
            (1, "n1"),
            (99_999, "n99999"),
        ]
    assert sum(task.rows_scanned for task in tasks) < 3.2 * 320_000 / 64


@pytest.mark.parametrize("column", ["code", "id"])
def test_large_table_lookup_skips_pages_between_keys(
    spark, tmp_path, monkeypatch, column
):
    deals_df = spark.range(400_000).selectExpr(
        "id", "format_string('TX-%06d', id) AS code"
    )
    draft = Store(spark, str(tmp_path / "store")).draft()
    draft.overwrite("deals", deals_df, Layout("code"))
    expected_df = deals_df.filter("id IN (3, 123456) OR id >= 399000")

    def count_scanned_rows(threshold_bytes: int) -> int:
        monkeypatch.setattr(layout, "GAPS_FROM_BYTES", threshold_bytes)
        with task_log(spark, tmp_path / str(threshold_bytes)) as tasks:
            assert collect_sorted(draft.rows_for("deals", keys_df)) == expected
        return sum(task.rows_scanned for task in tasks)

    expected = collect_sorted(expected_df)
    table_size = draft.tables["deals"].size
    keys_df = create_frame(spark, expected, "id bigint, code string").select(column)
    # In each bucket, allow one page per isolated key and two for the range of recent keys.
    assert (
        count_scanned_rows(table_size)
        <= 3 * 4 * layout.PAGE_ROWS
        < 400_000
        == count_scanned_rows(table_size + 1)
    )


def test_delivery_deletes_withdrawn_property_without_rewriting_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    unsold = {"offer_amount": None, "property_features_list": "Pool, Gym"}
    withdrawn = unsold | {"mls_listing_number": "ML2", "status_current": "WITHDRAWN"}
    snapshot = apply_delivery(
        store, table_frame(spark, "deal_feed", unsold, withdrawn), 1
    )
    for name, row_count in {
        "properties": 1,
        "property_features": 2,
        "property_media": 2,
    }.items():
        assert (
            collect_sorted(store.snapshot()[name], "property_id") == [(1,)] * row_count
        )
        assert snapshot.notes["table_rows"][name] == row_count
        assert not [
            path
            for path in store.unused_paths()
            if path.startswith(f"{store.root}/{name}/")
        ]


def test_date_reports_prune_month_partitions(spark, awkward_dir, tmp_path, capsys):
    import_exports(ExportFolder(spark, awkward_dir), Store(spark, str(tmp_path)))
    for report, start_months in (
        (best_quarter_to_sell, ["202310"]),
        (monthly_revenue_growth, ["202410", "202410"]),
    ):
        result_df = report(spark, str(tmp_path))
        result_df.explain("formatted")
        assert (
            re.findall(
                r"PartitionFilters: .*in_month#\d+ >= (\d+)", capsys.readouterr().out
            )
            == start_months
        )
        assert (
            min(re.findall(r"in_month=(\d+)", " ".join(result_df.inputFiles())))
            >= start_months[0]
        )
        assert_matches_sql(result_df, load_plain_sql(report.__name__), awkward_dir)
