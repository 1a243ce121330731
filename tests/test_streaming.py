"""Tests that streaming results match plain SQL over the full input, regardless of batch boundaries and restarts."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deedworks.functions.expressions import project
from deedworks.plain_sql import expand_sql, load_plain_sql
from deedworks.plans.imports import import_exports
from deedworks.plans.update import update_store
from deedworks.reports.staff import agent_positions
from deedworks.schema import STATUS_UPDATES
from deedworks.session import STATE_STORE_SETTINGS
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.store import Store
from deedworks.sources.tables import ExportFolder
from deedworks.streaming import attribution, dashboards, feed, status
from deedworks.streaming.io import stream_table
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    run_concurrently,
    table_frame,
)
from tests.tasks import task_log

ARRIVAL_ORDER = {"status_updates": ["received_at", "update_id"]}


def replay_in_batches(spark, job, sort_keys_by_table, data_dir, work_dir):
    """Sort each input table, split it into three micro-batches, and restart the streaming job for each batch."""
    store = Store(spark, str(work_dir / "store"))
    for batch_id in range(3):
        for name, sort_keys in sort_keys_by_table.items():
            rows = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(
                [(column, "ascending") for column in sort_keys]
            )
            batch = rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3]
            (work_dir / name).mkdir(exist_ok=True)
            pq.write_table(batch, work_dir / name / f"{batch_id}.parquet")
        job(
            *(
                stream_table(spark, str(work_dir / name), name)
                for name in sort_keys_by_table
            ),
            store=store,
        ).awaitTermination()
        if batch_id == 1:
            # Simulate a crash between the store commit and Spark's checkpoint commit, so the batch is replayed.
            for commit_file in work_dir.glob("store/_progress/*/commits/*1*"):
                commit_file.unlink()
    return store.snapshot()


@pytest.fixture(scope="module")
def stores(cluster, awkward_dir, tmp_path_factory):
    """Run each stream on the edge-case data and return futures of the final snapshots, keyed by output table.

    Inputs whose order must not affect the result are deliberately sorted by an arbitrary column.
    """
    tables = ExportFolder(cluster, awkward_dir)
    stream_specs = {
        "listings": (
            partial(feed.close_listings, tables=tables),
            {"deals": ["offer_amount"]},
        ),
        "current_status": (status.track_status, ARRIVAL_ORDER),
        "booked_commissions": (
            partial(status.book_commissions, tables=tables),
            ARRIVAL_ORDER,
        ),
        "converted_clients": (
            partial(status.convert_leads, tables=tables),
            ARRIVAL_ORDER,
        ),
        "daily_status_counts": (dashboards.count_daily_updates, ARRIVAL_ORDER),
        "inquiries_by_channel": (
            dashboards.count_weekly_inquiries,
            {"leads": ["first_name"]},
        ),
        "rent_by_office": (
            partial(dashboards.total_rent_by_office, tables=tables),
            {"lease_payments": ["amount"]},
        ),
        "campaign_inquiries": (
            attribution.match_inquiries,
            {"campaigns": ["budget"], "leads": ["first_name"]},
        ),
    }
    work_dirs = {table: tmp_path_factory.mktemp(table) for table in stream_specs}
    return run_concurrently(
        lambda table: replay_in_batches(
            cluster, *stream_specs[table], awkward_dir, work_dirs[table]
        ),
        stream_specs,
    )


@pytest.fixture(scope="module")
def streamed(stores):
    def read_table(table):
        snapshot = stores[table].result()
        return (
            status.tracked_status(snapshot)
            if table == "current_status"
            else snapshot[table]
        )

    return read_table


@pytest.mark.parametrize(
    "table",
    [
        "current_status",
        "daily_status_counts",
        "inquiries_by_channel",
        "rent_by_office",
        "campaign_inquiries",
    ],
)
def test_streamed_table_matches_sql(streamed, awkward_dir, table):
    assert_matches_sql(streamed(table), load_plain_sql(table), awkward_dir)


def test_only_closed_listings_change(cluster, streamed, awkward_dir):
    listings_df = streamed("listings")
    closed_df = listings_df.filter("closings > 0")
    columns = (
        "property_id",
        "closings",
        "closed_by",
        "current_status",
        "date_sold",
        "sold_price",
    )
    assert_matches_sql(
        closed_df.select(*columns), load_plain_sql("listing_closings"), awkward_dir
    )
    unchanged_df = ExportFolder(cluster, awkward_dir)["listings"].join(
        closed_df, "property_id", "left_anti"
    )
    assert collect_sorted(
        listings_df.filter("closings = 0"), *unchanged_df.columns
    ) == collect_sorted(unchanged_df)


def test_booked_commissions_match_sql(streamed, awkward_dir):
    statement = "SELECT * FROM ${commission_on_completion applied_updates=updates_as_they_arrived}"
    booked_df = streamed("booked_commissions").drop(
        "listing_agent_id", "selling_agent_id"
    )
    assert_matches_sql(booked_df, expand_sql(statement), awkward_dir)


def test_lead_conversions_match_sql(streamed, awkward_dir):
    statement = "SELECT * FROM ${convert_leads_to_clients applied_updates=updates_as_they_arrived}"
    assert_matches_sql(
        streamed("converted_clients").drop("update_id", "received_at"),
        expand_sql(statement),
        awkward_dir,
    )


def test_state_updates_are_incremental_and_hot_key_is_spread_across_tasks(
    cluster, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    store = Store(cluster, str(tmp_path / "store"))

    def write_updates(start: int, end: int, lead_id_expr: str) -> None:
        timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-03-09 01:00:00')"
        column_exprs = {
            "lead_id": lead_id_expr,
            "new_status": "string(id % 2)",
            "changed_at": timestamp_expr,
            "received_at": timestamp_expr,
        }
        updates_df = project(cluster.range(start, end), update_id="id", **column_exprs)
        STATUS_UPDATES.conform(updates_df, BUSINESS_DATE).write.parquet(
            input_dir, mode="append"
        )

    def run_and_get_state_metrics() -> list[tuple[int, int]]:
        query = status.track_status(
            stream_table(cluster, input_dir, "status_updates"), store
        )
        query.awaitTermination()
        return sorted(
            (state.numRowsTotal, state.numRowsUpdated)
            for state in query.lastProgress.stateOperators
        )

    write_updates(0, 30_000, "IF(id % 100 = 0, id, -1)")
    with task_log(cluster, tmp_path / "busy") as tasks:
        assert run_and_get_state_metrics() == [(301, 301), (30_000, 30_000)]
    assert max(task.rows_fetched for task in tasks) < 15_000
    write_updates(30_000, 30_002, "-1")
    with task_log(cluster, tmp_path / "quiet") as tasks:
        assert run_and_get_state_metrics() == [(301, 1), (30_002, 2)]
    assert sum(task.rows_scanned for task in tasks) < 100
    hot_key_df = status.tracked_status(store.snapshot()).filter("entity_id = -1")
    assert collect_sorted(hot_key_df, "status", "applied", "stale", "transitions") == [
        ("1", 29_702, 0, 29_402)
    ]


def test_status_tracking_works_without_state_store_settings_and_in_dst_gap(
    spark, tmp_path
):
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    for setting in STATE_STORE_SETTINGS:
        session.conf.unset(setting)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    store = Store(session, str(tmp_path / "store"))
    for update_id, time in enumerate(
        ["02:30:00.000002", "02:30:00.000001", "03:10:00"]
    ):
        timestamps = {
            "changed_at": f"TIMESTAMP_NTZ '2025-03-09 {time}'",
            "received_at": "TIMESTAMP_NTZ '2025-04-01'",
        }
        update_df = project(
            session.range(update_id, update_id + 1),
            update_id="id",
            lead_id="1",
            new_status="id",
            **timestamps,
        )
        STATUS_UPDATES.conform(update_df, BUSINESS_DATE).write.parquet(
            input_dir, mode="append"
        )
        status.track_status(
            stream_table(session, input_dir, "status_updates"), store
        ).awaitTermination()
    assert collect_sorted(
        status.tracked_status(store.snapshot()), "status", "applied", "stale"
    ) == [("2", 2, 1)]
    assert not any(session.conf.get(setting, None) for setting in STATE_STORE_SETTINGS)


def test_reports_reflect_streamed_updates_and_their_side_effects(
    spark, awkward_dir, tmp_path
):
    exports = ExportFolder(spark, awkward_dir)
    store = Store(spark, str(tmp_path / "store"))
    import_exports(
        exports, store, names=["deals", "leads", "employees", "client_accounts"]
    )
    assert (
        replay_in_batches(
            spark, status.apply_updates, ARRIVAL_ORDER, awkward_dir, tmp_path
        ).version
        == 4
    )
    update_store(store, exports["status_updates"])
    statement = expand_sql("FROM ${agent_positions agent_work=updated_agent_work}")
    assert_matches_sql(agent_positions(spark, store.root), statement, awkward_dir)


def test_running_stream_picks_up_new_files_and_preserves_session_config(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "store"))
    lead_df = table_frame(spark, "leads", {"created_at": datetime(2025, 3, 9, 2, 30)})
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    lead_df.write.parquet(input_dir)
    query = dashboards.count_weekly_inquiries(
        stream_table(spark, input_dir, "leads"), store, every="200 milliseconds"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        query.processAllAvailable()
        lead_df.write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    windows = collect_sorted(
        store.snapshot()["inquiries_by_channel"], "day(window_start)", "inquiries"
    )
    assert windows == [(day, 2) for day in range(3, 10)]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "store"))
    table_frame(spark, "leads", {}).write.parquet(input_dir)
    draft = store.draft()
    draft.notes["stream_batches"] = {"inquiries_by_channel": 5}
    draft.commit()
    with pytest.raises(StreamingQueryException, match="is behind the tables"):
        dashboards.count_weekly_inquiries(
            stream_table(spark, input_dir, "leads"), store
        ).awaitTermination()
