"""End-to-end daily pipeline for one store: import the exports, load the feed, apply updates and publish reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently, repartition_to_cores
from deedworks.functions.expressions import literal, project
from deedworks.functions.rounding import money_sum
from deedworks.operators.keyed import union_all, union_padded
from deedworks.plans.imports import import_exports
from deedworks.plans.load import load_feed
from deedworks.plans.publish import CLIENT_REPORTS, MANAGEMENT_REPORTS, refresh_reports
from deedworks.plans.update import UNKNOWN_UPDATES, update_store
from deedworks.reports.clients import lead_funnel_by_source
from deedworks.reports.market import best_quarter_to_sell, monthly_revenue_growth
from deedworks.schema import TABLES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.files import resolve_target
from deedworks.sources.scratch import keep, staging
from deedworks.sources.store import Snapshot, Store
from deedworks.sources.tables import ExportFolder


def compute_key_metrics(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return one row of summary metrics for a snapshot, computed from its tables and three of its reports."""
    spark = snapshot.store.spark
    metric_inputs = [
        project(
            snapshot["transactions"].filter("status = 'completed'"),
            "transaction_amount",
        ),
        project(snapshot["clients"], "client_id", update_id="CAST(NULL AS BIGINT)"),
        snapshot["commissions"].select("commission_id"),
        best_quarter_to_sell(spark, snapshot, as_of=as_of).select("total_sales"),
        monthly_revenue_growth(spark, snapshot, as_of=as_of).select("total_revenue"),
        lead_funnel_by_source(spark, snapshot, as_of=as_of).select("converted"),
    ]
    if UNKNOWN_UPDATES in snapshot:
        metric_inputs.append(snapshot[UNKNOWN_UPDATES].select("update_id"))
    return project(
        union_padded(*metric_inputs),
        completed_deals="count(transaction_amount)",
        completed_amount=money_sum("transaction_amount"),
        clients="count(client_id)",
        commissions="count(commission_id)",
        unknown_updates="count(update_id)",
        reported_sales="coalesce(sum(total_sales), 0)",
        reported_revenue=money_sum("total_revenue"),
        reported_conversions="coalesce(sum(converted), 0)",
    )


def load_update_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load a folder's exports, feed and change log into ``<target>/store``, and publish all reports from that store.

    Reports are written to ``<target>/reports``. Returns the result of ``compute_key_metrics`` after the load, after
    applying the change log, and after reapplying the same log, which demonstrates that updates are idempotent.
    """
    target = resolve_target(spark, target)
    exports = ExportFolder(spark, data_dir)
    store = Store(spark, f"{target}/store")
    imported_snapshot = import_exports(exports, store, today)
    snapshots = {
        "loaded": load_feed(
            store, repartition_to_cores(exports["deal_feed"]), today, data_dir
        )
    }
    for stage in ("updated", "repeated"):
        snapshots[stage] = update_store(
            store, exports["status_updates"], today, written_for=imported_snapshot
        )
    with staging(spark) as staging_area:
        final_snapshot = store.snapshot().with_copies(staging_area, TABLES)
        refresh_reports(
            spark,
            final_snapshot,
            CLIENT_REPORTS + MANAGEMENT_REPORTS,
            f"{target}/reports",
            today,
        )
        snapshots = {
            stage: replace(snapshot, copies=final_snapshot.copies)
            for stage, snapshot in snapshots.items()
        }
        metrics = map_concurrently(
            spark, lambda stage: compute_key_metrics(snapshots[stage], today), snapshots
        )
        return keep(
            union_all(
                df.selectExpr(f"{literal(stage)} AS stage", "*")
                for stage, df in metrics.items()
            )
        )
