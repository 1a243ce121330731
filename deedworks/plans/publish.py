"""Publishing tables and report results for analysts and dashboards.

Both go to a store, so a new run replaces the earlier one in a single step and a reader never meets a mix.
"""

from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import (
    inline_table,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.operators.keyed import row_counts, union_padded
from deedworks.plans.imports import flatten_exports
from deedworks.reports import (
    amenities,
    clients,
    market,
    marketing,
    offices,
    rentals,
    staff,
)
from deedworks.schema import EXPORT_NAMES, REPORTING_DATE_COLUMNS, TABLES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.files import resolve_target
from deedworks.sources.layout import PLAIN_LAYOUT, TABLE_LAYOUTS, Layout
from deedworks.sources.scratch import staging
from deedworks.sources.store import Snapshot, Store
from deedworks.sources.tables import ExportFolder

Report = Callable[..., DataFrame]

CLIENT_REPORTS = (
    amenities.amenities_by_price_band,
    marketing.marketing_effectiveness,
    amenities.amenity_rent_premium,
    rentals.best_rental_agents,
    rentals.tenant_reliability,
    offices.office_performance,
    market.best_quarter_to_sell,
    rentals.lease_term_profile,
    market.monthly_market_activity,
    market.size_value_bands,
    amenities.neighborhood_security_index,
    offices.office_management_rating,
)
MANAGEMENT_REPORTS = (
    staff.top_agents_by_commission,
    market.days_on_market_by_type,
    clients.lead_funnel_by_source,
    amenities.pool_and_garage_listings,
    offices.office_closing_rank,
    market.monthly_revenue_growth,
    clients.buyers_who_also_sell,
    marketing.campaign_roi,
)


def publish_normalized_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
    view_prefix: str = "published_",
) -> DataFrame:
    """Write the exports as fourteen flat, typed tables, and return each one's rows and distinct ids.

    The tables keep their export names. They can be read by name from the store at ``target``, and in this
    session's SQL as ``<view_prefix><name>``.
    """
    draft = Store(spark, resolve_target(spark, target)).draft()
    flat = flatten_exports(ExportFolder(spark, data_dir), tidy=True)

    def publish(model_name: str) -> DataFrame:
        table = TABLES[model_name]
        name = EXPORT_NAMES.get(model_name, model_name)
        rows = table.conform(flat[model_name], today)
        # Nobody looks keys up in published tables, so they get no buckets.
        layout = Layout(month_of=TABLE_LAYOUTS.get(model_name, PLAIN_LAYOUT).month_of)
        if model_name in REPORTING_DATE_COLUMNS and layout == PLAIN_LAYOUT:
            rows = rows.sortWithinPartitions(REPORTING_DATE_COLUMNS[model_name])
        draft.overwrite(name, rows, layout)
        return project(draft[name], table_name=literal(name), id=table.id, weight="1")

    ids = map_concurrently(spark, publish, flat).values()
    published = draft.commit()
    published.create_views(view_prefix)
    # One weightless row per table keeps empty tables in the result.
    names = inline_table(
        spark,
        ((name, 0) for name in published.tables),
        table_name="string",
        weight="int",
    )
    counted = to_aliased_columns(
        row_count="sum(weight)", distinct_ids="count(DISTINCT id)"
    )
    return union_padded(*ids, names).groupBy("table_name").agg(*counted)


def _get_report_store(spark: SparkSession, target: str, as_of: date) -> Store:
    return Store(spark, f"{target}/{as_of.isoformat()}")


def read_published_reports(
    spark: SparkSession, target: str, as_of: date = BUSINESS_DATE
) -> Snapshot:
    """The latest results for a date, readable by report name."""
    return _get_report_store(spark, target, as_of).snapshot()


def refresh_reports(
    spark: SparkSession,
    data_dir: str | Snapshot,
    reports: Sequence[Report],
    target: str | None,
    as_of: date,
) -> DataFrame:
    """Run reports side by side, publish each under ``<target>/<as_of>/<report>``, and count what is read back.

    They replace earlier results of the same reports for that date; other dates and reports stay. Of a store, all read
    the same version.
    """
    draft = _get_report_store(spark, resolve_target(spark, target), as_of).draft()
    by_name = {report.__name__: report for report in reports}

    def publish(name: str, source: str | Snapshot) -> None:
        dated = (
            {"as_of": as_of} if "as_of" in signature(by_name[name]).parameters else {}
        )
        draft.overwrite(name, by_name[name](spark, source, **dated))

    stored = (
        data_dir
        if isinstance(data_dir, Snapshot)
        else Store(spark, str(data_dir)).snapshot()
    )
    with staging(spark) as stage:
        source = stored.with_copies(stage, TABLES) if stored.version else data_dir
        map_concurrently(spark, lambda name: publish(name, source), by_name)
    published = draft.commit()
    counts = row_counts(
        map_concurrently(spark, published.__getitem__, by_name), "report"
    )
    return project(counts, "report", as_of=literal(as_of), row_count="row_count")


def refresh_client_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish the twelve reports that answer clients' questions."""
    return refresh_reports(spark, data_dir, CLIENT_REPORTS, target, as_of)


def refresh_management_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish the eight reports for management."""
    return refresh_reports(spark, data_dir, MANAGEMENT_REPORTS, target, as_of)
