"""Attribute leads to the campaigns that were active for their listing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import literal, project
from deedworks.operators.intervals import join_days_to_ranges
from deedworks.operators.keyed import union_padded
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.layout import Layout
from deedworks.sources.store import Store
from deedworks.streaming.io import Batch, write_to_store

_CAMPAIGN_COLUMNS = (
    "property_id",
    "campaign_id",
    "campaign_type",
    "first_day",
    "last_day",
)
_LEAD_COLUMNS = ("property_id", "lead_id", "lead_source", "day")


def _join_leads_to_campaigns(
    campaign_rows: DataFrame, lead_rows: DataFrame, today: date
) -> DataFrame:
    campaigns = campaign_rows.filter("campaign_id IS NOT NULL").selectExpr(
        *_CAMPAIGN_COLUMNS
    )
    leads = lead_rows.filter("lead_id IS NOT NULL").selectExpr(*_LEAD_COLUMNS)
    return project(
        join_days_to_ranges(leads, campaigns, "property_id", today),
        "campaign_id",
        "lead_id",
        "campaign_type",
        "lead_source",
        days_after_start="datediff(day, first_day)",
    )


def match_inquiries(
    campaigns: DataFrame,
    leads: DataFrame,
    store: Store,
    today: date = BUSINESS_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Append each lead created during an active campaign for its listing to ``campaign_inquiries``.

    An open-ended campaign runs until ``today``. Either side may arrive arbitrarily late, so no watermark
    could safely evict the state of a stream-stream join. Instead, both streams are persisted in
    ``campaigns_and_leads``, bucketed by listing, and each batch is joined only to the history of its own listings.
    """
    events = union_padded(
        project(
            campaigns,
            *_CAMPAIGN_COLUMNS[:3],
            first_day="start_date",
            last_day=f"coalesce(end_date, {literal(today)})",
        ),
        project(leads, *_LEAD_COLUMNS[:3], day="CAST(created_at AS DATE)"),
    )

    def process_batch(batch: Batch) -> dict:
        draft = batch.draft
        new_rows = batch.rows.filter(
            "property_id IS NOT NULL AND coalesce(day, first_day) IS NOT NULL"
        )
        draft.declare("campaigns_and_leads", new_rows.schema, Layout("property_id"))
        history = batch.stage.keep(
            draft.rows_for("campaigns_and_leads", new_rows.select("property_id"))
        )
        matches = _join_leads_to_campaigns(
            new_rows, history.unionByName(new_rows), today
        ).unionByName(_join_leads_to_campaigns(history, new_rows, today))
        rows_by_table = {"campaign_inquiries": matches, "campaigns_and_leads": new_rows}
        write_metrics = map_concurrently(
            store.spark,
            lambda name: draft.append(name, rows_by_table[name]),
            rows_by_table,
        )
        return batch.summary(write_metrics["campaigns_and_leads"]["rows"])

    return write_to_store(events, store, "campaign_inquiries", process_batch, every)
