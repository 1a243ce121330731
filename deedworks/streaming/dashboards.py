"""Streaming aggregations for live dashboards.

Late rows are never dropped: they update the day or month they belong to. No watermark is needed,
because the aggregates grow with the number of time periods rather than the number of input rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.functions.rounding import money_sum
from deedworks.sources.store import DraftVersion, Store
from deedworks.sources.tables import Tables
from deedworks.streaming.io import Batch, Lookup, with_source_counts, write_to_store
from deedworks.streaming.transitions import deduplicate_updates


def _merge_totals(
    draft: DraftVersion, table: str, rows: DataFrame, key: list[str], **sums: str
) -> None:
    """Merge rows into an aggregate table, which is small enough to overwrite in full."""
    if table in draft:
        rows = rows.unionByName(draft[table])
    draft.overwrite(table, rows.groupBy(*key).agg(*to_aliased_columns(**sums)))


def count_daily_updates(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_status_counts``: total and late (over 24 hours) updates per change date, entity type and status."""
    group_exprs = {
        "change_day": "CAST(changed_at AS DATE)",
        "entity": "IF(transaction_id IS NULL, 'lead', 'deal')",
        "new_status": "new_status",
    }

    def process_batch(batch: Batch) -> dict:
        late_flag = "IF(received_at > changed_at + INTERVAL 24 HOURS, 1L, 0L)"
        rows = project(batch.rows, **group_exprs, updates="1L", late_updates=late_flag)
        sums = {column: f"sum({column})" for column in ("updates", "late_updates")}
        _merge_totals(
            batch.draft, "daily_status_counts", rows, list(group_exprs), **sums
        )
        return batch.summary(rows.count())

    return write_to_store(
        with_source_counts(deduplicate_updates(log), log),
        store,
        "daily_status_counts",
        process_batch,
        every,
    )


def count_weekly_inquiries(
    leads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``inquiries_by_channel``: lead counts per source in seven-day sliding windows starting each midnight."""
    counts = (
        leads.groupBy(F.window("created_at", "7 days", "1 day"), "lead_source")
        .agg(
            *to_aliased_columns(
                inquiries="count(*)",
                listing_inquiries="count(property_id)",
                converted="count_if(lead_status = 'converted')",
            )
        )
        .selectExpr("CAST(window.start AS DATE) AS window_start", "* EXCEPT (window)")
    )

    def process_batch(batch: Batch) -> dict:
        batch.draft.upsert(
            "inquiries_by_channel", batch.rows, ["window_start", "lead_source"]
        )
        return batch.summary(batch.rows_usable)

    stream = with_source_counts(counts, leads, usable="created_at IS NOT NULL")
    return write_to_store(
        stream, store, "inquiries_by_channel", process_batch, every, "update"
    )


def total_rent_by_office(
    payments: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rent_by_office``: rent recorded and collected per office and month, for payments on known leases.

    The lease-to-office lookup is computed once and stored bucketed by lease. Payments are pre-aggregated per lease
    and month before the lookup, so hot keys do not skew the join.
    """
    listings = project(tables["listings"], "property_id", office_id="listing_office_id")
    lease_offices = (
        tables["leases"]
        .join(listings, "property_id", "left")
        .select("lease_id", "office_id")
    )
    lease_offices = Lookup.of(
        "lease_offices", lease_offices, tables, "leases", "listings"
    )
    sums = {"payments": "sum(payments)"} | {
        column: money_sum(column) for column in ("rental_income", "collected")
    }

    def process_batch(batch: Batch) -> dict:
        rent_payments = project(
            batch.rows.filter("payment_type = 'rent'"),
            "lease_id",
            month="trunc(payment_date, 'month')",
            payments="1L",
            rental_income="amount",
            collected="IF(status = 'completed', amount, NULL)",
        )
        lease_totals = rent_payments.groupBy("lease_id", "month").agg(
            *to_aliased_columns(**sums)
        )
        office_rents = lease_totals.join(
            lease_offices.rows_for(batch.draft, rent_payments.select("lease_id")),
            "lease_id",
        ).drop("lease_id")
        office_rents, metrics = batch.stage.keep_with(
            office_rents, payments="coalesce(sum(payments), 0)"
        )
        _merge_totals(
            batch.draft, "rent_by_office", office_rents, ["office_id", "month"], **sums
        )
        return batch.summary(metrics["payments"])

    return write_to_store(payments, store, "rent_by_office", process_batch, every)
