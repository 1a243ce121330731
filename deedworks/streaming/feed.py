"""Streaming jobs that ingest deal files and close listings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedworks.changes.closings import build_closings, get_latest_closings
from deedworks.functions.expressions import extend
from deedworks.operators.keyed import update_rows
from deedworks.plans.load import Roles, ledger_entry, write_batch
from deedworks.plans.summaries import summary
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.deal_files import read_deal_files
from deedworks.sources.layout import Layout
from deedworks.sources.store import Store
from deedworks.sources.tables import Tables
from deedworks.streaming.io import Batch, write_to_store


def load_arriving_files(
    files: DataFrame,
    store: Store,
    load_date: date = BUSINESS_DATE,
    every: str | None = None,
    roles: Roles = "first",
) -> StreamingQuery:
    """Merge each batch of ``stream_deal_files`` into the sixteen tables, the quarantine and the ledger.

    If files arrive in ``row_seq`` order, the result matches a single batch load, except for generated IDs.
    """

    def process_batch(batch: Batch) -> dict:
        feed = read_deal_files(
            store.spark,
            [file.path for file in batch.rows.collect()],
            keep_malformed=True,
        )
        changes = write_batch(batch.draft, batch.stage, feed, load_date, roles=roles)
        return ledger_entry(batch.draft, changes, "stream", load_date) | summary(
            changes.rows_read, changes.rows_loaded
        )

    return write_to_store(files, store, "feed_load", process_batch, every)


def close_listings(
    deals: DataFrame,
    tables: Tables,
    store: Store,
    today: date = BUSINESS_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a copy of ``listings`` in the store, marking them sold or rented as completed deals arrive.

    The copy adds a ``closings`` count and the ID of the closing deal in ``closed_by``. The deal with the
    highest ID takes precedence, so the result is independent of arrival order.
    """

    def process_batch(batch: Batch) -> dict:
        draft = batch.draft
        new_closings = build_closings(batch.rows)
        if "listings" not in draft:
            initial_listings = extend(
                tables["listings"], closings="0L", closed_by="CAST(NULL AS BIGINT)"
            )
            draft.overwrite("listings", initial_listings, Layout("property_id"))
        metric_exprs = {"closings": "coalesce(sum(closings), 0)"}
        affected_listings, metrics_before = batch.stage.keep_with(
            draft.rows_for("listings", new_closings.select("property_id")),
            **metric_exprs
        )
        previous_closings = affected_listings.filter("closings > 0").selectExpr(
            *new_closings.columns
        )
        closed_listings = update_rows(
            affected_listings,
            get_latest_closings(previous_closings.unionByName(new_closings), today),
            "property_id",
            "inner",
        )
        metrics_after = draft.upsert(
            "listings", closed_listings, ["property_id"], **metric_exprs
        )
        return batch.summary(metrics_after["closings"] - metrics_before["closings"])

    return write_to_store(deals, store, "close_listings", process_batch, every)
