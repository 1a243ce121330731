"""Streaming jobs that consume the status change log.

Each update is applied once, in arrival order. An update whose change is older than the last one applied is stale
and is skipped. Files must arrive in ``received_at`` order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedworks.changes.effects import (
    build_clients_from_leads,
    build_commissions,
    get_first_transitions,
    select_new_clients,
)
from deedworks.changes.history import ENTITY_KEY, replay_by_arrival_time, transitions_to
from deedworks.concurrency import run_concurrently
from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.operators.keyed import union_padded
from deedworks.plans.update import UPDATE_JOB, write_updates
from deedworks.schema import PRICE_TYPE
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.layout import Layout
from deedworks.sources.store import Snapshot, Store
from deedworks.sources.tables import Tables
from deedworks.streaming.io import Batch, Lookup, write_to_store
from deedworks.streaming.transitions import split_batch, updates_with_states

# Maps each per-entity count column to the predicate a replayed update must match.
_COUNT_CONDITIONS = {
    "applied": "NOT stale",
    "stale": "stale",
    "transitions": "NOT stale AND NOT is_first AND NOT (old_status <=> new_status)",
}
_MILESTONES_TABLE = "deal_milestones"


def _count_applied_updates(history: DataFrame) -> int:
    return history.filter("NOT stale").select("update_id").distinct().count()


def track_status(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each deal's and lead's latest status into ``current_status`` and append counts to ``status_tallies``.

    The job never reads either table, so the cost of a batch does not grow with the number of earlier batches.
    """

    def process_batch(batch: Batch) -> dict:
        history = batch.stage.keep(
            replay_by_arrival_time(*split_batch(batch), with_amount=False)
        )
        latest_aggs = to_aliased_columns(
            status="max_by(new_status, step)", changed_at="max(changed_at)"
        )
        latest_statuses = (
            history.filter("NOT stale").groupBy(*ENTITY_KEY).agg(*latest_aggs)
        )
        count_aggs = to_aliased_columns(
            **{
                name: f"count_if({condition})"
                for name, condition in _COUNT_CONDITIONS.items()
            }
        )
        applied_count, *_ = run_concurrently(
            store.spark,
            lambda: _count_applied_updates(history),
            lambda: batch.draft.upsert("current_status", latest_statuses, ENTITY_KEY),
            lambda: batch.draft.append(
                "status_tallies", history.groupBy(*ENTITY_KEY).agg(*count_aggs)
            ),
        )
        return batch.summary(applied_count)

    return write_to_store(
        updates_with_states(log, "deal", "lead"),
        store,
        "current_status",
        process_batch,
        every,
    )


def tracked_status(snapshot: Snapshot) -> DataFrame:
    """Return each entity's current status with its counts of applied updates, stale updates and status transitions."""
    totals = (
        snapshot["status_tallies"]
        .groupBy(*ENTITY_KEY)
        .agg(
            *to_aliased_columns(**{name: f"sum({name})" for name in _COUNT_CONDITIONS})
        )
    )
    return snapshot["current_status"].join(totals, ENTITY_KEY)


def book_commissions(
    log: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to ``booked_commissions`` when a deal without a commission first transitions to completed.

    ``deal_milestones`` records the batches in which a deal was priced or completed; it is read only for completions.
    """
    deal_columns = (
        "transaction_id",
        "status",
        "transaction_amount",
        "listing_agent_id",
        "selling_agent_id",
    )
    unbooked_deals = Lookup.of(
        "unbooked_deals",
        tables["deals"].filter("commission IS NULL").select(*deal_columns),
        tables,
        "deals",
    )
    rate_lookup = Lookup.of(
        "agent_rates",
        tables["employees"].select("employee_id", "commission_rate"),
        tables,
        "employees",
    )
    milestone_schema = (
        f"entity_id bigint, version bigint, amount {PRICE_TYPE}, completed boolean"
    )

    def process_batch(batch: Batch) -> dict:
        (updates, states), draft, materialize = (
            split_batch(batch),
            batch.draft,
            batch.stage.keep,
        )
        deals = materialize(
            extend(
                unbooked_deals.rows_for(draft, updates.select("entity_id")),
                entity_id="transaction_id",
            )
        )
        initial_states = union_padded(
            states, project(deals, "'deal' AS entity", "entity_id", "status")
        )
        history = materialize(
            replay_by_arrival_time(updates, initial_states, with_amount=True).filter(
                "NOT stale"
            )
        )
        completions = materialize(
            get_first_transitions(history, "deal", "completed", "amount").join(
                deals, "entity_id"
            )
        )

        draft.declare(_MILESTONES_TABLE, milestone_schema, Layout("entity_id"))
        prior_milestones = draft.rows_for(
            _MILESTONES_TABLE, completions.select("entity_id")
        ).groupBy("entity_id")
        prior_milestones = prior_milestones.agg(
            *to_aliased_columns(
                was="max_by(amount, IF(amount IS NULL, NULL, version))",
                again="max(completed)",
            )
        )
        first_completions = completions.join(
            prior_milestones, "entity_id", "left"
        ).filter("again IS NOT TRUE")
        first_completions = project(
            first_completions,
            "entity_id",
            "update_id",
            amount="coalesce(amount, was, transaction_amount)",
        )
        agent_rates = rate_lookup.rows_for(
            draft,
            completions.selectExpr(
                "explode(array(listing_agent_id, selling_agent_id))"
            ),
        )
        new_milestones = history.groupBy("entity_id").agg(
            *to_aliased_columns(
                version=f"{draft.version}L",
                amount="max_by(amount, step)",
                completed=f"count_if({transitions_to('completed')}) > 0",
            )
        )
        applied_count, *_ = run_concurrently(
            store.spark,
            history.count,
            lambda: draft.append(
                "booked_commissions",
                build_commissions(first_completions, deals, agent_rates),
            ),
            lambda: draft.append(
                _MILESTONES_TABLE,
                new_milestones.filter("completed OR amount IS NOT NULL"),
            ),
        )
        return batch.summary(applied_count)

    return write_to_store(
        updates_with_states(log, "deal"), store, "commissions", process_batch, every
    )


def convert_leads(
    log: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to ``converted_clients`` when a lead transitions to converted and no existing client has its email."""
    lead_columns = (
        "lead_id",
        "lead_status",
        "first_name",
        "last_name",
        "email",
        "phone",
        "assigned_agent_id",
    )
    known_leads = Lookup.of(
        "known_leads", tables["leads"].select(*lead_columns), tables, "leads"
    )
    emails = tables["client_accounts"].select("email").distinct()
    client_emails = Lookup.of("client_emails", emails, tables, "client_accounts")

    def process_batch(batch: Batch) -> dict:
        (updates, states), draft, materialize = (
            split_batch(batch),
            batch.draft,
            batch.stage.keep,
        )
        leads = materialize(known_leads.rows_for(draft, updates.select("entity_id")))
        initial_states = union_padded(
            states,
            project(leads, entity="'lead'", entity_id="lead_id", status="lead_status"),
        )
        history = materialize(
            replay_by_arrival_time(updates, initial_states, with_amount=False).filter(
                "NOT stale"
            )
        )
        candidates = materialize(
            build_clients_from_leads(
                get_first_transitions(history, "lead", "converted", "received_at"),
                "received_at",
                leads,
            )
        )

        draft.declare("converted_clients", candidates.schema, Layout("email"))
        converted_emails = draft.rows_for(
            "converted_clients", candidates.select("email")
        ).select("email")
        existing_emails = client_emails.rows_for(
            draft, candidates.select("email")
        ).union(converted_emails)
        draft.append(
            "converted_clients",
            select_new_clients(candidates, "received_at", existing_emails),
        )
        return batch.summary(history.count())

    return write_to_store(
        updates_with_states(log, "lead"),
        store,
        "lead_conversions",
        process_batch,
        every,
    )


def apply_updates(
    log: DataFrame, store: Store, today: date = BUSINESS_DATE, every: str | None = None
) -> StreamingQuery:
    """Apply streaming updates to the deals and leads of a loaded or imported store, making them visible to all reports.

    Commissions and clients created by a batch are written in the same commit. State is kept in the store's bucketed
    tables rather than Spark's state store, because this job and ``update_store`` must see each other's applied updates.
    """

    def process_batch(batch: Batch) -> dict:
        return batch.summary(
            write_updates(batch.draft, batch.stage, batch.rows, today, live=True)
        )

    return write_to_store(log, store, UPDATE_JOB, process_batch, every)
