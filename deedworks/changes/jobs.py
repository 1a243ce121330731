"""Batch jobs over the change log. Updates are applied in ``changed_at`` order, regardless of arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.changes.effects import (
    build_clients_from_leads,
    build_commissions,
    get_first_transitions,
    select_new_clients,
)
from deedworks.changes.history import (
    ENTITY_KEY,
    replay_by_event_time,
    get_entity_states,
    unknown_updates,
)
from deedworks.concurrency import run_concurrently
from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.operators.identity import get_max_id
from deedworks.operators.keyed import update_rows
from deedworks.operators.ordering import number_rows
from deedworks.rules import nest_commissions
from deedworks.schema import EXPORTS
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import checkpoint
from deedworks.sources.tables import ExportFolder, Tables, output_folder


def _replay_history(tables: Tables, *entity_types: str) -> DataFrame:
    return replay_by_event_time(tables["status_updates"], tables, *entity_types)


def _derive_commissions(history: DataFrame, tables: Tables) -> DataFrame:
    completions = get_first_transitions(history, "deal", "completed", "amount")
    return build_commissions(
        completions, tables["deals"].filter("commission IS NULL"), tables["employees"]
    )


def _derive_clients(history: DataFrame, tables: Tables) -> DataFrame:
    candidates = build_clients_from_leads(
        get_first_transitions(history, "lead", "converted", "changed_at"),
        "changed_at",
        tables["leads"],
    )
    return select_new_clients(candidates, "changed_at", tables["client_accounts"])


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that change the status of a stored deal or lead, with the old and new status."""
    history = _replay_history(ExportFolder(spark, data_dir), "deal", "lead")
    transitions = history.filter("is_stored AND NOT (old_status <=> new_status)")
    return project(
        transitions,
        "entity",
        "update_id",
        "entity_id",
        "changed_at",
        "old_status",
        "new_status",
    )


def commission_on_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission for each deal without one, as of its first transition to completed."""
    tables = ExportFolder(spark, data_dir)
    return _derive_commissions(_replay_history(tables, "deal"), tables).drop(
        "listing_agent_id", "selling_agent_id"
    )


def convert_leads_to_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clients from converted leads, one per email that does not belong to an existing client."""
    tables = ExportFolder(spark, data_dir)
    return _derive_clients(_replay_history(tables, "lead"), tables).drop(
        "update_id", "changed_at"
    )


def apply_status_updates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Merge the change log into deals and leads, and create the resulting commissions and clients.

    Writes ``deals``, ``leads``, ``client_accounts`` and ``unknown_updates``. Listings are not modified,
    since only deal inserts close them. Returns every deal and lead with its update count, its
    final status and amount, and whether it produced a commission or a client.
    """
    tables = ExportFolder(spark, data_dir)
    accounts = tables["client_accounts"]
    history = checkpoint(_replay_history(tables, "deal", "lead"))
    final_state_exprs = {
        "status": "max_by(new_status, step)",
        "amount": "max_by(IF(entity = 'deal', amount, NULL), step)",
    }
    final_states, commissions, clients = run_concurrently(
        spark,
        lambda: checkpoint(
            history.groupBy(*ENTITY_KEY).agg(
                *to_aliased_columns(updates="count(*)", **final_state_exprs)
            )
        ),
        lambda: checkpoint(_derive_commissions(history, tables)),
        lambda: number_rows(
            _derive_clients(history, tables),
            ["changed_at", "update_id"],
            "client_id",
            get_max_id(accounts),
        ),
    )
    deal_updates = final_states.filter("entity = 'deal'")
    deal_updates = project(
        deal_updates, "status", transaction_id="entity_id", transaction_amount="amount"
    )
    lead_updates = project(
        final_states.filter("entity = 'lead'"),
        lead_id="entity_id",
        lead_status="status",
    )
    deals = update_rows(tables["deals"], deal_updates, "transaction_id")
    entity_states = get_entity_states(tables, "deal", "lead")
    output_folder(spark, target).write_all(
        {
            "deals": update_rows(
                deals, nest_commissions(commissions, today), "transaction_id"
            ),
            "leads": update_rows(tables["leads"], lead_updates, "lead_id"),
            "client_accounts": accounts.unionByName(
                EXPORTS["client_accounts"].conform(clients, today)
            ),
            "unknown_updates": unknown_updates(tables["status_updates"], entity_states),
        }
    )

    derived_record_flags = project(
        commissions, entity="'deal'", entity_id="transaction_id", caused="true"
    ).unionByName(project(clients, entity="'lead'", entity_id="lead_id", caused="true"))
    initial_states = entity_states.toDF(*ENTITY_KEY, "stored_status", "stored_amount")
    return project(
        initial_states.join(final_states, ENTITY_KEY, "left").join(
            derived_record_flags, ENTITY_KEY, "left"
        ),
        *ENTITY_KEY,
        updates="coalesce(updates, 0)",
        status="IF(updates IS NULL, stored_status, status)",
        amount="coalesce(amount, stored_amount)",
        caused_record="caused IS TRUE",
    )
