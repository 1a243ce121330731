"""Apply change logs to a store, so that loads, updates and reports all share one set of tables.

Logs may overlap in time and arrive out of order. After each log, the store is the same as if all updates so far had
been applied as a single log, except for generated ids: commissions and clients created by earlier logs are corrected
or deleted when an older update arrives late. The streaming job shares all tables with this job, but skips
late-arriving updates instead.
"""

from datetime import date

from pyspark.sql import DataFrame

from deedworks.changes import journal
from deedworks.changes.effects import build_clients_from_leads, build_commissions
from deedworks.changes.history import (
    ENTITY_KEY,
    explode_updates_by_entity,
    get_entity_states,
    unknown_updates,
)
from deedworks.changes.repeats import mark_seen, filter_unseen_updates
from deedworks.concurrency import run_concurrently
from deedworks.functions.expressions import extend, project
from deedworks.integrity.cascade import delete_unreferenced
from deedworks.operators.keyed import (
    first_row_per_key,
    skew_join,
    union_padded,
    update_rows,
)
from deedworks.operators.ordering import number_rows
from deedworks.plans.load import append_records, delete_records
from deedworks.plans.summaries import summary
from deedworks.schema import CLIENTS, COMMISSIONS, LEADS, TRANSACTIONS, Table
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.layout import Layout
from deedworks.sources.scratch import StagingArea, staging
from deedworks.sources.store import DraftVersion, Snapshot, Store

UPDATE_JOB = "updates"
UNKNOWN_UPDATES = "unknown_updates"
# State tables: the candidate client record of each converted lead, and the lead that created the client for each email.
CONVERSIONS = "conversions"
CAUSED_CLIENTS = "caused_clients"


def _append_with_ids(
    draft: DraftVersion,
    table: Table,
    records: DataFrame,
    order_by: list[str],
    today: date,
) -> None:
    last_id = draft.notes["last_ids"].get(table.name, 0)
    append_records(
        draft, table, number_rows(records, order_by, table.id, last_id), today
    )


def _restate_commissions(
    draft: DraftVersion,
    stage: StagingArea,
    final_states: DataFrame,
    deals: DataFrame,
    today: date,
) -> DataFrame:
    """Rebook commissions for deals whose first completion changed, and return the keys of the deals booked."""
    restated = extend(
        final_states.filter("restated AND entity = 'deal'"), transaction_id="entity_id"
    )
    delete_records(
        draft, COMMISSIONS.name, restated.filter("booked").select("transaction_id")
    )
    completions = restated.filter("turn IS NOT NULL")
    agent_ids = deals.selectExpr(
        "explode(array(listing_agent_id, selling_agent_id)) AS employee_id"
    )
    existing_commissions, employees = run_concurrently(
        stage.spark,
        lambda: draft.rows_for(COMMISSIONS.name, completions.select("transaction_id")),
        lambda: stage.keep(
            draft.rows_for("employees", agent_ids).select(
                "employee_id", "commission_rate"
            )
        ),
    )
    unbooked_deals = deals.join(existing_commissions, "transaction_id", "left_anti")
    new_commissions = stage.keep(
        build_commissions(
            completions.select("entity_id", "turn.*"), unbooked_deals, employees
        )
    )
    _append_with_ids(draft, COMMISSIONS, new_commissions, ["transaction_id"], today)
    return project(new_commissions, entity="'deal'", entity_id="transaction_id")


def _restate_clients(
    draft: DraftVersion,
    stage: StagingArea,
    final_states: DataFrame,
    leads: DataFrame,
    today: date,
) -> None:
    """Find the earliest conversion for each email whose conversions changed; create, correct or delete its client."""
    restated = final_states.filter("restated AND entity = 'lead'").select(
        "entity_id", "turn.*"
    )
    conversions = stage.keep(build_clients_from_leads(restated, "counts_from", leads))
    draft.declare(CONVERSIONS, conversions.schema, Layout("email"))
    draft.declare(
        CAUSED_CLIENTS,
        "email string, lead_id bigint, client_id bigint",
        Layout("email"),
    )
    emails = conversions.select("email")
    other_conversions, source_leads, existing_emails = run_concurrently(
        stage.spark,
        lambda: draft.rows_for(CONVERSIONS, emails).join(
            conversions, "lead_id", "left_anti"
        ),
        lambda: draft.rows_for(CAUSED_CLIENTS, emails).withColumnRenamed(
            "lead_id", "holder"
        ),
        lambda: project(
            draft.rows_for(CLIENTS.name, emails), "email", taken="true"
        ).distinct(),
    )
    order_by = ["counts_from NULLS LAST", "update_id", "lead_id"]
    first_conversions = first_row_per_key(
        conversions.unionByName(other_conversions), ["email"], order_by
    )
    action_expr = """CASE
        WHEN client_id IS NULL THEN IF(update_id IS NOT NULL AND taken IS NULL, 'create', NULL)
        WHEN update_id IS NULL THEN 'withdraw'
        WHEN lead_id <> holder AND taken THEN 'correct' END"""
    classified = extend(
        first_conversions.join(source_leads, "email", "left").join(
            existing_emails, "email", "left"
        ),
        action=action_expr,
    )
    counts = {
        action: f"count_if(action = '{action}')" for action in ("withdraw", "correct")
    }
    classified, counts = stage.keep_with(classified, **counts)
    inserts, deletes, corrections = (
        classified.filter(f"action = '{action}'")
        for action in ("create", "withdraw", "correct")
    )
    last_id = draft.notes["last_ids"].get(CLIENTS.name, 0)
    inserts = number_rows(
        inserts.drop(CLIENTS.id), ["counts_from", "update_id"], CLIENTS.id, last_id
    )

    def write_clients() -> None:
        if counts["withdraw"]:
            # A client that a later load has linked to a deal is retained as a regular client.
            delete_unreferenced(draft, stage, CLIENTS, deletes)
        if counts["correct"]:
            draft.upsert(
                CLIENTS.name, CLIENTS.conform(corrections, today), [CLIENTS.id]
            )
        append_records(draft, CLIENTS, inserts, today)

    run_concurrently(
        stage.spark,
        write_clients,
        lambda: draft.upsert(CONVERSIONS, conversions, ["lead_id"]),
        lambda: draft.upsert(
            CAUSED_CLIENTS,
            union_padded(inserts, corrections, deletes.select("email")),
            ["email"],
        ),
    )


def write_updates(
    draft: DraftVersion,
    stage: StagingArea,
    change_log: DataFrame,
    today: date,
    live: bool = False,
    written_for: Snapshot | None = None,
) -> int:
    """Apply the unseen updates in ``change_log`` and their side effects, and return the number of updates applied.

    Updates are applied in event-time order, or in arrival order with ``live``. Only affected rows are read and written.
    """
    if "last_ids" not in draft.notes:
        raise ValueError(
            f"Nothing has been loaded or imported into {draft.store.root}."
        )
    draft.declare(UNKNOWN_UPDATES, change_log.schema)
    change_log, metrics = stage.keep_with(
        filter_unseen_updates(change_log, draft), rows="count(*)"
    )
    if not metrics["rows"] and journal.LAST_CHANGES in draft:
        return 0

    def fetch_referenced_rows(table: Table) -> DataFrame:
        ids = change_log.select(table.id)
        if written_for:
            last_id = written_for.notes["last_ids"].get(table.name)
            ids = ids.filter("false" if last_id is None else f"{table.id} <= {last_id}")
        return stage.keep(draft.rows_for(table.name, ids))

    updates = explode_updates_by_entity(change_log, "deal", "lead")
    deals, leads, last_changes = run_concurrently(
        stage.spark,
        lambda: fetch_referenced_rows(TRANSACTIONS),
        lambda: fetch_referenced_rows(LEADS),
        lambda: journal.read_last_changes(draft, updates),
    )
    stored_states = get_entity_states({"deals": deals, "leads": leads}, "deal", "lead")
    affected_entities = stage.keep(
        journal.get_affected_entities(updates, stored_states, last_changes)
    )
    matched_updates = skew_join(
        updates, affected_entities.select(*ENTITY_KEY), ENTITY_KEY, "left_semi"
    )
    steps = (
        journal.replay_live(matched_updates, affected_entities)
        if live
        else journal.replay_with_history(draft, matched_updates, affected_entities)
    )
    steps = stage.keep(steps)
    final_states = stage.keep(
        journal.compute_final_states(affected_entities, steps, live)
    )

    def update_table(table: Table, df: DataFrame, entity: str, **columns: str) -> None:
        changes = project(
            final_states.filter(f"entity = '{entity}'"),
            **{table.id: "entity_id"},
            **columns,
        )
        draft.upsert(
            table.name, update_rows(df, changes, table.id, "inner"), [table.id]
        )

    def write_commissions_and_last_changes() -> None:
        booked_deals = extend(
            _restate_commissions(draft, stage, final_states, deals, today),
            is_due="true",
        )
        new_last_changes = extend(
            final_states.join(booked_deals, ENTITY_KEY, "left"),
            booked="IF(restated, is_due IS TRUE, booked)",
        )
        draft.upsert(journal.LAST_CHANGES, new_last_changes, ENTITY_KEY)

    applied_count, *_ = run_concurrently(
        stage.spark,
        steps.filter("is_new").select("update_id").distinct().count,
        write_commissions_and_last_changes,
        lambda: _restate_clients(draft, stage, final_states, leads, today),
        lambda: update_table(
            TRANSACTIONS, deals, "deal", status="status", transaction_amount="amount"
        ),
        lambda: update_table(LEADS, leads, "lead", lead_status="status"),
        lambda: journal.write_history(draft, affected_entities, steps),
        lambda: draft.append(
            UNKNOWN_UPDATES, unknown_updates(change_log, stored_states)
        ),
        lambda: mark_seen(change_log, draft),
    )
    return applied_count


def update_store(
    store: Store,
    change_log: DataFrame,
    today: date = BUSINESS_DATE,
    written_for: Snapshot | None = None,
) -> Snapshot:
    """Apply a change log to a store in one commit, as ``apply_status_updates`` does for exports, after any prior logs.

    Updates that the store has already seen are skipped, so resubmitting a log is a no-op. If the log was
    ``written_for`` an earlier snapshot, its ids do not match deals and leads that were assigned ids after it.
    """
    draft = store.draft()
    with staging(store.spark) as stage:
        change_log, metrics = stage.keep_with(change_log, rows="count(*)")
        applied_count = write_updates(
            draft, stage, change_log, today, written_for=written_for
        )
    return draft.commit({"job": UPDATE_JOB} | summary(metrics["rows"], applied_count))


def get_changed_entities(snapshot: Snapshot) -> DataFrame:
    """Return the current state of every updated deal and lead, with its commission or the client created from it."""
    deals = snapshot["transactions"].join(
        snapshot["commissions"], "transaction_id", "left"
    )
    converted_clients = (
        snapshot[CAUSED_CLIENTS].drop("email").join(snapshot["clients"], "client_id")
    )
    leads = snapshot["leads"].join(
        project(converted_clients, "lead_id", client_email="email"), "lead_id", "left"
    )
    current_states = union_padded(
        project(
            deals,
            "'deal' AS entity",
            "transaction_id AS entity_id",
            "status",
            amount="transaction_amount",
            commission_total="total_amount",
        ),
        project(
            leads,
            "'lead' AS entity",
            "lead_id AS entity_id",
            "client_email",
            status="lead_status",
        ),
    )
    return (
        snapshot[journal.LAST_CHANGES]
        .select(*ENTITY_KEY, "updates")
        .join(current_states, ENTITY_KEY)
    )
