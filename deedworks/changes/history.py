"""Replay the change log to reconstruct the state that each update was applied to.

Deals and leads are both *entities*, keyed by ``entity`` and ``entity_id``. The log can be heavily skewed
toward one entity, so each entity's initial state is sorted in as its first row. This avoids a row-level
join against the log and keeps a hot key from being processed by a single task.
"""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import literal, to_aliased_columns, project
from deedworks.operators.keyed import filter_by_keys, union_all
from deedworks.operators.ordering import Ordered, sort_into_slices
from deedworks.schema import PRICE_TYPE
from deedworks.sources.tables import TableSource

ENTITY_KEY = ["entity", "entity_id"]

# Entity type -> (table, id column, status column, amount expression).
_ENTITIES = {
    "deal": ("deals", "transaction_id", "status", "transaction_amount"),
    "lead": ("leads", "lead_id", "lead_status", f"CAST(NULL AS {PRICE_TYPE})"),
}
_IS_INITIAL_STATE = "update_id IS NULL"
_AMOUNT = "coalesce(new_amount, priced.new_amount) AS amount"


def explode_updates_by_entity(change_log: DataFrame, *entity_types: str) -> DataFrame:
    """Return one row per update and entity. An update that references both a deal and a lead applies to both."""
    stack_args = ", ".join(
        f"'{entity_type}', {_ENTITIES[entity_type][1]}" for entity_type in entity_types
    )
    updates = change_log.selectExpr(
        f"stack({len(entity_types)}, {stack_args}) AS (entity, entity_id)",
        "update_id",
        "changed_at",
        "received_at",
        "new_status",
        "new_amount",
    )
    return updates.filter("entity_id IS NOT NULL")


def get_entity_states(tables: TableSource, *entity_types: str) -> DataFrame:
    """Return the stored ``status`` and ``amount`` of every entity of the given types."""

    def select_states(entity_type: str) -> DataFrame:
        table, id_column, status_column, amount_expr = _ENTITIES[entity_type]
        return project(
            tables[table],
            entity=literal(entity_type),
            entity_id=id_column,
            status=status_column,
            amount=amount_expr,
        )

    return union_all(map(select_states, entity_types))


def unknown_updates(change_log: DataFrame, entity_states: DataFrame) -> DataFrame:
    """Return the distinct updates that match no entity in ``entity_states`` (see ``get_entity_states``)."""
    unmatched_refs = explode_updates_by_entity(change_log, *_ENTITIES).join(
        entity_states, ENTITY_KEY, "left_anti"
    )
    unmatched_counts = unmatched_refs.groupBy("update_id").agg(
        *to_aliased_columns(stray_ids="count(DISTINCT entity)")
    )
    unmatched_updates = change_log.join(unmatched_counts, "update_id", "left").filter(
        "coalesce(stray_ids, 0) = int(transaction_id IS NOT NULL) + int(lead_id IS NOT NULL)"
    )
    return unmatched_updates.drop("stray_ids").distinct()


def _build_timeline(
    updates: DataFrame, initial_states: DataFrame, order_by: list[str]
) -> Ordered:
    initial_states = initial_states.withColumnsRenamed(
        {"status": "new_status", "amount": "new_amount"}
    )
    updates = updates.unionByName(initial_states, allowMissingColumns=True)
    # Sort by id first: Spark sorts fastest when the leading sort key has high cardinality.
    return sort_into_slices(
        updates, ["entity_id", "entity"], [f"NOT {_IS_INITIAL_STATE}", *order_by]
    )


def _select_replay_results(timeline: Ordered, *extra_columns: str) -> DataFrame:
    return project(
        timeline.rows.filter(f"NOT {_IS_INITIAL_STATE}"),
        *ENTITY_KEY,
        "update_id",
        "changed_at",
        "new_status",
        *extra_columns,
        step="_rank",
        old_status="previous.new_status",
    )


def replay_in_order(
    updates: DataFrame, initial_states: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Apply updates to ``initial_states`` (status, amount), ordered by ``changed_at``, then ``update_id``.

    Expects distinct rows from ``explode_updates_by_entity``. Returns one row per entity and update with the
    ``old_status`` before the update, the ``amount`` after it, a ``step`` that increases in application order, and
    ``is_stored``, which is true if the entity has an initial state.
    """
    timeline = _build_timeline(
        updates, initial_states, ["changed_at", "update_id"]
    ).with_earlier_max(
        previous="struct(_rank, new_status)",
        priced="IF(new_amount IS NULL, NULL, struct(_rank, new_amount))",
        started=_IS_INITIAL_STATE,
    )
    return _select_replay_results(
        timeline, *passthrough_columns, _AMOUNT, "started IS TRUE AS is_stored"
    )


def replay_by_event_time(
    change_log: DataFrame, tables: TableSource, *entity_types: str
) -> DataFrame:
    """Deduplicate the change log, ignoring arrival time, and run ``replay_in_order`` against the stored tables."""
    updates = explode_updates_by_entity(change_log, *entity_types).drop("received_at")
    return replay_in_order(
        updates.distinct(),
        filter_by_keys(get_entity_states(tables, *entity_types), updates, ENTITY_KEY),
    )


def replay_by_arrival_time(
    updates: DataFrame, initial_states: DataFrame, with_amount: bool
) -> DataFrame:
    """Apply distinct rows from ``explode_updates_by_entity`` to ``initial_states`` in arrival order.

    An initial state has a ``status`` and, optionally, an ``amount`` and the ``changed_at``, ``received_at`` and
    ``last_update_id`` of the update that set it. If an entity has two initial states, one with a ``changed_at``
    takes precedence over one without.

    An update is ``stale``, and has no effect, if one with a later event time was already applied. ``is_first``
    marks an update with no preceding row. The other columns match ``replay_in_order``, but ``amount`` requires
    a second pass over the non-stale updates and is only included when ``with_amount`` is true.
    """
    update_id_expr = (
        "coalesce(update_id, last_update_id)"
        if "last_update_id" in initial_states.columns
        else "update_id"
    )
    order_key = f"struct(changed_at, received_at, {update_id_expr} AS update_id)"
    is_stale = f"coalesce(previous.moment > {order_key}, false)"
    columns = [
        "received_at",
        "new_amount",
        f"{is_stale} AS stale",
        "previous IS NULL AS is_first",
    ]
    timeline = _build_timeline(updates, initial_states, ["received_at", "update_id"])
    # The last applied update is the one with the latest event time; ties go to the latest arrival.
    timeline = timeline.with_earlier_max(
        previous=f"struct({order_key} AS moment, new_status)"
    )
    if not with_amount:
        return _select_replay_results(timeline, *columns)
    ranked_amount = (
        f"IF(new_amount IS NULL OR {is_stale}, NULL, struct(_rank, new_amount))"
    )
    return _select_replay_results(
        timeline.with_earlier_max(priced=ranked_amount), *columns, _AMOUNT
    )


def transitions_to(status: str) -> str:
    """Return a SQL predicate for a transition to ``status`` from a different status. Null statuses never match."""
    return f"(new_status = '{status}' AND old_status <> '{status}')"
