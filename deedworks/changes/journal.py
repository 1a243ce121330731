"""Persisted change history for deals and leads, used to replay late-arriving updates in event-time order.

``change_history`` holds every applied update, plus one row per entity with a null ``update_id`` for its initial state.
``last_changes`` summarizes each entity: its update count (``updates``), its ``latest`` update, and its ``turn``, the
first transition to completed (deals) or converted (leads). In-order updates only need this summary.
"""

from pyspark.sql import DataFrame

from deedworks.changes.history import (
    ENTITY_KEY,
    replay_by_arrival_time,
    replay_in_order,
    transitions_to,
)
from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.operators.keyed import skew_join, regroup_after_skew_join, union_padded
from deedworks.schema import PRICE_TYPE
from deedworks.sources.layout import Layout
from deedworks.sources.store import DraftVersion

HISTORY = "change_history"
LAST_CHANGES = "last_changes"

_ORDER_KEY_FIELDS = "changed_at: timestamp_ntz, update_id: bigint"
_COLUMNS = {
    HISTORY: f"update_id bigint, changed_at timestamp_ntz, new_status string, new_amount {PRICE_TYPE}",
    LAST_CHANGES: f"""updates bigint, latest struct<{_ORDER_KEY_FIELDS}>,
        turn struct<{_ORDER_KEY_FIELDS}, counts_from: timestamp_ntz, amount: {PRICE_TYPE}>, booked boolean""",
}
_IS_TARGET_TRANSITION = (
    f"IF(entity = 'deal', {transitions_to('completed')}, {transitions_to('converted')})"
)


def read_last_changes(draft: DraftVersion, updates: DataFrame) -> DataFrame:
    """Read the summaries of the entities referenced by ``updates``. The result may include other entities too."""
    for table_name, columns_ddl in _COLUMNS.items():
        draft.declare(
            table_name,
            f"entity string, entity_id bigint, {columns_ddl}",
            Layout("entity_id"),
        )
    return draft.rows_for(LAST_CHANGES, updates.select("entity_id"))


def get_affected_entities(
    updates: DataFrame, entity_states: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the stored entities matched by ``updates``, with their summary and their ``earliest`` new update."""
    earliest_updates = updates.groupBy(*ENTITY_KEY).agg(
        *to_aliased_columns(earliest="min(struct(changed_at, update_id))")
    )
    affected_entities = entity_states.join(earliest_updates, ENTITY_KEY).join(
        summaries, ENTITY_KEY, "left"
    )
    return extend(affected_entities, is_late="(earliest < latest) IS TRUE")


def replay_with_history(
    draft: DraftVersion, updates: DataFrame, affected_entities: DataFrame
) -> DataFrame:
    """Replay new updates in event-time order, along with the stored updates that follow them (``is_new`` is false).

    History before an entity's earliest new update is aggregated map-side, so those rows are never shuffled or sorted.
    """
    late_entities = affected_entities.filter("is_late")
    history = draft.rows_for(HISTORY, late_entities.select("entity_id"))
    history = skew_join(
        history, late_entities.select(*ENTITY_KEY, "earliest"), ENTITY_KEY
    )
    history = extend(history, place="struct(changed_at, update_id)", is_new="false")
    restored_states = regroup_after_skew_join(
        history.filter("place < earliest"),
        ENTITY_KEY,
        status="max_by(new_status, place)",
        amount="max_by(new_amount, IF(new_amount IS NULL, NULL, place))",
    )
    initial_states = (
        affected_entities.filter("NOT is_late")
        .select(*restored_states.columns)
        .union(restored_states)
    )
    updates_to_replay = extend(updates.drop("received_at"), is_new="true")
    updates_to_replay = updates_to_replay.unionByName(
        history.filter("place > earliest").select(*updates_to_replay.columns)
    )
    return extend(
        replay_in_order(updates_to_replay, initial_states, "new_amount", "is_new"),
        counts_from="changed_at",
    )


def replay_live(updates: DataFrame, affected_entities: DataFrame) -> DataFrame:
    """Replay new updates in arrival order, dropping stale ones that a later change has already superseded."""
    initial_states = project(
        affected_entities,
        *ENTITY_KEY,
        "status",
        "amount",
        changed_at="latest.changed_at",
    )
    applied_updates = replay_by_arrival_time(
        updates, initial_states, with_amount=True
    ).filter("NOT stale")
    return extend(applied_updates, is_new="true", counts_from="received_at")


def compute_final_states(
    affected_entities: DataFrame, replayed_updates: DataFrame, is_live: bool
) -> DataFrame:
    """Return each affected entity's status, amount and summary after replay. ``restated`` flags a changed ``turn``.

    A stored status or amount is overwritten only if the latest update to set it is new, since a load may have
    changed it after the replayed updates. When ``is_live`` is true, an existing ``turn`` is never retracted.
    """
    transition_struct = "struct(changed_at, update_id, counts_from, IF(entity = 'deal', amount, NULL) AS amount)"
    replay_summaries = replayed_updates.groupBy(*ENTITY_KEY).agg(
        *to_aliased_columns(
            added="count_if(is_new)",
            last_place="max(struct(changed_at, update_id))",
            last_step="max_by(struct(is_new, new_status), step)",
            last_priced="max_by(struct(is_new, new_amount), IF(new_amount IS NULL, NULL, step))",
            first_turn=f"min_by({transition_struct}, IF({_IS_TARGET_TRANSITION}, step, NULL))",
        )
    )
    keep_stored_transition = f"turn IS NOT NULL AND ({is_live} OR struct(turn.changed_at, turn.update_id) < earliest)"
    return project(
        extend(
            affected_entities.join(replay_summaries, ENTITY_KEY),
            new_turn=f"IF({keep_stored_transition}, turn, first_turn)",
        ),
        *ENTITY_KEY,
        status="IF(last_step.is_new, last_step.new_status, status)",
        amount="IF(last_priced.is_new, last_priced.new_amount, amount)",
        updates="coalesce(updates, 0) + added",
        latest="greatest(latest, last_place)",
        restated="NOT (turn <=> new_turn)",
        turn="new_turn",
        booked="booked IS TRUE",
    )


def write_history(
    draft: DraftVersion, affected_entities: DataFrame, replayed_updates: DataFrame
) -> None:
    """Append the new updates to the history table, plus the initial state of each entity with no prior history."""
    initial_states = project(
        affected_entities.filter("updates IS NULL"),
        *ENTITY_KEY,
        new_status="status",
        new_amount="amount",
    )
    draft.append(
        HISTORY, union_padded(replayed_updates.filter("is_new"), initial_states)
    )
