"""Detect status transitions on a stream by keeping each deal's and lead's last change in Spark's state store.

Neither this state nor the deduplication state (update IDs) expires, and a batch accesses only its own keys in each.

Keyed state is processed by one task per key, but a single hot entity may account for a third of all updates. To avoid
that skew, updates are reduced to the latest per entity before the shuffle, and the stateful operator emits the state
it held before the batch. The full batch is then replayed from those states in sorted slices, in parallel across tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from deedworks.changes.history import ENTITY_KEY, explode_updates_by_entity
from deedworks.functions.expressions import extend, project
from deedworks.operators.keyed import union_padded
from deedworks.streaming.io import Batch, with_source_counts

# Timestamps are stored as microseconds since this epoch, so they are independent of the time zone.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_COLUMNS = ("changed_at", "received_at")


def _latest_per_arrow_batch(updates: DataFrame) -> DataFrame:
    """Return the latest update per entity within each Arrow batch, since streams have no stateless aggregation."""
    key_columns = list(ENTITY_KEY)
    sort_keys = [(column, "ascending") for column in (*_TIMESTAMP_COLUMNS, "update_id")]

    def select_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_table = pa.table(batch).sort_by(sort_keys)
            indexed_keys = sorted_table.select(key_columns).append_column(
                "place", pa.array(range(len(sorted_table)), pa.int64())
            )
            yield from sorted_table.take(
                indexed_keys.group_by(key_columns).aggregate([("place", "max")])[
                    "place_max"
                ]
            ).to_batches()

    return updates.mapInArrow(select_latest, updates.schema)


def _previous_states(updates: DataFrame) -> DataFrame:
    """Return the last update applied before this batch, for each of its entities that already has state."""
    state_schema = (
        "changed_at bigint, received_at bigint, last_update_id bigint, status string"
    )

    # Defined locally so it is pickled by value and executors do not need this library installed.
    class LastChangeProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.last = handle.getValueState("last_change", state_schema)

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues: object
        ) -> Iterator[Row]:
            previous = self.last.get()
            latest = max(
                (row.changed_at, row.received_at, row.update_id, row.new_status)
                for row in rows
            )
            if previous is None or latest[:3] > previous[:3]:
                self.last.update(latest)
            if previous is not None:
                yield Row(
                    "entity",
                    "entity_id",
                    "changed_at",
                    "received_at",
                    "last_update_id",
                    "status",
                )(*key, *previous)

    micros_exprs = {
        column: f"bigint(CAST({column} - {_EPOCH} AS DECIMAL(20,6)) * 1000000)"
        for column in _TIMESTAMP_COLUMNS
    }
    latest_updates = _latest_per_arrow_batch(
        project(updates, *ENTITY_KEY, "update_id", "new_status", **micros_exprs)
    )
    output_schema = f"entity string, entity_id bigint, {state_schema}"
    states = latest_updates.groupBy(*ENTITY_KEY).transformWithState(
        LastChangeProcessor(), output_schema, "append", "none"
    )
    return extend(
        states,
        **{
            column: f"timestampadd(MICROSECOND, {column}, {_EPOCH})"
            for column in _TIMESTAMP_COLUMNS
        },
    )


def deduplicate_updates(log: DataFrame) -> DataFrame:
    """Deduplicate a streaming change log by ``update_id``, no matter how late a duplicate arrives."""
    return log.dropDuplicates(["update_id"])


def updates_with_states(log: DataFrame, *entities: str) -> DataFrame:
    """Union deduplicated updates with previous entity states for ``write_to_store``; ``split_batch`` separates them."""
    updates = explode_updates_by_entity(deduplicate_updates(log), *entities)
    # A duplicate never sorts after its first delivery, so the stateful operator's input needs no deduplication.
    return with_source_counts(
        union_padded(
            updates, _previous_states(explode_updates_by_entity(log, *entities))
        ),
        log,
    )


def split_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
    """Split a batch into its new per-entity updates and the initial states for ``replay_by_arrival_time``."""
    updates = batch.rows.filter("update_id IS NOT NULL").drop(
        "last_update_id", "status"
    )
    return updates, batch.rows.filter("update_id IS NULL").select(
        *ENTITY_KEY, *_TIMESTAMP_COLUMNS, "last_update_id", "status"
    )
