"""Monitored streams record their batch metrics and failures in their own store."""

import pytest
from pyspark.errors import StreamingQueryException

from deedworks.sources.store import Store
from deedworks.streaming.io import stream_table, write_to_store
from deedworks.streaming.monitor import batch_metrics, monitored, stream_failures
from deedworks.streaming.status import track_status
from tests.support import collect_sorted, table_frame


def stream_updates(spark, input_dir, *updates: tuple[int, int]):
    rows = [
        {"update_id": update_id, "lead_id": lead_id} for update_id, lead_id in updates
    ]
    table_frame(spark, "status_updates", *rows).write.parquet(
        str(input_dir), mode="append"
    )
    return stream_table(spark, str(input_dir), "status_updates")


def test_batch_updates_state_only_for_its_own_keys(spark, tmp_path):
    with monitored(Store(spark, str(tmp_path / "a store"))) as store:
        for updates in (
            [(update_id, update_id % 40) for update_id in range(100)],
            [(100, 7), (100, 7), (101, 99)],
        ):
            track_status(
                stream_updates(spark, tmp_path / "inbox", *updates), store
            ).awaitTermination()
    metric_exprs = (
        "batch",
        "rows_read",
        "state_rows",
        "state_rows_updated",
        "seconds > 0",
        "started_at IS NOT NULL",
    )
    assert collect_sorted(batch_metrics(store), *metric_exprs) == [
        (0, 100, 140, 140, True, True),
        (1, 3, 143, 4, True, True),
    ]
    assert collect_sorted(stream_failures(store)) == []


def test_failure_is_recorded_and_other_stores_are_unaffected(spark, tmp_path):
    def fail_batch(batch) -> dict:
        raise RuntimeError("made-up outage")

    updates_stream = stream_updates(spark, tmp_path / "inbox", (1, 1))
    other_store = Store(spark, str(tmp_path / "other"))
    with monitored(Store(spark, str(tmp_path / "store"))) as store:
        write_to_store(
            updates_stream, other_store, "copy", lambda batch: batch.summary(1), None
        ).awaitTermination()
        with pytest.raises(StreamingQueryException):
            write_to_store(
                updates_stream, store, "copy", fail_batch, None
            ).awaitTermination()
    assert collect_sorted(
        stream_failures(store), "job", "store_version", "error LIKE '%outage%'"
    ) == [("copy", 0, True)]
    assert collect_sorted(batch_metrics(store)) == []
    assert collect_sorted(batch_metrics(other_store), "rows_applied", "seconds") == [
        (1, None)
    ]
