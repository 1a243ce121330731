"""Batch metrics and failure reports for the streaming queries that write to a store.

A batch's commit records its row counts, but Spark reports batch duration and state size only to query listeners.
The listener in this module persists each report as a small JSON file in the store.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from deedworks.operators.keyed import first_row_per_key
from deedworks.plans.summaries import batch_summaries
from deedworks.sources import files
from deedworks.sources.store import Store
from deedworks.streaming.io import query_name

_BATCH_METRICS_SCHEMA = (
    "job string, batch bigint, started_at timestamp, seconds double, "
    "state_rows bigint, state_rows_updated bigint, state_bytes bigint"
)
_FAILURES_SCHEMA = "job string, run_id string, store_version bigint, error string"
# Maximum time to wait for the final events of terminated queries.
_TIMEOUT_SECONDS = 60


def _report_folder(store: Store, report_type: str) -> str:
    return f"{store.root}/_store/{report_type}"


class _QueryMetricsListener(StreamingQueryListener):
    """Records metrics and failures for queries that write to one store, ignoring the session's other queries."""

    def __init__(self, store: Store):
        self._store, self._ended = store, Condition()
        self._jobs: dict[UUID, str] = {}

    def _record(self, report_type: str, name: str, **report: object) -> None:
        files.create_text_file(
            self._store.spark,
            f"{_report_folder(self._store, report_type)}/{name}.json",
            json.dumps(report),
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        job = (event.name or "").partition(" ")[0]
        if event.name == query_name(self._store, job):
            with self._ended:
                self._jobs[event.runId] = job

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        # Triggers that find no new data also report progress, but do not run a batch.
        if progress.runId in self._jobs and "addBatch" in progress.durationMs:
            self._record(
                "costs",
                f"{progress.runId}-{progress.batchId}",
                job=self._jobs[progress.runId],
                batch=progress.batchId,
                started_at=progress.timestamp,
                seconds=progress.batchDuration / 1000,
                state_rows=sum(operator.numRowsTotal for operator in state_operators),
                state_rows_updated=sum(
                    operator.numRowsUpdated for operator in state_operators
                ),
                state_bytes=sum(
                    operator.memoryUsedBytes for operator in state_operators
                ),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        try:
            if event.exception and (job := self._jobs.get(event.runId)):
                run_id = str(event.runId)
                version = self._store.latest_version()
                self._record(
                    "failures",
                    run_id,
                    job=job,
                    run_id=run_id,
                    store_version=version,
                    error=event.exception,
                )
        finally:
            with self._ended:
                self._jobs.pop(event.runId, None)
                self._ended.notify_all()

    def catch_up(self) -> None:
        """Wait for the final events of terminated queries, which Spark delivers asynchronously."""
        active_run_ids = {
            UUID(query.runId) for query in self._store.spark.streams.active
        }
        with self._ended:
            self._ended.wait_for(
                lambda: active_run_ids.issuperset(self._jobs), _TIMEOUT_SECONDS
            )


@contextmanager
def monitored(store: Store) -> Iterator[Store]:
    """Record batch metrics and failures for every query that starts within the block and writes to ``store``."""
    listener = _QueryMetricsListener(store)
    store.spark.streams.addListener(listener)
    try:
        yield store
    finally:
        listener.catch_up()
        store.spark.streams.removeListener(listener)


def _read_reports(store: Store, report_type: str, columns: str) -> DataFrame:
    folder = _report_folder(store, report_type)
    return store.spark.read.schema(columns).json(
        [folder] if files.exists(store.spark, folder) else []
    )


def batch_metrics(store: Store) -> DataFrame:
    """Return ``batch_summaries`` joined with each batch's start time, duration in ``seconds`` and state store metrics.

    ``state_rows`` and ``state_bytes`` (memory used) describe the total state after the batch; a healthy stream
    updates only as many state rows as the batch has keys. For a replayed batch, the earliest report is used. Metrics
    are null for change logs, for batches that were not ``monitored``, and for reports lost in a crash.
    """
    earliest_reports = first_row_per_key(
        _read_reports(store, "costs", _BATCH_METRICS_SCHEMA),
        ["job", "batch"],
        ["started_at"],
    )
    return batch_summaries(store).join(earliest_reports, ["job", "batch"], "left")


def stream_failures(store: Store) -> DataFrame:
    """Return one row per failed monitored run, with its ``error`` and the store version at the time of failure."""
    return _read_reports(store, "failures", _FAILURES_SCHEMA)
