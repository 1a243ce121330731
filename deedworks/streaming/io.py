"""Streaming sources with declared schemas, an exactly-once store sink, and lookups against external tables."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedworks.functions.expressions import project
from deedworks.operators.keyed import union_padded
from deedworks.session import STATE_STORE_SETTINGS, overridden
from deedworks.sources.layout import Layout
from deedworks.sources.scratch import StagingArea, staging
from deedworks.sources.store import DraftVersion, Store
from deedworks.sources.tables import DECLARED_TABLES, Tables

FILES_PER_BATCH = 1000

# Set this if the cluster will grow: the number of state partitions is fixed when a stream first starts.
STATE_PARTITIONS_SETTING = "spark.deedworks.statePartitions"

_QUERY_START_LOCK = Lock()
_SOURCE_COUNTS_COLUMN = "_tally"


@dataclass(frozen=True)
class Batch:
    """A micro-batch being written to a ``draft``.

    :ivar rows: a staged copy of the batch, which is cheap to reread and has a known size.
    :ivar rows_read: number of rows read from the source.
    :ivar rows_usable: number of source rows matching the ``usable`` condition of ``with_source_counts``; all by default.
    """

    rows: DataFrame
    draft: DraftVersion
    stage: StagingArea
    rows_read: int
    rows_usable: int

    def summary(self, rows_applied: int) -> dict:
        """Return the commit summary, given the number of input rows that were applied."""
        return summary(self.rows_read, rows_applied)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream table ``name`` from the Parquet files arriving in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(DECLARED_TABLES[name].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def with_source_counts(
    stateful_stream: DataFrame, source: DataFrame, usable: str = "true"
) -> DataFrame:
    """Add a marker row per ``source`` row to a stateful stream, so ``write_to_store`` can count the input rows."""
    return union_padded(
        stateful_stream,
        project(source, **{_SOURCE_COUNTS_COLUMN: f"({usable}) IS TRUE"}),
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for stateful streams, which should not inherit the batch job settings.

    Every state partition is opened and committed in every batch, and adaptive execution cannot coalesce them, so
    the default is one per core. No-data micro-batches are disabled because no stream here emits rows on a timeout.
    """
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    return STATE_STORE_SETTINGS | overrides


def query_name(store: Store, job: str) -> str:
    """Return the name that identifies this job's streaming query to Spark and its listeners."""
    return f"{job} into {store.root}"


def write_to_store(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[Batch], dict],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each batch to a draft with ``process_batch`` and commits it with the returned summary.

    Writes are idempotent: the commit records the batch ID, so a batch replayed after a restart is not written twice.
    """
    is_stateful = _SOURCE_COUNTS_COLUMN in stream.columns

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_ids = draft.notes.setdefault("stream_batches", {})
        if batch_id < last_batch_ids.get(job, 0):
            raise RuntimeError(
                f"The saved progress of {job} is behind the tables in {store.root}; restore it."
            )
        if batch_id == last_batch_ids.get(job):
            # Upstream stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        last_batch_ids[job] = batch_id
        with staging(store.spark) as stage:
            marker_expr = _SOURCE_COUNTS_COLUMN if is_stateful else "true"
            batch_df, metrics = stage.keep_with(
                batch_df,
                read=f"count({marker_expr})",
                usable=f"count_if({marker_expr})",
            )
            batch_df = (
                batch_df.filter(f"{_SOURCE_COUNTS_COLUMN} IS NULL").drop(
                    _SOURCE_COUNTS_COLUMN
                )
                if is_stateful
                else batch_df
            )
            batch_summary = process_batch(
                Batch(batch_df, draft, stage, metrics["read"], metrics["usable"])
            )
        draft.commit(batch_summary | {"job": job, "batch": batch_id})

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_progress/{job}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with _QUERY_START_LOCK, overridden(
        store.spark, _state_settings(store.spark) if is_stateful else {}
    ):
        return (
            writer.queryName(query_name(store, job)).foreachBatch(commit_batch).start()
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table derived from external tables and keyed by its first column.

    The rows are copied into the stream's store, bucketed by that key. The copy is refreshed only if the stream is
    restarted with source tables that have changed.
    """

    name: str
    rows: DataFrame
    edition: str

    @classmethod
    def of(
        cls, name: str, rows: DataFrame, tables: Tables, *source_names: str
    ) -> "Lookup":
        """Create a lookup over ``rows``, which are derived from the tables in ``source_names``."""
        return cls(name, rows, ", ".join(map(tables.edition, source_names)))

    def rows_for(self, draft: DraftVersion, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column DataFrame ``keys``."""
        copied_versions = draft.notes.setdefault("copied", {})
        key_column = self.rows.columns[0]
        if copied_versions.get(self.name) != self.edition:
            draft.overwrite(self.name, self.rows, Layout(key_column))
            copied_versions[self.name] = self.edition
        return draft.rows_for(self.name, keys.toDF(key_column))
