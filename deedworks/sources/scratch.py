"""Truncate lineage by materialising intermediate results on shared storage, where they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from deedworks.functions.expressions import to_aliased_columns
from deedworks.sources.files import new_scratch_path, get_shared_folder, working_folder

# A staged column falls back to plain encoding once its dictionary exceeds this size. With Parquet's default of 1 MB,
# looking up each wide row in dozens of dictionaries takes as long as the rest of the write.
DICTIONARY_BYTES = 32 * 2**10


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the aggregates during the action that consumes the rows.

    Make this the last step before a write or checkpoint. Only in a job's final stage does Spark count
    each partition exactly once, regardless of task retries.
    """
    observation = Observation()
    return rows.observe(observation, *to_aliased_columns(**aggregates)), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared checkpoint folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint the rows and return them with aggregates computed in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


@dataclass(frozen=True)
class StagingArea:
    """Temporary Parquet tables for intermediate results that several steps read.

    Unlike checkpoints, staged tables support column pruning and give Spark accurate size statistics
    for choosing between a broadcast join and a shuffle.
    """

    spark: SparkSession
    folder: str

    def keep(self, rows: DataFrame) -> DataFrame:
        """Stage the rows as Parquet and return a DataFrame that reads the staged files."""
        path = f"{self.folder}/{uuid4().hex}"
        rows.write.option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(
            path
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_with(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Stage the rows and return them with aggregates computed in the same pass."""
        rows, observation = observe_metrics(rows, **aggregates)
        return self.keep(rows), observation.get


@contextmanager
def staging(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a staging area whose tables are deleted when the context exits."""
    with working_folder(spark, "stage") as folder:
        yield StagingArea(spark, folder)


def keep(rows: DataFrame) -> DataFrame:
    """Stage a job's result, or rows it depends on, for the lifetime of the application's shared folder."""
    return StagingArea(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "result")
    ).keep(rows)
