"""Staging of intermediate tables on shared storage, and size-aware joins against the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.operators.keyed import union_padded
from deedworks.operators.sieve import BloomFilter
from deedworks.session import overridden
from deedworks.sources.scratch import StagingArea, staging

# Broadcasting this many rows of two bigints takes about 64 MB.
MAX_BROADCAST_IDS = 1_000_000
# Above this many ids, even the largest Bloom filter has too many false positives to be worth broadcasting.
MAX_BLOOM_FILTER_IDS = 50_000_000


@contextmanager
def steps(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a staging area for an operator. Each step's shuffle files are removed as soon as its table is written."""
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with staging(spark) as stage:
            yield stage


def broadcast_if_small(ids: DataFrame, num_ids: int) -> DataFrame:
    """Add a broadcast hint to the narrow ``ids`` table if it is small enough, to avoid shuffling texts in a join."""
    return F.broadcast(ids) if num_ids <= MAX_BROADCAST_IDS else ids


def join_ids(
    rows: DataFrame, ids: DataFrame, num_ids: int, on: str, how: str
) -> DataFrame:
    """Join wide ``rows`` to ``num_ids`` narrow ``ids`` with a ``left``, ``left_semi`` or ``left_anti`` join.

    If ``ids`` is too large to broadcast, a Bloom filter is broadcast instead and only rows that pass it are shuffled.
    The remaining rows require a second scan, unless the join drops them anyway.
    """
    if not MAX_BROADCAST_IDS < num_ids <= MAX_BLOOM_FILTER_IDS:
        return rows.join(broadcast_if_small(ids, num_ids), on, how)
    bloom_filter = BloomFilter(
        ids.select(F.col(on).try_cast(dict(rows.dtypes)[on]).alias(on)), [on], num_ids
    )
    joined = bloom_filter.possible(rows).join(ids, on, how)
    return (
        joined
        if how == "left_semi"
        else union_padded(joined, bloom_filter.ruled_out(rows))
    )


def stage_with_texts(
    rows: DataFrame, ids: list[str], docs: DataFrame, stage: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Stage ``rows`` and return them with the ``doc_id`` and ``text`` of the documents their ``ids`` columns reference."""
    rows, id_counts = stage.keep_with(
        rows, **{column: f"approx_count_distinct({column})" for column in ids}
    )
    referenced_ids = rows.select(F.explode(F.array(*ids)).alias("doc_id")).distinct()
    return rows, join_ids(
        docs.select("doc_id", "text"),
        referenced_ids,
        sum(id_counts.values()),
        "doc_id",
        "left_semi",
    )
