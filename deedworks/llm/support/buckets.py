"""Join hashed entries to the leader (minimum entry) of their bucket in a single, skew-tolerant shuffle.

Nearly all keys in a similarity index are unique, so grouping and joining back would shuffle every entry twice, while
a window would send an entire hot bucket to one task. Instead, entries are sorted by key and scanned. The few hot keys,
detected by sampling, are salted across all tasks and get their leader from an aggregation. The sample affects only
partitioning, never the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import to_aliased_columns, is_in, project
from deedworks.llm.support.arrays import find_runs
from deedworks.llm.support.tasks import prepare_workers
from deedworks.sources.scratch import StagingArea

_SAMPLE_FRACTION = 1 / 64
# Salting this many of the most frequent keys per partition ensures that no other key can fill half a partition.
_HOT_KEYS_PER_PARTITION = 2
_MIN_SAMPLED_ENTRIES = 8


def _find_hot_keys(sample: DataFrame) -> list[int]:
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    frequent_keys = (
        sample.groupBy("key").count().filter(f"count >= {_MIN_SAMPLED_ENTRIES}")
    )
    return [
        row.key
        for row in frequent_keys.orderBy(F.desc("count"), "key")
        .limit(max_hot_keys)
        .collect()
    ]


def _pair_with_leaders(entries: np.ndarray) -> list:
    """Pair each non-leader entry with its bucket's leader, returning a null key column, then entry and leader columns.

    ``entries`` must contain complete buckets sorted by key.
    """
    bucket_sizes = find_runs(entries[:, 0])[1]
    colliding = entries[np.repeat(bucket_sizes > 1, bucket_sizes)]
    colliding = colliding[np.lexsort(colliding.T[::-1])]
    leaders = colliding[np.repeat(*find_runs(colliding[:, 0]))]
    pairs = np.hstack([colliding[:, 1:], leaders[:, 1:]])[
        (colliding != leaders).any(axis=1)
    ]
    return [pa.nulls(len(pairs), pa.int64()), *pairs.T]


def _scan(batches: Iterator[pa.RecordBatch], hot_keys: np.ndarray) -> Iterator[list]:
    """Yield columns of (entry, leader) pairs. Hot-key entries are paired with themselves and keep their key."""
    carryover = []
    for batch in batches:
        entries = np.column_stack([column.to_numpy() for column in batch.columns])
        is_hot = np.searchsorted(hot_keys, entries[:, 0], "right") > np.searchsorted(
            hot_keys, entries[:, 0]
        )
        if is_hot.any():
            yield [*entries[is_hot].T, *entries[is_hot, 1:].T]
            entries = entries[~is_hot]
        if len(entries):
            entries = np.concatenate([*carryover, entries])
            complete_buckets, *carryover = np.split(
                entries, [np.searchsorted(entries[:, 0], entries[-1, 0])]
            )
            yield _pair_with_leaders(complete_buckets)
    yield from map(_pair_with_leaders, carryover)


def find_bucket_followers(
    df: DataFrame, build_entries: Callable[[DataFrame], DataFrame], staging: StagingArea
) -> DataFrame:
    """Return every entry other than its bucket's leader (minimum entry), with that leader in ``leader_*`` columns.

    ``build_entries`` maps rows to entries. Their columns must be non-null bigints, with the bucket ``key`` first.
    """
    prepare_workers(df.sparkSession)
    entries = build_entries(df)
    hot_keys = sorted(
        _find_hot_keys(build_entries(df.sample(_SAMPLE_FRACTION, seed=0)))
    )
    value_columns = entries.columns[1:]
    output_columns = [
        "key",
        *value_columns,
        *(f"leader_{column}" for column in value_columns),
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(arrays, output_columns)
            for arrays in _scan(batches, np.array(hot_keys, np.int64))
        )

    partition_expr = (
        f"IF({is_in('key', hot_keys)}, xxhash64({', '.join(value_columns)}), key)"
        if hot_keys
        else "key"
    )
    sorted_entries = entries.repartition(F.expr(partition_expr)).sortWithinPartitions(
        "key"
    )
    scanned = staging.keep(
        sorted_entries.mapInArrow(
            scan_partition, ", ".join(f"{name} bigint" for name in output_columns)
        )
    )
    leader_fields = [f"leader_{column} AS {column}" for column in value_columns]
    pairs = project(
        scanned,
        "key",
        entry=f"struct({', '.join(value_columns)})",
        leader=f"struct({', '.join(leader_fields)})",
    )
    # The broadcast has only one row per hot key.
    hot_key_leaders = F.broadcast(
        pairs.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*to_aliased_columns(least="min(entry)"))
    )
    resolved_pairs = project(
        pairs.join(hot_key_leaders, "key", "left"),
        "entry",
        leader="coalesce(least, leader)",
    )
    return (
        resolved_pairs.filter("entry <> leader")
        .select("entry.*", "leader.*")
        .toDF(*output_columns[1:])
    )
