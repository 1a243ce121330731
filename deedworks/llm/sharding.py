"""Assign records to weighted shards by rendezvous hashing, using only built-in Spark functions.

Each (record, shard) pair is scored by hashing the record key with the shard id, and the lowest score wins. A score
does not depend on the other shards. Adding a shard or raising its weight therefore only moves records to it, removing
a shard or lowering its weight only moves records away from it, and no records move between the other shards.
"""

from collections.abc import Mapping, Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, to_aliased_columns, project

ShardSpec = int | Mapping[int, float]

# Approximate total number of slices across all shards. Each slice's slots are numbered by a single task.
SLOT_SLICES = 2**16
# Hash bits that a double represents exactly, leaving room for the 0.5 offset that keeps the value within (0, 1).
_UNIFORM_BITS = 52


def _get_shard_weights(shards: ShardSpec) -> Mapping[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(
        isfinite(weight) and weight > 0 for weight in weights.values()
    ):
        raise ValueError("Expected at least one shard, and weights above zero.")
    return weights


def compute_shard(key: str, shards: ShardSpec) -> Column:
    """Compute the shard for the ``key`` column. ``shards`` is a count of equal shards or a map of shard id to weight.

    Scores are exponentially distributed with the weight as the rate, so each shard has the lowest score with
    probability proportional to its weight. Keys are hashed as strings, so widening their type does not move any
    records. Null is treated like any other key.
    """
    shard_structs = ", ".join(
        f"struct({shard} AS shard, {weight}D AS weight)"
        for shard, weight in _get_shard_weights(shards).items()
    )
    hash_expr = f"shiftrightunsigned(xxhash64(CAST(`{key}` AS STRING), _offer.shard), {64 - _UNIFORM_BITS})"
    score_expr = f"-ln(({hash_expr} + 0.5D) / {2**_UNIFORM_BITS}D) / _offer.weight"
    shard_scores_expr = f"transform(array({shard_structs}), _offer -> struct({score_expr} AS bid, _offer.shard AS shard))"
    return F.expr(f"array_min({shard_scores_expr}).shard")


def assign_shards(
    df: DataFrame, shards: ShardSpec, key: str = "doc_id", spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based index in deterministic pseudo-random order.

    To avoid processing a whole shard in one task, rows are numbered within hash slices and offset by the cumulative
    slice sizes. Rows with equal or null keys share a shard and get consecutive slots, ordered by their content. For
    skewed keys, pass additional columns in ``spread_by`` to salt them across slices. Existing ``shard`` and ``slot``
    columns are overwritten; all other columns pass through unchanged. Empty input returns an empty DataFrame.
    """
    slices_per_shard = max(SLOT_SLICES // len(_get_shard_weights(shards)), 1)
    sort_hash = F.xxhash64(
        *(F.col(f"`{column}`").cast("string") for column in (key, *spread_by))
    )
    sharded = df.select(
        F.struct("*").alias("record"),
        compute_shard(key, shards).alias("shard"),
        sort_hash.alias("draw"),
    )
    sharded = extend(sharded, slice=f"pmod(draw, {slices_per_shard})")
    slice_sizes = sharded.groupBy("shard", "slice").agg(
        *to_aliased_columns(size="count(*)")
    )
    slice_offsets = project(
        slice_sizes,
        "shard",
        "slice",
        before="sum(size) OVER (PARTITION BY shard ORDER BY slice) - size",
    )
    row_number_expr = "row_number() OVER (PARTITION BY shard, slice ORDER BY draw, xxhash64(CAST(record AS STRING)))"
    # The broadcast has one row per slice, regardless of the number of records.
    numbered = extend(sharded, place=row_number_expr).join(
        F.broadcast(slice_offsets), ["shard", "slice"]
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("before + place - 1"))
    )
    return numbered.select(record.alias("record")).select("record.*")


def plan_shard_moves(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard between two layouts, with ``from_shard`` and ``to_shard``. Needs no shuffle."""
    assignments = df.withColumns(
        {
            "from_shard": compute_shard(key, old_shards),
            "to_shard": compute_shard(key, new_shards),
        }
    )
    return assignments.filter("from_shard <> to_shard")


def write_shards(
    df: DataFrame, output_path: str, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``output_path`` and return the ``records`` count per shard.

    Adaptive query execution splits large shards into evenly sized files.
    """
    sharded = df.withColumn("shard", compute_shard(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_path)
    written = df.sparkSession.read.schema(sharded.schema).parquet(output_path)
    return written.groupBy("shard").agg(*to_aliased_columns(records="count(*)"))
