"""K-means over embeddings in exact integer arithmetic, with zone map pruning.

The vectors are shuffled once into Hilbert curve order and split into blocks. The curve preserves locality, so each
block has a small bounding box. In each iteration, a centroid is pruned for a block if its minimum distance to the box
exceeds another centroid's maximum distance, or if it is farther than that centroid even at its most favourable corner.
Distances are computed only for the remaining candidates, and a block with a single candidate contributes its
precomputed sum. Iterations shuffle only the partial sums per task and centroid.

Pruning is most effective when the vectors are clustered or have low intrinsic dimension. It never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.support.hilbert import hilbert_keys
from deedworks.llm.support.staging import steps
from deedworks.llm.support.tasks import prepare_workers
from deedworks.sources.scratch import StagingArea, keep

VECTORS_PER_BLOCK = 256

_HILBERT_BITS = 4
_BLOCK_SCHEMA = (
    "ids array<bigint>, offsets binary, low binary, high binary, total binary"
)
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CENTROID_SCHEMA = (
    "cluster int, centroid array<bigint>, size bigint, inertia decimal(38,0)"
)


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting ``clusters`` centroids in up to ``rounds`` iterations, on vectors of length ``dimensions``.

    Each component x is quantised to the integer ``floor(scale * x)``. The initial centroids are the vectors with the
    lowest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    dimensions: int
    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 3


@dataclass(frozen=True)
class ClusteringResult:
    """``assignments`` (vec_id, cluster, squared distance) and ``centroids`` (cluster, centroid, size, inertia)."""

    assignments: DataFrame
    centroids: DataFrame


@dataclass(frozen=True)
class _BoundingBox:
    """The bounding box of all vectors and centroids. Using offsets from its ``origin`` keeps sums within 64 bits."""

    origin: np.ndarray
    extent: int

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.extent)

    def offsets(self, vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(-1, len(self.origin)) - self.origin

    def unpack(self, packed: bytes) -> np.ndarray:
        return (
            np.frombuffer(packed, self.dtype)
            .reshape(-1, len(self.origin))
            .astype(np.int64)
        )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


def find_candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the indices of the centroids that may be nearest, or tied for nearest, to a point in the bounding box."""
    min_distances = _squared_norms(np.clip(centroids, low, high) - centroids)
    max_distances = _squared_norms(np.maximum(centroids - low, high - centroids))
    candidate_ids = np.flatnonzero(min_distances <= max_distances.min())
    reference_centroid = centroids[max_distances.argmin()]
    # The difference of two squared distances is linear, so only each candidate's most favourable corner needs checking.
    corners = np.where(centroids[candidate_ids] > reference_centroid, high, low)
    return candidate_ids[
        _squared_norms(corners - centroids[candidate_ids])
        <= _squared_norms(corners - reference_centroid)
    ]


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, candidate_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.stack(
        [
            _squared_norms(vectors - centroids[cluster_id])
            for cluster_id in candidate_ids
        ]
    )
    return candidate_ids[distances.argmin(axis=0)], distances.min(axis=0)


def _add_hilbert_keys(
    space: _BoundingBox, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grid_cells = (space.offsets(batch["vector"]) << _HILBERT_BITS) // (
            space.extent + 1
        )
        yield batch.append_column(
            "place", pa.array(hilbert_keys(grid_cells, _HILBERT_BITS), pa.binary())
        )


def _pack_blocks(
    space: _BoundingBox, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = range(0, len(batch), size)
        blocks = np.split(
            space.offsets(batch["vector"]).astype(space.dtype), starts[1:]
        )
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([*starts, len(batch)], batch["vec_id"]),
                "offsets": [block.tobytes() for block in blocks],
                "low": [block.min(axis=0).tobytes() for block in blocks],
                "high": [block.max(axis=0).tobytes() for block in blocks],
                "total": [
                    block.sum(axis=0, dtype=np.int64).tobytes() for block in blocks
                ],
            }
        )


def _iter_blocks_with_candidates(
    space: _BoundingBox, centroids: np.ndarray, batch: pa.RecordBatch
) -> Iterator[tuple[dict, np.ndarray]]:
    for block in batch.select(["offsets", "low", "high", "total"]).to_pylist():
        yield block, find_candidate_centroids(
            space.unpack(block["low"]), space.unpack(block["high"]), centroids
        )


def _compute_partial_sums(
    space: _BoundingBox, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per centroid, the componentwise sum of the partition's vectors assigned to it, followed by their count."""
    sums = np.zeros_like(centroids)
    counts = np.zeros(len(centroids), np.int64)
    for batch in batches:
        for block, candidate_ids in _iter_blocks_with_candidates(
            space, centroids, batch
        ):
            if len(candidate_ids) == 1:
                sums[candidate_ids] += np.frombuffer(block["total"], np.int64)
                counts[candidate_ids] += len(block["offsets"]) // len(block["low"])
                continue
            vectors = space.unpack(block["offsets"])
            labels, _ = _find_nearest_centroids(vectors, centroids, candidate_ids)
            counts += np.bincount(labels, minlength=len(centroids))
            for cluster_id in candidate_ids:
                sums[cluster_id] += vectors[labels == cluster_id].sum(axis=0)
    yield pa.record_batch(
        {
            "cluster": np.arange(len(sums)),
            "sums": np.column_stack([sums, counts]).tolist(),
        }
    )


def _assign_clusters(
    space: _BoundingBox, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = _iter_blocks_with_candidates(space, centroids, batch)
        block_assignments = [
            _find_nearest_centroids(
                space.unpack(block["offsets"]), centroids, candidate_ids
            )
            for block, candidate_ids in blocks
        ]
        labels, distances = map(np.concatenate, zip(*block_assignments, strict=True))
        ids = batch["ids"].flatten()
        yield pa.record_batch(
            {"vec_id": ids, "cluster": labels.astype(np.int32), "distance": distances}
        )


def _quantise_vectors(
    vectors: DataFrame, config: KMeansConfig, column: str
) -> DataFrame:
    input_df = project(
        vectors,
        vec_id="CAST(vec_id AS BIGINT)",
        given=f"CAST(`{column}` AS ARRAY<DOUBLE>)",
    )
    valid_df = input_df.filter(
        f"size(given) = {config.dimensions} AND forall(given, x -> abs(x) < double('infinity'))"
    )
    return project(
        valid_df, "vec_id", vector=f"transform(given, x -> floor({config.scale} * x))"
    )


def _sample_initial_centroids(
    vectors: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    hashed_df = extend(
        vectors, lot=f"coalesce(sha2(concat('{config.seed}:', vec_id), 256), 'last')"
    )
    return [
        row.vector
        for row in hashed_df.orderBy("lot", "vector").limit(config.clusters).collect()
    ]


def _collect_saved_centroids(
    centroids: DataFrame, config: KMeansConfig
) -> list[list[int]]:
    rows = (
        centroids.select("cluster", "centroid")
        .orderBy("cluster")
        .limit(config.clusters + 1)
        .collect()
    )
    all_complete = all(
        len(row.centroid or []) == config.dimensions and None not in row.centroid
        for row in rows
    )
    if not (
        all_complete
        and 0 < len(rows) <= config.clusters
        and [row.cluster for row in rows] == list(range(len(rows)))
    ):
        raise ValueError(
            f"Expected 1 to {config.clusters} centroids of {config.dimensions} components, numbered from 0."
        )
    return [row.centroid for row in rows]


def _compute_bounding_box(
    vectors: DataFrame, centroids: list[list[int]]
) -> _BoundingBox:
    bounds_df = (
        vectors.selectExpr("posexplode(vector)")
        .groupBy("pos")
        .agg(*to_aliased_columns(low="min(col)", high="max(col)"))
    )
    corners = list(zip(*sorted(bounds_df.collect()), strict=True))[1:]
    lows, highs = (
        list(map(agg_func, zip(*corners, *centroids, strict=True)))
        for agg_func in (min, max)
    )
    extents = [high - low for low, high in zip(lows, highs, strict=True)]
    if (
        sum(extent**2 for extent in extents) >= 2**63
        or max(-min(lows), max(highs)) >= 2**63 - 1
    ):
        raise ValueError(
            "The vectors lie too far out for exact 64-bit distances; use a lower scale."
        )
    return _BoundingBox(np.array(lows), max(extents))


def _build_blocks(
    vectors: DataFrame, space: _BoundingBox, size: int, staging: StagingArea
) -> DataFrame:
    keyed_df = vectors.mapInArrow(
        partial(_add_hilbert_keys, space), f"{vectors.schema.toDDL()}, place binary"
    )
    # Including the row id in the range key avoids partition skew, even if a third of all rows share one vector.
    sorted_df = (
        keyed_df.repartitionByRange("place", "row")
        .sortWithinPartitions("place")
        .select("vec_id", "vector")
    )
    return staging.keep(
        sorted_df.mapInArrow(partial(_pack_blocks, space, size), _BLOCK_SCHEMA)
    )


def _exact_sum(column: str) -> str:
    return f"sum(CAST({column} AS DECIMAL(28,0)))"


def _update_centroids(
    blocks: DataFrame, space: _BoundingBox, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    partial_sums = blocks.drop("ids").mapInArrow(
        partial(_compute_partial_sums, space, centroids),
        "cluster bigint, sums array<bigint>",
    )
    totals = partial_sums.selectExpr("cluster", "posexplode(sums)").groupBy(
        "cluster", "pos"
    )
    totals = [
        int(row.total)
        for row in sorted(
            totals.agg(*to_aliased_columns(total=_exact_sum("col"))).collect()
        )
    ]
    updated_centroids = centroids.copy()
    for cluster_id, (*sums, count) in enumerate(
        batched(totals, centroids.shape[1] + 1)
    ):
        if count:
            updated_centroids[cluster_id] = [total // count for total in sums]
    return updated_centroids


def cluster_vectors(
    vectors: DataFrame,
    config: KMeansConfig,
    column: str = "embedding",
    block_vectors: int = VECTORS_PER_BLOCK,
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Cluster rows by their vector in ``column``. The result is independent of partitioning and ``block_vectors``.

    Each vector is assigned to the nearest centroid, with ties going to the lowest cluster id. Each centroid is updated
    to the floor of its vectors' mean, or left unchanged if its cluster is empty. Rows are dropped if their vector is
    null, has the wrong length, or has a null, infinite or NaN component. Duplicate rows and ids all count. When
    sampling the initial centroids, null ids sort last and equal ids are ordered by vector. With fewer vectors than
    clusters there is one centroid per vector, and empty input gives empty results. Other columns are ignored. Raises
    ``ValueError`` if the vectors are too far apart for 64-bit distances.

    To warm-start, pass the ``centroids`` of an earlier clustering at the same scale as ``start``.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    with steps(spark) as staging:
        quantised_df = staging.keep(
            extend(
                _quantise_vectors(vectors, config, column),
                row="monotonically_increasing_id()",
            )
        )
        initial_centroids = (
            _sample_initial_centroids(quantised_df, config)
            if start is None
            else _collect_saved_centroids(start, config)
        )
        if not initial_centroids:
            return ClusteringResult(
                spark.createDataFrame([], _ASSIGNMENT_SCHEMA),
                spark.createDataFrame([], _CENTROID_SCHEMA),
            )

        space = _compute_bounding_box(quantised_df, initial_centroids)
        blocks, centroids = (
            _build_blocks(quantised_df, space, block_vectors, staging),
            np.array(initial_centroids) - space.origin,
        )
        for _ in range(config.rounds):
            previous_centroids, centroids = centroids, _update_centroids(
                blocks, space, centroids
            )
            if (previous_centroids == centroids).all():
                break
        assignments = keep(
            blocks.mapInArrow(
                partial(_assign_clusters, space, centroids), _ASSIGNMENT_SCHEMA
            )
        )

    cluster_stats = assignments.groupBy("cluster").agg(
        *to_aliased_columns(size="count(*)", inertia=_exact_sum("distance"))
    )
    cluster_stats = {
        cluster_id: stats for cluster_id, *stats in cluster_stats.collect()
    }
    final_centroids = enumerate((centroids + space.origin).tolist())
    centroid_rows = [
        (cluster_id, centroid, *cluster_stats.get(cluster_id, (0, Decimal(0))))
        for cluster_id, centroid in final_centroids
    ]
    return ClusteringResult(
        assignments, spark.createDataFrame(centroid_rows, _CENTROID_SCHEMA)
    )


def assign_vectors(
    vectors: DataFrame,
    centroids: DataFrame,
    config: KMeansConfig,
    column: str = "embedding",
) -> ClusteringResult:
    """Assign new vectors to the saved ``centroids`` without updating the centroids.

    Sizes and inertias are computed from the given vectors, so they can be used to measure data drift. Invalid rows and
    ties are handled as in ``cluster_vectors``. Empty input returns every centroid with size 0.
    """
    return cluster_vectors(vectors, replace(config, rounds=0), column, start=centroids)
