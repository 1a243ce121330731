"""Test clustering against a reference k-means implementation that uses Python integers."""

import math
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from deedworks.llm.clustering import (
    KMeansConfig,
    assign_vectors,
    find_candidate_centroids,
    cluster_vectors,
)
from deedworks.llm.queries import embedding_clusters
from deedworks.llm.support.hilbert import hilbert_keys
from tests.llm.texts import read_rows
from tests.support import create_frame, sort_rows, collect_sorted


def embeddings_frame(spark, rows):
    clashing_columns = (
        f"1 AS {name}"
        for name in "vector given row place lot cluster distance pos col".split()
    )
    return create_frame(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", *clashing_columns)


def reference_k_means(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    init_keys = (
        (vec_id is None, sha256(f"{config.seed}:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in valid_rows
    )
    centroids = [vector for *_, vector in sorted(init_keys)[: config.clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in valid_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels, strict=True)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]
    return (
        sort_rows(
            (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in valid_rows
        ),
        centroids,
    )


def assert_matches_reference_k_means(spark, rows, config, **options):
    result = cluster_vectors(embeddings_frame(spark, rows), config, **options)
    assignments, centroids = reference_k_means(rows, config)
    assert collect_sorted(result.assignments) == assignments
    distances_by_cluster = [
        [row[2] for row in assignments if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected_centroids = [
        (cluster_id, centroids[cluster_id], len(distances), sum(distances))
        for cluster_id, distances in enumerate(distances_by_cluster)
    ]
    assert collect_sorted(result.centroids) == expected_centroids


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_hilbert_bounding_boxes_prune_most_centroids_but_keep_nearest():
    rng = np.random.default_rng(0)
    centroids = rng.integers(100, 900, (8, 64))
    vectors = centroids[rng.integers(8, size=8192)] + rng.integers(-60, 60, (8192, 64))
    keys = hilbert_keys(vectors >> 6, 4)
    candidates_by_block = []
    for block in np.split(vectors[sorted(range(8192), key=keys.__getitem__)], 64):
        candidates_by_block.append(
            find_candidate_centroids(block.min(axis=0), block.max(axis=0), centroids)
        )
        assert set(
            ((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ) <= set(candidates_by_block[-1])
    assert sum(len(candidates) == 1 for candidates in candidates_by_block) > 40


def test_pruning_keeps_centroids_nearest_or_tied_anywhere_in_bounding_box():
    rng = np.random.default_rng(1)
    for _ in range(500):
        centroids, (low, high) = rng.integers(0, 9, (6, 3)), np.sort(
            rng.integers(0, 9, (2, 3)), axis=0
        )
        points = np.array(list(product(*map(range, low, high + 1))))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = np.flatnonzero(
            (distances == distances.min(axis=1, keepdims=True)).any(axis=0)
        )
        assert set(nearest) <= set(find_candidate_centroids(low, high, centroids))


def test_bounding_box_wide_only_where_centroids_are_equal_has_one_candidate():
    assert find_candidate_centroids(
        np.array([0, 0]), np.array([4, 1000]), np.array([[10, 500], [2, 500]])
    ).tolist() == [1]


def test_saved_centroids_can_resume_training_and_assign_new_vectors(spark):
    rng = random.Random(2)
    config = KMeansConfig(2, clusters=3, rounds=1, scale=1)
    rows = [(vec_id, [rng.uniform(0, 99), rng.uniform(0, 99)]) for vec_id in range(80)]
    first_round_centroids = reference_k_means(rows, config)[1]
    saved_df = create_frame(
        spark, enumerate(first_round_centroids), "cluster int, centroid array<bigint>"
    )
    resumed = cluster_vectors(embeddings_frame(spark, rows), config, start=saved_df)
    assert (
        collect_sorted(resumed.assignments)
        == reference_k_means(rows, KMeansConfig(2, clusters=3, rounds=2, scale=1))[0]
    )

    distances = [(x + 500) ** 2 + (y - 7) ** 2 for x, y in first_round_centroids]
    assigned = assign_vectors(
        embeddings_frame(spark, [(1, [-500.0, 7.0]), (2, None)]), saved_df, config
    )
    assert collect_sorted(assigned.assignments) == [
        (1, distances.index(min(distances)), min(distances))
    ]
    empty_clusters = [
        (cluster_id, centroid, 0, 0)
        for cluster_id, centroid in enumerate(first_round_centroids)
    ]
    assert (
        collect_sorted(
            assign_vectors(embeddings_frame(spark, []), saved_df, config).centroids
        )
        == empty_clusters
    )
    with pytest.raises(ValueError, match="numbered from 0"):
        assign_vectors(
            embeddings_frame(spark, rows), saved_df.filter("cluster > 0"), config
        )


@pytest.mark.parametrize("block_vectors", [3, 256])
def test_clustering_handles_ties_duplicates_and_invalid_rows(cluster, block_vectors):
    rng = random.Random(block_vectors)
    blobs = [
        [rng.choice([-9, 0, 7]) + rng.randint(-2, 2) / 2 for _ in range(2)]
        for _ in range(300)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate([*blobs, *[[-0.25, 0.25]] * 150, *invalid_vectors]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
        (None, blobs[0]),
    ]
    assert_matches_reference_k_means(
        cluster,
        rows,
        KMeansConfig(2, clusters=12, rounds=4, scale=2),
        block_vectors=block_vectors,
    )


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0]] * 3, [[1e15], [1e15 + 2e6], [1e15 + 7]]]
)
def test_fewer_vectors_than_clusters(spark, vectors):
    assert_matches_reference_k_means(
        spark, list(zip([None, 5, 5], vectors, strict=False)), KMeansConfig(1)
    )


def test_rejects_distances_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="lower scale"):
        cluster_vectors(
            embeddings_frame(spark, [(1, [0.0]), (2, [1e30])]), KMeansConfig(1)
        )


def test_sample_embeddings_match_reference_k_means(compiling, sample_dir):
    assignments, centroids = reference_k_means(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding"), KMeansConfig(64)
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert collect_sorted(embedding_clusters(compiling(), sample_dir)) == expected
