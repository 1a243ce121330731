"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures."""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.llm.support.arrays import mix64, random_uint64
from deedworks.llm.support.linking import (
    BLOCK_BYTES,
    SimilarityIndex,
    find_duplicate_clusters,
)
from deedworks.llm.support.minhash import min_hashes
from deedworks.llm.support.staging import join_ids
from deedworks.operators.keyed import first_row_per_key
from deedworks.sources.scratch import keep


@dataclass(frozen=True)
class HammingIndex(SimilarityIndex):
    """Index that finds every pair of signatures within a Hamming distance of ``max_distance``.

    A signature keeps the lowest ``bits`` of each MinHash value and is split into ``chunks`` of ``chunk_size`` values.
    By the pigeonhole principle, such a pair has a chunk with at most ``chunk_errors`` mismatches. Each chunk is indexed
    once per combination of possible mismatch positions, with those positions omitted, so the pair shares a key.

    With the defaults, a pair at exactly 75% similarity is missed in 2 of 100,000 cases; see ``miss_probability``.
    """

    bits: int = 16
    chunks: int = 32
    chunk_size: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not (
            1 <= self.bits <= 32
            and self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_size
        ):
            raise ValueError(
                "Expected 1 to 32 bits, at least one chunk, and fewer errors than a chunk has values."
            )

    @property
    def length(self) -> int:
        """Number of values in a signature."""
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """Largest Hamming distance that guarantees a chunk with at most ``chunk_errors`` mismatches."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures beyond ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        missed_distances = range(self.max_distance + 1, self.length + 1)
        return sum(
            comb(self.length, d) * p_mismatch**d * (1 - p_mismatch) ** (self.length - d)
            for d in missed_distances
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        return (
            min_hashes(shingle_sets, self.length, self.seed) & (2**self.bits - 1)
        ).astype(self.dtype)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        hashes = mix64(signatures + random_uint64(self.length, self.seed + 1)).reshape(
            -1, self.chunks, self.chunk_size
        )
        position_subsets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.hstack(
            [hashes[:, :, positions].sum(axis=2) for positions in position_subsets]
        )

    def proposes(self, matches: np.ndarray) -> np.ndarray:
        return self.length - matches.sum(axis=1) <= self.max_distance


def find_near_duplicates(
    docs: DataFrame,
    index: HammingIndex = HammingIndex(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, verifying each edge on the full shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the cluster) and ``kept`` (whether the row
    has that id) for each row. Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one
    shingle yields a single shingle; a null or blank text yields none and remains a singleton. Rows with the same id
    belong to the same cluster. A row with a null id is a singleton with a null ``component_id`` and is kept. Texts are
    processed in full, and other columns are ignored. Empty input produces empty output.
    """
    clusters = find_duplicate_clusters(docs, index, block_bytes)
    return project(
        clusters,
        "doc_id",
        "n_shingles",
        component_id="class_id",
        kept="doc_id <=> class_id",
    )


def drop_near_duplicates(
    docs: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, breaking ties by lowest text and preserving all columns.

    Rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, index).filter("doc_id IS NOT NULL")
    id_counts = clusters.groupBy("doc_id", "kept").agg(
        *to_aliased_columns(copies="count(*)")
    )
    duplicate_ids = keep(
        id_counts.filter("NOT kept OR copies > 1").select("doc_id", "kept")
    )
    duplicate_count = duplicate_ids.count()
    rows = project(docs, "doc_id", doc="struct(*)")
    deduplicated = join_ids(rows, duplicate_ids, duplicate_count, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_id_rows = join_ids(
            rows, repeated_ids, duplicate_count, "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_row_per_key(repeated_id_rows, ["doc_id"], ["doc.text NULLS LAST"])
        )
    return deduplicated.select("doc.*")
