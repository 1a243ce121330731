"""Cluster near-duplicate documents using a similarity index, without materialising all pairs in any group.

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that one is indexed.
2. Index buckets with the same leader (first document) are merged into one *candidate group*, identified by the
   ``circle`` column. Documents that share a bucket share a group, and the many buckets shared by a few
   near-duplicates collapse into a single group.
3. Large groups are regrouped by prefix filtering: any two near-duplicates must share one of their rarest shingles.
   This splits groups that only share a template or a long passage, without losing any links.
4. Each group is partitioned into *blocks* of bounded size. One task per block compares signatures, verifies candidate
   pairs on their full shingle sets, and emits only enough links to span the clusters it found.
5. Blocks in a group are compared pairwise, unless both lie entirely in the group's largest cluster. The cost of a huge
   group of near-duplicates is therefore proportional to its size times the number of members outside that cluster.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.llm.support.arrays import lengths_to_offsets
from deedworks.llm.support.buckets import find_bucket_followers
from deedworks.llm.support.staging import stage_with_texts, steps
from deedworks.llm.support.tasks import iter_text_chunks, map_chunks, utf8
from deedworks.llm.support.words import shingle_sets
from deedworks.operators.components import connected_components
from deedworks.operators.keyed import skew_join, filter_by_keys
from deedworks.sources.scratch import StagingArea, keep

BLOCK_BYTES = 2**22
# Per-document overhead added to the text size. It bounds the number of documents, and thus comparisons, per task.
_DOCUMENT_BYTES = 1024
# Above this group size, counting shingles for prefix filtering is cheaper than comparing all pairs.
LARGE_GROUP_THRESHOLD = 32


@dataclass(frozen=True)
class SimilarityIndex(ABC):
    """Generates candidate pairs of documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more."""

    shingle_words: int = 5
    min_percent: int = 75
    seed: int = 1

    @property
    @abstractmethod
    def dtype(self) -> np.dtype:
        """The dtype of the signature values."""

    @abstractmethod
    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set."""

    @abstractmethod
    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit bucket keys per signature."""

    @abstractmethod
    def proposes(self, matches: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs, given one row per pair marking where the signatures match."""


def _compute_sketches(index: SimilarityIndex, chunk: pa.RecordBatch) -> dict:
    sets = shingle_sets(utf8(chunk["text"]), index.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [
            blake2b(shingles.tobytes(), digest_size=16).digest() for shingles in sets
        ],
        "signature": [signature.tobytes() for signature in index.signatures(sets)],
    }


def _build_bucket_entries(index: SimilarityIndex, chunk: pa.RecordBatch) -> dict:
    keys = index.keys(
        np.frombuffer(b"".join(utf8(chunk["signature"])), index.dtype).reshape(
            len(chunk), -1
        )
    )
    return {
        "key": keys.ravel().view(np.int64),
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), keys.shape[1]),
    }


def _similar(
    shingles: np.ndarray, candidates: list[np.ndarray], min_percent: int
) -> np.ndarray:
    """Return a mask of the sorted, non-empty ``candidates`` that meet the Jaccard threshold with ``shingles``."""
    sizes = np.array([len(candidate) for candidate in candidates])
    flattened = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, flattened), mode="clip") == flattened
    )
    overlap = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
    return 100 * overlap >= min_percent * (len(shingles) + sizes - overlap)


def _link_candidates(index: SimilarityIndex, table: pa.Table) -> pa.Table:
    """Verify the candidate pairs among one task's documents and return the links that merge their clusters.

    Pairs already in the same cluster are skipped. The group leader and the most likely matches come first, so a
    near-duplicate needs about one comparison.
    """
    table = table.take(
        np.argsort(table["class_id"].to_numpy() != table["circle"].to_numpy())
    )
    texts = table["text"].combine_chunks()
    sets = [
        shingles
        for chunk in iter_text_chunks(texts)
        for shingles in shingle_sets(utf8(texts[chunk]), index.shingle_words)
    ]
    has_words = np.array([len(shingles) > 0 for shingles in sets])
    initial_ids = table["class_id"].to_numpy()[has_words]
    sets = [shingles for shingles in sets if len(shingles)]
    signatures = index.signatures(sets)
    cluster_ids = initial_ids.copy()
    for doc in range(1, len(sets)):
        others = np.flatnonzero(cluster_ids[:doc] != cluster_ids[doc])
        matches = signatures[others] == signatures[doc]
        is_candidate = index.proposes(matches)
        pending = others[is_candidate][np.argsort(-matches[is_candidate].sum(axis=1))]
        batch_size = 1
        while len(pending):
            batch, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                batch_size * 8,
            )
            verified = batch[
                _similar(sets[doc], [sets[other] for other in batch], index.min_percent)
            ]
            if len(verified):
                merged_ids = cluster_ids[[doc, *verified]]
                cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
                pending = pending[cluster_ids[pending] != cluster_ids[doc]]
    changed = cluster_ids != initial_ids
    return pa.table({"doc_id": initial_ids[changed], "other_id": cluster_ids[changed]})


def _find_links(
    index: SimilarityIndex, assignments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each document in ``assignments`` to its ``tasks`` within its group and return the verified links."""

    def link_task(table: pa.Table) -> pa.Table:
        return _link_candidates(index, table)

    texts_by_id = texts.groupBy("doc_id").agg(
        *to_aliased_columns(texts="collect_set(text)")
    )
    task_rows = project(
        assignments.join(texts_by_id, "doc_id"),
        "circle",
        "class_id",
        text="explode(texts)",
        task="explode(tasks)",
    )
    return task_rows.groupBy("circle", "task").applyInArrow(
        link_task, "doc_id bigint, other_id bigint"
    )


def _build_candidate_groups(
    index: SimilarityIndex, unique_docs: DataFrame, stage: StagingArea
) -> DataFrame:
    def to_bucket_entries(df: DataFrame) -> DataFrame:
        return map_chunks(
            df,
            partial(_build_bucket_entries, index),
            "key bigint, doc_id bigint",
            sized_by="signature",
        )

    followers = find_bucket_followers(unique_docs, to_bucket_entries, stage)
    return project(
        followers,
        circle="leader_doc_id",
        doc_id="explode(array(doc_id, leader_doc_id))",
    ).distinct()


def _assign_intra_block_tasks(members: DataFrame) -> DataFrame:
    """Assign one task per block. The group leader is replicated to every block to connect its near-duplicates."""
    tasks_expr = "IF(doc_id = circle, sequence(0L, blocks - 1), array(pmod(xxhash64(circle, doc_id), blocks)))"
    return project(members, "circle", "doc_id", class_id="doc_id", tasks=tasks_expr)


def _shingles(index: SimilarityIndex, chunk: pa.RecordBatch) -> dict:
    sets = shingle_sets(utf8(chunk["text"]), index.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    id_columns = {
        column: np.repeat(chunk[column].to_numpy(), sizes)
        for column in ("owner", "doc_id")
    }
    return {
        "shingle": np.concatenate(sets).view(np.int64),
        **id_columns,
        "size": np.repeat(sizes, sizes),
    }


def group_by_prefix_filter(
    index: SimilarityIndex, texts: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return (``circle``, ``doc_id``) rows such that any two texts meeting the similarity threshold share a group.

    With shingles ordered from rare to common, the overlap of two texts is bounded by the number of shingles each has
    left from their first shared one onwards (``room``). That shingle must fall within the smaller text's prefix.
    """
    percent = index.min_percent
    texts = extend(texts, owner="xxhash64(doc_id, text)")
    schema = "shingle bigint, owner bigint, doc_id bigint, size bigint"
    shingles = map_chunks(
        texts.select("owner", "doc_id", "text"), partial(_shingles, index), schema
    )
    # Shingles that occur only once sort first and cannot match, so `room` is counted from the end.
    shared = shingles.join(
        stage.keep(shingles.groupBy("shingle").count().filter("count > 1")), "shingle"
    )
    per_text = shared.groupBy("owner", "doc_id", "size")
    per_text = per_text.agg(
        *to_aliased_columns(
            shared="sort_array(collect_set(struct(count, shingle)), false).shingle"
        )
    )
    entries = per_text.selectExpr(
        "doc_id", "size", "posexplode(shared) AS (place, shingle)"
    )
    entries = stage.keep(
        extend(entries, room="place + 1L")
        .drop("place")
        .filter(f"100 * room >= {percent} * size")
    )

    def overlap_condition(other_size: str) -> str:
        return f"{100 + percent} * room >= {percent} * (size + {other_size})"

    leaders = (
        entries.filter(overlap_condition("size"))
        .groupBy("shingle")
        .agg(*to_aliased_columns(circle="min(doc_id)", least="min(size)"))
    )
    candidates = skew_join(entries, leaders, "shingle").filter(
        f"doc_id <> circle AND {overlap_condition('least')}"
    )
    return project(
        candidates, "circle", doc_id="explode(array(doc_id, circle))"
    ).distinct()


def _split_large_groups(
    index: SimilarityIndex, members: DataFrame, texts: DataFrame, stage: StagingArea
) -> DataFrame:
    size_flags = members.groupBy("circle").agg(
        *to_aliased_columns(crowded=f"count(*) > {LARGE_GROUP_THRESHOLD}")
    )
    flagged, metrics = stage.keep_with(
        skew_join(members, size_flags, "circle"), crowded="count_if(crowded)"
    )
    if not metrics["crowded"]:
        return members
    regrouped = group_by_prefix_filter(
        index, filter_by_keys(texts, flagged.filter("crowded"), ["doc_id"]), stage
    )
    return stage.keep(
        flagged.filter("NOT crowded").drop("crowded").unionByName(regrouped).distinct()
    )


def _assign_cross_block_tasks(
    members: DataFrame, links: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign one task per pair of blocks where at least one is outside the group's largest cluster.

    Members that are not yet in the largest cluster get the lowest block numbers.
    """
    members = extend(
        members.join(links, "doc_id", "left"), class_id="coalesce(other_id, doc_id)"
    )
    cluster_weights = members.groupBy("circle", "class_id").agg(
        *to_aliased_columns(weight="sum(weight)")
    )
    layout = cluster_weights.groupBy("circle").agg(
        *to_aliased_columns(
            largest="max(struct(weight, class_id)).class_id",
            inside=f"ceil(max(weight) / {block_bytes})",
            outside=f"ceil((sum(weight) - max(weight)) / {block_bytes})",
        )
    )
    block_expr = "IF(class_id = largest, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    other_blocks_expr = "array_remove(sequence(0L, IF(block < outside, outside + inside, outside) - 1), block)"
    tasks_expr = f"transform({other_blocks_expr}, other -> least(block, other) * (outside + inside) + greatest(block, other))"
    assigned = extend(
        skew_join(members, layout.filter("outside > 0"), "circle"), block=block_expr
    )
    return project(assigned, "circle", "doc_id", "class_id", tasks=tasks_expr)


def find_duplicate_clusters(
    docs: DataFrame, index: SimilarityIndex, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id reachable through verified links.

    Null texts and texts without words are never linked. Rows with the same id share a cluster. Rows with a null id are
    never linked and get a null ``class_id``. ``block_bytes`` bounds memory per task and does not affect the result.
    """
    with steps(docs.sparkSession) as stage:
        schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
        sketches = stage.keep(
            map_chunks(
                docs.select("doc_id", "text"), partial(_compute_sketches, index), schema
            )
        )
        linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        unique_docs = stage.keep(
            linkable.groupBy("digest").agg(
                *to_aliased_columns(doc_id="min(doc_id)", signature="min(signature)")
            )
        )
        exact_links = linkable.join(
            project(unique_docs, "digest", other_id="doc_id"), "digest"
        ).select("doc_id", "other_id")

        members = _build_candidate_groups(
            index, unique_docs.select("doc_id", "signature"), stage
        )
        members, texts = stage_with_texts(members, ["doc_id"], docs, stage)
        texts = stage.keep(
            extend(texts, weight=f"octet_length(text) + {_DOCUMENT_BYTES}L")
        )
        members = _split_large_groups(index, members, texts, stage)
        members = members.join(
            texts.groupBy("doc_id").agg(*to_aliased_columns(weight="max(weight)")),
            "doc_id",
        )
        block_counts = members.groupBy("circle").agg(
            *to_aliased_columns(blocks=f"ceil(sum(weight) / {block_bytes})")
        )
        members, metrics = stage.keep_with(
            skew_join(members, block_counts, "circle"), divided="count_if(blocks > 1)"
        )

        links = stage.keep(
            _find_links(index, _assign_intra_block_tasks(members), texts)
        )
        links = connected_components(links.union(exact_links)).toDF(
            "doc_id", "other_id"
        )
        clusters = extend(
            sketches.join(links, "doc_id", "left"),
            class_id="coalesce(other_id, doc_id)",
        )
        if metrics["divided"]:
            cross_block_links = _find_links(
                index,
                _assign_cross_block_tasks(
                    members.filter("blocks > 1"), links, block_bytes
                ),
                texts,
            )
            clusters = clusters.join(
                connected_components(cross_block_links).toDF("class_id", "lowest"),
                "class_id",
                "left",
            )
            clusters = extend(clusters, class_id="coalesce(lowest, class_id)")
        return keep(clusters.select("doc_id", "n_shingles", "class_id"))
