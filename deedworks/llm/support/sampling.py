"""Size-bounded stratified samples of labelled texts for training classifiers."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, literal, to_aliased_columns, is_in
from deedworks.llm.support.staging import steps
from deedworks.llm.support.tasks import utf8

MAX_LABELS = 1000


@dataclass(frozen=True)
class Sample:
    """Untruncated sampled texts, their labels, and the total row count per label before sampling."""

    texts: list[bytes]
    labels: list
    totals: dict


def _count_per_label(df: DataFrame) -> dict:
    counts = dict(df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    return counts


def _stratified_sample(labelled: DataFrame, counts: dict, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the distinct rows round-robin across labels, adding a per-label ``rank``."""
    count_expr = f"map({', '.join(f'{literal(label)}, {count}L' for label, count in counts.items())})[label]"
    # A uniform hash times the label count estimates the rank. Prefiltering with a wide margin leaves few rows to sort.
    candidates = labelled.filter(
        f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53}D * {count_expr} <= {2 * max_rows + 100}"
    )
    ranked = extend(
        candidates,
        rank="row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id), doc_id)",
    )
    return ranked.orderBy("rank", "label").limit(max_rows)


def _limit_to_byte_budget(rows: list[Row], max_bytes: int) -> list[Row]:
    """Select each label's first text, then add texts while they fit, favouring the label with the fewest bytes."""
    label_budget = max_bytes / len({row.label for row in rows})
    bytes_used = Counter()
    queue = []
    # Texts larger than the per-label budget sort last within their label, so they cannot displace smaller ones.
    for row in sorted(rows, key=lambda row: (max(row.size, label_budget), row.rank)):
        is_optional = row.label in bytes_used
        bytes_used[row.label] += row.size
        queue.append((is_optional, bytes_used[row.label], row))
    queue.sort()
    totals = accumulate(row.size for *_, row in queue)
    return [
        row
        for (optional, _, row), total in zip(queue, totals, strict=True)
        if total <= max_bytes or not optional
    ]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    text_filter: str = "text <> ''",
) -> Sample:
    """Sample up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``, balanced across labels.

    ``labels`` has the columns ``doc_id`` and ``label``; rows with a null in either are ignored. Only texts matching
    ``text_filter`` are eligible. Budget unused by rare labels goes to the others. Every label with an eligible text
    gets at least one regardless of length, and only those texts can exceed ``max_bytes``. If texts share an id, the
    one that sorts first is used. Selection is based on a hash of the id, so it is independent of row order.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    docs = docs.select("doc_id", "text").filter(text_filter)
    totals = _count_per_label(labels)
    with steps(docs.sparkSession) as stage:
        labelled = stage.keep(
            labels.select("doc_id", "label")
            .join(docs, "doc_id", "left_semi")
            .distinct()
        )
        if not (counts := _count_per_label(labelled)):
            return Sample([], [], totals)
        if len(counts) > max_rows:
            raise ValueError(
                f"A sample of {max_rows} rows cannot hold all {len(counts)} labels."
            )
        sampled_docs = docs.join(
            F.broadcast(_stratified_sample(labelled, counts, max_rows)), "doc_id"
        )
        text_per_id = sampled_docs.groupBy("label", "rank").agg(
            *to_aliased_columns(text="min(text)")
        )
        deduplicated = text_per_id.groupBy("label", "text").agg(
            *to_aliased_columns(rank="min(rank)")
        )
        texts = stage.keep(
            extend(deduplicated, size="octet_length(text)", lot="xxhash64(label, rank)")
        )
        selected_keys = [
            row.lot
            for row in _limit_to_byte_budget(texts.drop("text").collect(), max_bytes)
        ]
        table = texts.filter(is_in("lot", selected_keys)).toArrow()
    index_by_key = {key: i for i, key in enumerate(table["lot"].to_pylist())}
    table = table.take([index_by_key[key] for key in selected_keys])
    return Sample(utf8(table["text"]), table["label"].to_pylist(), totals)
