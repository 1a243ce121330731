"""Surrogate ids for business keys: look up existing ids and assign new ones in arrival order."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, literal, to_aliased_columns, project
from deedworks.operators.keyed import (
    min_id_per_key,
    filter_by_keys,
    union_all,
    union_padded,
)
from deedworks.operators.ordering import sort_into_slices, number_rows
from deedworks.sources.scratch import StagingArea

# The records of a low-cardinality table are broadcast if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 10 * 2**20
_RECORD_BYTES = 100


def get_max_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the maximum of each table's first column, or 0 for an empty table."""
    max_id_dfs = (
        project(df, name=literal(name), id=f"coalesce(max({df.columns[0]}), 0)")
        for name, df in tables.items()
    )
    return dict(union_all(max_id_dfs).collect())


def get_max_id(table: DataFrame) -> int:
    """Return the result of ``get_max_ids`` for a single table."""
    return get_max_ids({"": table})[""]


def assign_ids(
    candidates: DataFrame,
    key: str,
    id_column: str,
    existing: DataFrame,
    last_id: int,
    *tiebreakers: str,
) -> DataFrame:
    """Add ``id_column`` and ``is_new`` to ``candidates``, which must have one row per ``key`` and a ``row_seq``.

    Existing keys keep their ids. New keys are numbered from ``last_id + 1`` in ``row_seq`` order, so the
    ids do not depend on how the input was partitioned. The result is checkpointed.
    """
    matched = candidates.join(min_id_per_key(existing, key, id_column), key, "left")
    numbered = number_rows(
        matched,
        [f"{id_column} IS NOT NULL", "row_seq", *tiebreakers],
        "_number",
        last_id,
    )
    resolved = extend(
        numbered,
        is_new=f"{id_column} IS NULL",
        **{id_column: f"coalesce({id_column}, _number)"},
    )
    return resolved.drop("_number")


@dataclass(frozen=True)
class Mention:
    """A row's reference to a record of ``table`` by the string expression ``key``, which is null for no reference.

    Where ``reuse`` is false the row always creates a record, which later rows can still look up by its key.
    ``few`` marks a low-cardinality table whose keys would skew a shuffle; it must always ``reuse``.
    """

    table: str
    key: str
    reuse: str = "true"
    few: bool = False


def _resolve_records(
    refs_df: DataFrame, existing_dfs: list[DataFrame], prefiltered: bool
) -> DataFrame:
    """Return one row per referenced record, with its existing ``id`` or else the reference that creates it.

    ``key`` is set on the record that a key resolves to, and ``forced`` on those created without a lookup.
    """
    # Find the first reference with two scalar minima; min over a struct would force a sort-based aggregation.
    first_refs = union_padded(
        extend(refs_df, id="CAST(NULL AS BIGINT)"), *existing_dfs
    ).groupBy("kind", "key")
    first_refs = first_refs.agg(
        *to_aliased_columns(
            id="min(id)",
            row_seq="min(row_seq)",
            second="NOT (min(IF(second, NULL, row_seq)) <=> min(row_seq))",
        )
    )
    if existing_dfs and not prefiltered:
        # For a small batch Spark pushes this semi join down to the scans, so the existing keys are never shuffled.
        first_refs = filter_by_keys(first_refs, refs_df, ["key"])
    forced_inserts = project(
        refs_df.filter("NOT reuse"), "kind", "row_seq", "second", forced="true"
    )
    grouped = union_padded(
        first_refs.filter("row_seq IS NOT NULL"), forced_inserts
    ).groupBy("row_seq", "kind", "second", "id")
    return grouped.agg(*to_aliased_columns(key="max(key)", forced="max(forced)"))


def _with_new_ids(
    records: DataFrame, last_ids: list[int], stage: StagingArea | None
) -> tuple[DataFrame, list[int]]:
    """Assign the missing ids, continuing from each table's last id, and flag those records as ``creates``.

    Also returns the estimated size in bytes of each table's records, indexed by ``kind``.
    """
    kinds = range(len(last_ids))
    # New records sort first, grouped by kind, so one global row number plus a per-kind offset yields every id.
    ordered = sort_into_slices(
        records,
        [],
        [f"IF(id IS NULL, kind, {len(kinds)})", "row_seq", "second"],
        stage,
        **{f"new_{kind}": f"count_if(id IS NULL AND kind = {kind})" for kind in kinds},
        **{
            f"bytes_{kind}": f"sum(IF(kind = {kind}, {_RECORD_BYTES} + octet_length(key), 0))"
            for kind in kinds
        },
    )
    starts = accumulate((ordered.seen[f"new_{kind}"] for kind in kinds[:-1]), initial=0)
    id_offsets = ", ".join(
        f"{last_id - start}L" for last_id, start in zip(last_ids, starts, strict=True)
    )
    numbered = ordered.with_numbers("number").result()
    numbered = extend(
        numbered,
        creates="id IS NULL",
        id=f"coalesce(id, number + array({id_offsets})[kind])",
    )
    return numbered, [ordered.seen[f"bytes_{kind}"] or 0 for kind in kinds]


def get_or_create(
    df: DataFrame,
    references: Mapping[str, Mention],
    existing: Mapping[str, DataFrame],
    last_ids: Mapping[str, int],
    prefiltered: bool = False,
    stage: StagingArea | None = None,
) -> DataFrame:
    """Resolve record references to ids, as if each row in turn looked up its records and created any missing ones.

    All tables share one aggregation, one sort and one join. New ids follow ``last_ids`` without gaps, by
    ``row_seq`` and within a row in the order of ``references``. A duplicate key resolves to its lowest id.

    :param references: references by output id column name; at most two per table.
    :param existing: stored records by table name, as two columns: key and id.
    :param prefiltered: whether ``existing`` was already fetched for these rows, making another key filter redundant.
    :param stage: where to persist the numbered records. Without one, each consumer scans the whole checkpoint.
    :return: ``df`` with each reference's id and ``creates_<name>``, which is true on the row that creates the record.
    """
    # Each reference is identified by its table's index, `kind`, and whether it is the row's `second` to that table.
    tables = list(dict.fromkeys(ref.table for ref in references.values()))
    ref_positions: dict[str, tuple[int, bool]] = {}
    stack_args = []
    for name, ref in references.items():
        kind = tables.index(ref.table)
        is_second = (kind, False) in ref_positions.values()
        ref_positions[name] = kind, is_second
        stack_args.append(f"{kind}, {is_second}, {ref.key}, {ref.reuse}")
    refs_df = df.selectExpr(
        "row_seq",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, second, key, reuse)",
    )
    refs_df = refs_df.filter("key IS NOT NULL")

    existing_dfs = [
        project(keys.toDF("key", "id"), "*", kind=str(tables.index(table)))
        for table, keys in existing.items()
    ]
    records = _resolve_records(refs_df, existing_dfs, prefiltered)
    records, byte_sizes = _with_new_ids(
        records, [last_ids.get(table, 0) for table in tables], stage
    )
    id_lookup = project(
        records,
        "kind",
        "key",
        "id",
        creator="IF(creates, struct(row_seq, second), NULL)",
    )

    pivot_exprs = {}
    shuffle_refs = refs_df.filter("reuse")
    for name, (kind, is_second) in ref_positions.items():
        if references[name].few:
            table_lookup = project(
                id_lookup.filter(f"kind = {kind}"), _record="struct(*)"
            )
            table_lookup = (
                F.broadcast(table_lookup)
                if byte_sizes[kind] <= MAX_BROADCAST_BYTES
                else table_lookup
            )
            resolved_cols = {
                name: "_record.id",
                f"creates_{name}": f"_record.creator <=> (row_seq, {is_second} AS second)",
            }
            df = df.join(
                table_lookup, F.expr(f"_record.key = {references[name].key}"), "left"
            )
            df = project(df, "* EXCEPT (_record)", **resolved_cols)
            shuffle_refs = shuffle_refs.filter(f"kind <> {kind}")
        else:
            pivot_exprs[name] = (
                f"max(IF(kind = {kind} AND second = {is_second}, id, NULL))"
            )
            pivot_exprs[f"creates_{name}"] = (
                f"max(kind = {kind} AND second = {is_second} AND creates)"
            )
    matched = extend(
        shuffle_refs.join(id_lookup, ["kind", "key"]),
        creates="creator <=> (row_seq, second)",
    )
    ids_by_row = (
        union_padded(matched, records.filter("forced"))
        .groupBy("row_seq")
        .agg(*to_aliased_columns(**pivot_exprs))
    )
    creates_flags = {
        name: f"{name} IS TRUE" for name in pivot_exprs if name not in references
    }
    return extend(df.join(ids_by_row, "row_seq", "left"), **creates_flags)
