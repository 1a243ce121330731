"""Cascading deletes of properties and clients that preserve referential integrity."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import inline_table, project
from deedworks.operators.keyed import row_counts, union_all
from deedworks.plans.load import delete_records, table_counts
from deedworks.schema import CLIENTS, PROPERTIES, TABLES, Table
from deedworks.sources.scratch import StagingArea, staging
from deedworks.sources.store import DraftVersion, Snapshot, Store

# Deletes cascade to these child tables. A reference from any other table blocks the deletion.
CHILD_TABLES = {
    PROPERTIES.name: ("property_features", "property_media"),
    CLIENTS.name: ("client_roles",),
}


@dataclass(frozen=True)
class DeletionResult:
    """The deleted ``ids``, their ``count``, and the number of ``blocked`` requests."""

    ids: DataFrame
    count: int
    blocked: int


def delete_unreferenced(
    draft: DraftVersion,
    stage: StagingArea,
    parent: Table,
    ids_df: DataFrame,
    retire: bool = False,
) -> DeletionResult:
    """Delete the rows in ``ids_df`` that have no blocking references, along with their child rows.

    The ids must be distinct and exist in the store. Tables are scanned but never shuffled, and only files containing
    a deleted row are rewritten. With ``retire``, even those are not rewritten; see ``DraftVersion.retire``.
    """
    ids_df = ids_df.select(parent.id)
    blocking_fks = [
        f"{table.name}.{fk.name}"
        for table in TABLES.values()
        for fk in table.links
        if fk.parent == parent.name
        and table.name in draft
        and table.name not in CHILD_TABLES[parent.name]
    ]

    def find_referenced_ids(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return draft.rows_for(table, ids_df.toDF(column)).select(column).toDF(parent.id)

    references_df = union_all(
        [
            ids_df.limit(0),
            *map_concurrently(stage.spark, find_referenced_ids, blocking_fks).values(),
        ]
    )
    flagged_df = ids_df.join(
        project(references_df.distinct(), parent.id, blocked="true"), parent.id, "left"
    )
    flagged_df, counts = stage.keep_with(
        flagged_df, blocked="count(blocked)", free="count(*) - count(blocked)"
    )
    deletable_df = flagged_df.filter("blocked IS NULL").select(parent.id)
    if counts["free"]:
        table_names = filter(
            draft.__contains__, (parent.name, *CHILD_TABLES[parent.name])
        )
        map_concurrently(
            stage.spark,
            lambda name: delete_records(draft, name, deletable_df, retire),
            table_names,
        )
    return DeletionResult(deletable_df, counts["free"], counts["blocked"])


def _build_deletion_report(
    before: Snapshot, after: Snapshot, deletions: Mapping[str, DeletionResult]
) -> DataFrame:
    """Report row counts per table. The ``before`` counts come from commit metadata; only ``after`` is read back."""
    spark = before.store.spark
    after_counts_df = row_counts(
        map_concurrently(spark, after.__getitem__, filter(after.__contains__, TABLES))
    )
    blocked_counts = (
        (name, deletions[name].blocked if name in deletions else 0) for name in TABLES
    )
    report_df = inline_table(
        spark, blocked_counts, table_name="string", rows_blocked="bigint"
    )
    for column, counts_df in (
        ("rows_before", table_counts(before)),
        ("rows_after", after_counts_df),
    ):
        report_df = report_df.join(
            counts_df.withColumnRenamed("row_count", column), "table_name"
        )
    deleted_expr = "rows_before - rows_after AS rows_deleted"
    return report_df.selectExpr(
        "table_name", "rows_before", "rows_blocked", deleted_expr, "rows_after"
    )


def delete_from_store(
    store: Store,
    properties_df: DataFrame | None = None,
    clients_df: DataFrame | None = None,
) -> DataFrame:
    """Delete properties by ``property_id`` and clients by ``client_id``, cascading to features, media and roles.

    Properties and clients referenced by any other record are kept. All deletes go into a single commit, and ids are
    never reused. Returns per-table counts of rows before, blocked requests, rows deleted and rows after.
    """
    draft = store.draft()
    before = store.snapshot(draft.version - 1)
    requests = {PROPERTIES.name: properties_df, CLIENTS.name: clients_df}
    with staging(store.spark) as stage:

        def delete_from_table(name: str) -> DeletionResult:
            table = TABLES[name]
            existing_df = draft.rows_for(
                name, stage.keep(requests[name].select(table.id))
            )
            return delete_unreferenced(
                draft, stage, table, stage.keep(existing_df.select(table.id))
            )

        deletions = map_concurrently(
            store.spark,
            delete_from_table,
            (name for name, df in requests.items() if df is not None),
        )
    after = (
        draft.commit()
        if any(deletion.count for deletion in deletions.values())
        else before
    )
    return _build_deletion_report(before, after, deletions)
