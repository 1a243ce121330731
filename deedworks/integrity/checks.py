"""Checks for rows that violate the constraints declared in ``deedworks.schema``.

The checks cover the ten tables of an export folder or all flat tables of a store. Each check scans a table once,
regardless of how many columns it validates, and pre-aggregates repeated values before any shuffle.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import (
    inline_table,
    literal,
    to_aliased_columns,
    is_in,
    project,
)
from deedworks.operators.keyed import union_all, union_padded
from deedworks.schema import CLIENT_ROLES, Field, Table
from deedworks.sources.tables import open_tables

StoredTables = list[tuple[Table, DataFrame]]


def _unpivot(
    tables: StoredTables,
    output_columns: str,
    get_exprs: Callable[[Table], Iterable[tuple[str, ...]]],
) -> DataFrame:
    """Unpivot and union the tables, emitting one row per source row and expression tuple from ``get_exprs``.

    The result has the columns ``table_name``, ``row_id`` and those listed in ``output_columns``.
    """
    dfs = []
    for table, df in tables:
        if entries := [", ".join(exprs) for exprs in get_exprs(table)]:
            stack_expr = (
                f"stack({len(entries)}, {', '.join(entries)}) AS ({output_columns})"
            )
            dfs.append(
                df.selectExpr(
                    f"'{table.name}' AS table_name", f"{table.id} AS row_id", stack_expr
                )
            )
    return union_all(dfs)


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and violated check constraint. As in SQL, a null result is not a violation."""
    results_df = _unpivot(
        open_tables(spark, data_dir).as_stored(),
        "rule, holds",
        lambda table: (
            (literal(rule), f"({condition})")
            for rule, condition in table.checks.items()
        ),
    )
    return results_df.filter("NOT holds").drop("holds")


def _build_domain_check(column: Field) -> tuple[str, str, str]:
    rule = "length"
    condition = f"length({column.name}) <= {column.length}"
    if column.values:
        rule = "value_list"
        condition = is_in(column.name, column.values)
    return literal(column.name), literal(rule), f"IF({condition}, NULL, {column.name})"


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per string column with values that are not allowed or exceed its maximum length."""
    values_df = _unpivot(
        open_tables(spark, data_dir).as_stored(),
        "column_name, rule, bad_value",
        lambda table: (
            _build_domain_check(column)
            for column in table.fields
            if column.values or column.length
        ),
    )
    return (
        values_df.filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "rule")
        .agg(
            *to_aliased_columns(
                bad_rows="count(*)",
                distinct_bad_values="count(DISTINCT bad_value)",
                first_row_id="min(row_id)",
            )
        )
    )


def _build_completeness_check(column: Field) -> tuple[str, str, str]:
    return (
        literal(column.name),
        f"{column.name} IS NULL",
        f"{column.name} = ''" if column.type == "string" else "false",
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required column that contains nulls or empty strings."""
    completeness_df = _unpivot(
        open_tables(spark, data_dir).as_stored(),
        "column_name, is_null, is_empty",
        lambda table: (
            _build_completeness_check(column)
            for column in table.fields
            if column.required
        ),
    )
    return (
        completeness_df.filter("is_null OR is_empty")
        .groupBy("table_name", "column_name")
        .agg(
            *to_aliased_columns(
                null_rows="count_if(is_null)",
                empty_rows="count_if(is_empty)",
                first_row_id="min(row_id)",
            )
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per foreign key with its orphan counts, including keys that have no orphans."""
    tables = open_tables(spark, data_dir).as_stored()
    foreign_keys = [
        (table.name, fk.name, fk.parent) for table, _ in tables for fk in table.links
    ]
    fk_columns = ("table_name", "column_name", "parent_table")
    references_df = (
        _unpivot(
            tables,
            "column_name, parent_table, id",
            lambda table: (
                (literal(fk.name), literal(fk.parent), fk.name) for fk in table.links
            ),
        )
        .filter("id IS NOT NULL")
        .groupBy(*fk_columns, "id")
        .agg(*to_aliased_columns(uses="count(*)", first_row_id="min(row_id)"))
    )
    parent_tables = {parent for _, _, parent in foreign_keys}
    parent_ids_df = union_all(
        project(df, parent_table=literal(table.name), id=table.id, found="true")
        for table, df in tables
        if table.name in parent_tables
    )
    # Add a zero-count placeholder row per foreign key so that all-null columns still appear in the report.
    placeholders_df = project(
        inline_table(spark, foreign_keys, **dict.fromkeys(fk_columns, "string")),
        "*",
        uses="0L",
        found="true",
    )
    return (
        union_padded(
            references_df.join(parent_ids_df, ["id", "parent_table"], "left"),
            placeholders_df,
        )
        .groupBy(*fk_columns)
        .agg(
            *to_aliased_columns(
                rows_checked="sum(uses)",
                orphan_rows="sum(IF(found, 0, uses))",
                orphan_values="count_if(found IS NULL)",
                first_orphan_row_id="min(IF(found, NULL, first_row_id))",
            )
        )
    )


def _get_candidate_duplicate_roles(tables: StoredTables) -> DataFrame:
    """Return ``client_id`` and ``role_type`` for a superset of the duplicated roles."""
    dfs = {table.name: df for table, df in tables}
    if CLIENT_ROLES.name in dfs:
        return dfs[CLIENT_ROLES.name]
    candidates_df = dfs["client_accounts"].filter(
        "array_size(array_distinct(roles.role_type)) < array_size(roles)"
    )
    return candidates_df.selectExpr(
        "client_id", "explode(roles.role_type) AS role_type"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicated business key and per duplicated client role."""
    tables = open_tables(spark, data_dir).as_stored()
    keys_df = _unpivot(
        tables,
        "column_name, key_value",
        lambda table: (
            (literal(column.name), f"string({column.name})")
            for column in table.fields
            if column.unique
        ),
    )
    (clients_table_name,) = (
        table.name for table, _ in tables if table.id == "client_id"
    )
    roles_df = project(
        _get_candidate_duplicate_roles(tables),
        table_name=literal(clients_table_name),
        row_id="client_id",
        column_name="'roles'",
        key_value="client_id || ':' || role_type",
    )
    return (
        keys_df.unionByName(roles_df)
        .filter("key_value IS NOT NULL")
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            *to_aliased_columns(
                occurrences="count(*)",
                first_row_id="min(row_id)",
                last_row_id="max(row_id)",
            )
        )
        .filter("occurrences > 1")
    )
