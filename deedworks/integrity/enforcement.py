"""Enforce all declared constraints on dirty exports by quarantining invalid rows and their dependent rows."""

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import (
    extend,
    first_matching_label,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.operators.keyed import skew_join, union_all
from deedworks.schema import CLIENT_ROLES, EXPORT_NAMES, EXPORTS, TABLES, Field, Table
from deedworks.sources.scratch import StagingArea, staging
from deedworks.sources.tables import FLAT_TABLES, open_tables, output_folder

QUARANTINE_TABLE = "set_aside"

# These deal columns are nullable, but nulling out an existing value would violate the deal's check constraint.
_PARTY_ID_COLUMNS = [f"{role}_id" for role in CLIENT_ROLES["role_type"].values]

_IS_FIRST_OCCURRENCE = "role.role_type IS NULL OR array_position(roles.role_type, role.role_type) = place + 1"
_IS_DUPLICATE_ROLE = (
    "size(filter(roles, other -> other.role_type = role.role_type)) > 1"
)
_IS_ACTIVE = "array_contains(roles, named_struct('role_type', role.role_type, 'is_active', true)) IS TRUE"
_DEDUPLICATED_ROLES = f"""transform(
    filter(roles, (role, place) -> {_IS_FIRST_OCCURRENCE}),
    role -> IF({_IS_DUPLICATE_ROLE}, named_struct('role_type', role.role_type, 'is_active', {_IS_ACTIVE}), role))"""


def _get_required_foreign_keys(table: Table) -> list[Field]:
    """Return the foreign keys that must resolve to keep a row. They are acyclic, as manager references are optional."""
    return [fk for fk in table.links if fk.required or fk.name in _PARTY_ID_COLUMNS]


def _resolve_foreign_key(
    df: DataFrame, fk: Field, validation_results: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``target`` column with the foreign key value if it references a valid parent row, otherwise null."""
    valid_parents_df = validation_results[
        EXPORT_NAMES.get(fk.parent, fk.parent)
    ].filter("reason IS NULL")
    return df.join(
        project(valid_parents_df, target="row_id", **{fk.name: "row_id"}),
        fk.name,
        "left",
    )


def _validate_rows(
    table: Table,
    df: DataFrame,
    validation_results: Mapping[str, DataFrame],
    stage: StagingArea,
) -> DataFrame:
    """Return each ``row_id`` with its quarantine ``reason``, or null if valid. Only ids and keys are shuffled."""
    unique_keys = [column.name for column in table.fields if column.unique]
    required_fks = _get_required_foreign_keys(table)
    row_violations = {
        "domain": " OR ".join(
            filter(None, (column.violation(nulls=False) for column in table.fields))
        ),
        "check": " OR ".join(
            f"NOT ({condition})" for condition in table.checks.values()
        )
        or "false",
    }
    validated_df = project(
        df,
        *unique_keys,
        *(fk.name for fk in required_fks),
        row_id=table.id,
        reason=first_matching_label(row_violations),
    )
    for fk in required_fks:
        reason_expr = f"coalesce(reason, IF({fk.name} <=> target, NULL, 'orphan'))"
        validated_df = extend(
            _resolve_foreign_key(validated_df, fk, validation_results),
            reason=reason_expr,
        ).drop(fk.name, "target")
    validated_df = stage.keep(validated_df)
    if not unique_keys:
        return validated_df

    keys_df = (
        validated_df.filter("reason IS NULL")
        .unpivot("row_id", unique_keys, "name", "value")
        .filter("value IS NOT NULL")
    )
    duplicate_keys_df = (
        keys_df.groupBy("name", "value")
        .agg(*to_aliased_columns(first="min(row_id)", last="max(row_id)"))
        .filter("first < last")
    )
    duplicates_df = project(
        skew_join(keys_df, duplicate_keys_df, ["name", "value"]).filter(
            "row_id > first"
        ),
        "row_id",
        later="'duplicate'",
    )
    return stage.keep(
        project(
            validated_df.join(duplicates_df.distinct(), "row_id", "left"),
            "row_id",
            reason="nvl(reason, later)",
        )
    )


def _clean_rows(
    table: Table, df: DataFrame, validation_results: Mapping[str, DataFrame]
) -> DataFrame:
    """Null out optional foreign keys that have no valid parent row, and deduplicate roles."""
    for fk in table.links:
        if fk not in _get_required_foreign_keys(table):
            df = extend(
                _resolve_foreign_key(df, fk, validation_results), **{fk.name: "target"}
            ).drop("target")
    if "roles" in table.columns:
        df = extend(df, roles=_DEDUPLICATED_ROLES)
    return df.select(*table.columns)


def enforce_store_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the tables without their invalid rows, and return the id and reason of each quarantined row.

    The first matching reason is reported: ``domain`` (value too long or not allowed), ``check`` (a check constraint
    fails), ``orphan`` (a required parent or a deal's party is missing or itself quarantined), ``duplicate`` (an
    otherwise valid row with a lower id has the same unique key). Quarantined rows are written unchanged, with their
    reason, to ``<target>/set_aside``.
    """
    source = open_tables(spark, data_dir)
    output = output_folder(spark, target)
    dfs = map_concurrently(spark, source.__getitem__, EXPORTS)
    dfs |= {
        name: flat_df
        for name in FLAT_TABLES
        if (flat_df := source.flat(name)) is not None
    }
    tables = {name: (TABLES | EXPORTS)[name] for name in dfs}
    sorter = TopologicalSorter()
    for name, table in tables.items():
        sorter.add(
            name,
            *(
                EXPORT_NAMES.get(fk.parent, fk.parent)
                for fk in _get_required_foreign_keys(table)
            ),
        )
    sorter.prepare()

    with staging(spark) as stage:
        validation_results: dict[str, DataFrame] = {}
        while ready := sorter.get_ready():
            validation_results |= map_concurrently(
                spark,
                lambda name: _validate_rows(
                    tables[name], dfs[name], validation_results, stage
                ),
                ready,
            )
            sorter.done(*ready)
        output_dfs = {}
        for name, table in tables.items():
            invalid_df = (
                validation_results[name]
                .filter("reason IS NOT NULL")
                .withColumnRenamed("row_id", table.id)
            )
            output_dfs[name] = _clean_rows(
                table,
                dfs[name].join(invalid_df, table.id, "left_anti"),
                validation_results,
            )
            output_dfs[f"{QUARANTINE_TABLE}/{name}"] = dfs[name].join(
                invalid_df, table.id
            )
        written_dfs = output.write_all(output_dfs)
    return union_all(
        project(
            written_dfs[f"{QUARANTINE_TABLE}/{name}"],
            table_name=literal(name),
            row_id=table.id,
            reason="reason",
        )
        for name, table in tables.items()
    )
