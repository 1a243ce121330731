"""Jobs that write repaired copies of the tables to ``target`` and report what they changed.

The jobs never modify their inputs and are idempotent: rerunning one on its own output changes nothing.
"""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import (
    extend,
    inline_table,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.operators.keyed import union_all, union_padded
from deedworks.schema import EXPORTS, PROPERTY_FEATURES
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import checkpoint, observe_metrics
from deedworks.sources.tables import ExportFolder, open_tables, output_folder

# Tables without a business key, where a repeated load appends duplicate records.
_APPEND_ONLY_TABLES = ("appointments", "campaigns", "lease_payments")


def apply_column_defaults(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Fill nulls in every optional column that declares a default.

    Returns, for each such column, the number of nulls filled and the number of output rows equal to the default.
    """
    tables = open_tables(spark, data_dir)
    output = output_folder(spark, target)

    def fill_table_defaults(name: str) -> tuple[list[tuple], DataFrame]:
        optional_fields = (
            column for column in EXPORTS[name].fields if not column.required
        )
        defaults = {
            column.name: column.default_on(today)
            for column in optional_fields
            if column.default is not None
        }
        df, null_counts = observe_metrics(
            tables[name],
            **{column: f"count_if({column} IS NULL)" for column in defaults},
        )
        filled_df = extend(
            df,
            **{
                column: f"coalesce({column}, {default})"
                for column, default in defaults.items()
            },
        )
        stack_args = ", ".join(
            f"'{column}', {column} = {default}" for column, default in defaults.items()
        )
        default_flags_df = output.write(name, filled_df).selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(defaults)}, {stack_args}) AS (column_name, is_default)",
        )
        return [
            (name, column, count) for column, count in null_counts.get.items()
        ], default_flags_df

    fill_counts, default_flag_dfs = zip(
        *map_concurrently(spark, fill_table_defaults, EXPORTS).values(), strict=True
    )
    fill_counts_df = inline_table(
        spark,
        chain(*fill_counts),
        table_name="string",
        column_name="string",
        filled="bigint",
    )
    count_aggs = to_aliased_columns(
        filled_rows="sum(filled)", default_rows="count_if(is_default)"
    )
    return (
        union_padded(fill_counts_df, union_all(default_flag_dfs))
        .groupBy("table_name", "column_name")
        .agg(*count_aggs)
    )


def delete_withdrawn_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete withdrawn listings and their features, unless another record references the listing.

    Returns each withdrawn listing with the number of rows blocking its deletion and the number of features deleted.
    """
    tables = open_tables(spark, data_dir)
    listings = tables["listings"]
    references = union_all(
        project(tables[table.name], property_id=field.name)
        for table in EXPORTS.values()
        for field in table.fields
        if field.parent == "listings"
    )
    references = extend(references, blocks="true")
    affected_tables = {"listings": listings}
    if (flat_features := tables.flat(PROPERTY_FEATURES.name)) is not None:
        references = references.unionByName(
            project(flat_features, "property_id", blocks="false")
        )
        affected_tables[PROPERTY_FEATURES.name] = flat_features
    reference_counts = references.groupBy("property_id").agg(
        *to_aliased_columns(blockers="count_if(blocks)", flat="count_if(NOT blocks)")
    )
    report_df = checkpoint(
        project(
            listings.filter("current_status = 'withdrawn'").join(
                reference_counts, "property_id", "left"
            ),
            "property_id",
            blocking_rows="coalesce(blockers, 0)",
            deleted="blocking_rows = 0",
            features_deleted="IF(deleted, coalesce(array_size(features), 0) + coalesce(int(flat), 0), 0)",
        )
    )
    deleted_df = report_df.filter("deleted")
    output_folder(spark, target).write_all(
        {
            name: df.join(deleted_df, "property_id", "left_anti").select(*df.columns)
            for name, df in affected_tables.items()
        }
    )
    return report_df


def _deduplicate_flat_features(
    flat_features: DataFrame, listings: DataFrame, output: ExportFolder
) -> DataFrame:
    """Write flat features that duplicate no earlier or nested one; return removal counts per listing as ``shed``."""
    nested_features = listings.selectExpr("property_id", "inline(features)")
    first_record_aggs = to_aliased_columns(
        feature_id="min(feature_id)", created_at="min_by(created_at, feature_id)"
    )
    count_aggs = to_aliased_columns(
        copies="count(feature_id)", stays="count(feature_id) = count(*)"
    )
    deduplicated_df = checkpoint(
        union_padded(flat_features, nested_features)
        .groupBy(*nested_features.columns)
        .agg(*first_record_aggs, *count_aggs)
    )
    output.write(
        PROPERTY_FEATURES.name,
        deduplicated_df.filter("stays").select(*flat_features.columns),
    )
    return deduplicated_df.groupBy("property_id").agg(
        *to_aliased_columns(shed="sum(copies - int(stays))")
    )


def remove_repeated_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Remove duplicates caused by loading the same rows more than once.

    Appointments, campaigns and payments are duplicates if they differ only in id and ``created_at``; the lowest id is
    kept. Features are deduplicated within each listing. Returns the number removed per retained row or listing.
    """
    tables = open_tables(spark, data_dir)
    output = output_folder(spark, target)

    def deduplicate_table(name: str) -> DataFrame:
        table = EXPORTS[name]
        if name in _APPEND_ONLY_TABLES:
            dedup_columns = [
                column
                for column in table.columns
                if column not in (table.id, "created_at")
            ]
            first_record_aggs = {
                table.id: f"min({table.id})",
                "created_at": f"min_by(created_at, {table.id})",
            }
            df = checkpoint(
                tables[name]
                .groupBy(*dedup_columns)
                .agg(*to_aliased_columns(**first_record_aggs, removed="count(*) - 1"))
            )
        else:
            duplicate_count_expr = "CAST(array_size(features) - array_size(array_distinct(features)) AS BIGINT)"
            df = extend(
                tables[name],
                features="array_distinct(features)",
                removed=duplicate_count_expr,
            )
            if (flat_features := tables.flat(PROPERTY_FEATURES.name)) is not None:
                removed_counts = _deduplicate_flat_features(
                    flat_features, tables[name], output
                )
                df = extend(
                    df.join(removed_counts, table.id, "left"),
                    removed="coalesce(removed, 0) + coalesce(shed, 0)",
                )
        output.write(name, df.selectExpr(*table.columns))
        return project(
            df.filter("removed > 0"),
            table_name=literal(name),
            kept_id=table.id,
            removed="removed",
        )

    return union_all(
        map_concurrently(
            spark, deduplicate_table, [*_APPEND_ONLY_TABLES, "listings"]
        ).values()
    )
