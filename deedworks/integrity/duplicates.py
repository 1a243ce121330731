"""Client deduplication: find and merge accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.operators.components import connected_components
from deedworks.operators.keyed import skew_join, union_all, update_rows
from deedworks.schema import EXPORTS
from deedworks.sources.scratch import checkpoint
from deedworks.sources.tables import open_tables, output_folder


def _build_contact_edges(clients_df: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same email or phone. A star graph per contact avoids all pairs."""
    contacts_df = clients_df.selectExpr(
        "client_id",
        """stack(2,
            'email', lower(trim(email)),
            'phone', IF(phone RLIKE '[1-9]', regexp_replace(phone, '[^0-9]+', ''), NULL)
        ) AS (kind, contact)""",
    ).filter("contact <> ''")
    id_ranges_df = contacts_df.groupBy("kind", "contact").agg(
        *to_aliased_columns(lowest="min(client_id)", highest="max(client_id)")
    )
    return skew_join(
        contacts_df, id_ranges_df.filter("lowest < highest"), ["kind", "contact"]
    ).select("client_id", "lowest")


def _find_duplicate_accounts(clients_df: DataFrame) -> DataFrame:
    """Map each duplicate account to the lowest id in its group, ``survivor_id``. Survivors are not included."""
    return connected_components(_build_contact_edges(clients_df)).selectExpr(
        "node AS client_id", "component AS survivor_id"
    )


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account with its group's survivor (the lowest id) and the group size.

    Accounts are grouped transitively by shared email or phone. Matching ignores email case and phone
    punctuation; empty emails and all-zero phone numbers never match.
    """
    clients_df = open_tables(spark, data_dir)["client_accounts"]
    duplicates_df = _find_duplicate_accounts(clients_df)
    duplicate_counts_df = duplicates_df.groupBy("survivor_id").count()
    groups_df = project(
        clients_df.join(duplicates_df, "client_id", "left"),
        "client_id",
        survivor_id="coalesce(survivor_id, client_id)",
    )
    with_counts_df = skew_join(groups_df, duplicate_counts_df, "survivor_id", "left")
    return project(
        with_counts_df, "client_id", "survivor_id", group_size="coalesce(count, 0) + 1"
    )


def _build_surviving_accounts(
    clients_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Drop duplicates and give each survivor its group's distinct roles, each active if active on any account."""
    survivors_df = duplicates_df.selectExpr(
        "survivor_id AS client_id", "survivor_id"
    ).distinct()
    merged_roles_df = (
        clients_df.join(duplicates_df.unionByName(survivors_df), "client_id")
        .selectExpr("survivor_id AS client_id", "inline(roles)")
        .filter("role_type IS NOT NULL")
        .groupBy("client_id", "role_type")
        .agg(*to_aliased_columns(is_active="max(is_active IS TRUE)"))
        .groupBy("client_id")
        .agg(
            *to_aliased_columns(
                roles="sort_array(collect_list(struct(role_type, is_active)))"
            )
        )
    )
    return update_rows(
        clients_df.join(duplicates_df, "client_id", "left_anti"),
        merged_roles_df,
        "client_id",
    )


def merge_duplicate_clients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each group from ``duplicate_client_groups`` into its survivor and remap all foreign keys.

    Writes the client table and the tables that reference it. Returns each merged duplicate with its survivor
    and the number of remapped references.
    """
    tables = open_tables(spark, data_dir)
    clients_df = tables["client_accounts"]
    duplicates_df = checkpoint(_find_duplicate_accounts(clients_df))
    outputs = {"client_accounts": _build_surviving_accounts(clients_df, duplicates_df)}
    reference_dfs = []
    for table in EXPORTS.values():
        for fk_name in (
            column.name for column in table.fields if column.parent == "client_accounts"
        ):
            reference_dfs.append(project(tables[table.name], client_id=fk_name))
            df = outputs[table.name] if table.name in outputs else tables[table.name]
            df = df.join(duplicates_df.toDF(fk_name, "survivor_id"), fk_name, "left")
            outputs[table.name] = extend(
                df, **{fk_name: f"coalesce(survivor_id, {fk_name})"}
            ).selectExpr(*table.columns)
    output_folder(spark, target).write_all(outputs)
    report_df = duplicates_df.join(
        union_all(reference_dfs).groupBy("client_id").count(), "client_id", "left"
    )
    return project(
        report_df, "client_id", "survivor_id", references_moved="coalesce(count, 0)"
    )
