"""Consistency checks for records that are individually valid but conflict with each other."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.clients import extract_client_roles
from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.operators.intervals import find_overlaps
from deedworks.schema import APPOINTMENTS
from deedworks.sources.tables import open_tables


def overlapping_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases that start before an earlier lease on the same property has ended.

    Terminated leases are excluded, and a lease may start on the day another ends. Each overlapping lease
    is paired with the earlier lease that has the latest end date.
    """
    leases_df = open_tables(spark, data_dir)["leases"].filter(
        "lease_status <> 'terminated'"
    )
    return project(
        find_overlaps(
            project(
                leases_df,
                id="lease_id",
                key="property_id",
                start="lease_start_date",
                end="lease_end_date",
            )
        ),
        lease_id="id",
        property_id="key",
        earlier_lease_id="earlier_id",
        overlap_days="datediff(overlap_end, start)",
    )


def double_booked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments that start before an earlier appointment of the same agent has ended.

    Cancelled appointments and those with an invalid duration are excluded. A null duration uses the schema default.
    """
    duration_expr = (
        f"coalesce(duration_minutes, {APPOINTMENTS['duration_minutes'].default})"
    )
    appointments_df = open_tables(spark, data_dir)["appointments"].filter(
        f"NOT (status <=> 'cancelled') AND ({APPOINTMENTS.checks['duration']}) IS NOT FALSE"
    )
    intervals_df = project(
        appointments_df,
        id="appointment_id",
        key="agent_id",
        start="scheduled_datetime",
        end=f"timestampadd(MINUTE, {duration_expr}, scheduled_datetime)",
    )
    return project(
        find_overlaps(intervals_df),
        appointment_id="id",
        agent_id="key",
        earlier_appointment_id="earlier_id",
        overlap_minutes="CAST(overlap_end - start AS BIGINT) DIV 60",
    )


def missing_client_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that clients have in deals but that are missing from their accounts.

    By default the load assigns a role only when it creates the client, so role-based reports miss a buyer who
    later rents. Use ``grant_client_roles`` to backfill the missing roles.
    """
    tables = open_tables(spark, data_dir)
    deal_roles_df = (
        extract_client_roles(tables["deals"], "transaction_id")
        .groupBy("client_id", "role_type")
        .agg(
            *to_aliased_columns(
                deals="count(*)", first_transaction_id="min(transaction_id)"
            )
        )
    )
    joined_df = deal_roles_df.join(
        tables["client_accounts"].select("client_id", "roles"), "client_id"
    )
    return joined_df.filter(
        "array_contains(roles.role_type, role_type) IS NOT TRUE"
    ).drop("roles")
