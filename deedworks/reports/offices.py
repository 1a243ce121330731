"""Reports on office performance and client reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    first_matching_label,
    inline_table,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import percent, integer_ratio
from deedworks.operators.keyed import union_padded
from deedworks.reports.market import CLOSING_AGGREGATES, TOTAL_DAYS_TO_CLOSE
from deedworks.sources.tables import Tables, open_tables

# Minimum success rate, in percent, for each office rating.
MANAGEMENT_RATINGS = {"Excellent Performance": 80, "Good Performance": 60}


def _aggregate_workloads(tables: Tables, leases: DataFrame) -> DataFrame:
    """Return one row per active office with unweighted counts and weighted sums over its active employees.

    The weighted sums match the result of left-joining each listing to its leases and deals, and to its
    agent's clients and appointments. That join is never materialized: each lease or deal is multiplied by
    its fan-out (the number of joined rows it would appear in), where a side with no matches counts as one.
    """
    listing_records = union_padded(
        project(tables["listings"], "property_id", "listing_agent_id", "date_listed"),
        project(leases, "property_id", "monthly_rent"),
        project(
            tables["deals"],
            "property_id",
            "closing_date",
            completed="status <=> 'completed'",
        ),
    )
    per_listing = listing_records.groupBy("property_id").agg(
        *to_aliased_columns(
            employee_id="max(listing_agent_id)",
            date_listed="max(date_listed)",
            leases="count(monthly_rent)",
            rent="sum(monthly_rent)",
            deals="count(completed)",
            completed="count_if(completed)",
            **CLOSING_AGGREGATES,
        )
    )
    lease_fanout = "1BD * greatest(deals, 1)"
    deal_fanout = "1BD * greatest(leases, 1)"
    weighted_exprs = {
        "lease_weight": f"{lease_fanout} * leases",
        "weighted_rent": f"{lease_fanout} * rent",
        "deal_weight": f"{deal_fanout} * deals",
        "completed_weight": f"{deal_fanout} * completed",
        "closing_weight": f"{deal_fanout} * closings",
        "weighted_days": f"{deal_fanout} * {TOTAL_DAYS_TO_CLOSE}",
    }
    employee_records = union_padded(
        project(
            tables["employees"].filter("employment_status = 'active'"),
            "employee_id",
            "office_id",
        ),
        project(per_listing, "employee_id", "leases", **weighted_exprs),
        project(
            tables["client_accounts"], employee_id="assigned_agent_id", client="true"
        ),
        project(tables["appointments"], employee_id="agent_id", appointment="true"),
    )
    per_employee = employee_records.groupBy("employee_id").agg(
        *to_aliased_columns(
            office_id="max(office_id)",
            listings="count(leases)",
            leases="sum(leases)",
            clients="count(client)",
            appointments="count(appointment)",
            **{name: f"sum({name})" for name in weighted_exprs},
        )
    )
    per_office = per_employee.groupBy("office_id").agg(
        *to_aliased_columns(
            staff="count(*)",
            properties_managed="sum(listings)",
            leases="coalesce(sum(leases), 0)",
            clients_served="sum(clients)",
            appointments_handled="sum(appointments)",
            **{
                name: f"sum({name} * greatest(clients, 1) * greatest(appointments, 1))"
                for name in weighted_exprs
            },
        )
    )
    return (
        tables["offices"]
        .filter("is_active")
        .select("office_id", "office_name", "city")
        .join(per_office, "office_id")
    )


def office_performance(
    spark: SparkSession, data_dir: str, min_listings: int = 3
) -> DataFrame:
    """Return staff, listing, client, rent, appointment and deal success metrics for each active office.

    Rents and deals are weighted by the agent's workload (client count times appointment count).
    """
    tables = open_tables(spark, data_dir)
    return project(
        _aggregate_workloads(tables, tables["leases"]).filter(
            f"properties_managed >= {min_listings}"
        ),
        "office_id",
        "office_name",
        office_location="city",
        total_staff="staff",
        properties_managed="properties_managed",
        clients_served="clients_served",
        avg_rental_price=integer_ratio("weighted_rent", "lease_weight"),
        appointments_handled="appointments_handled",
        successful_transactions="completed_weight",
        transaction_success_rate=percent("completed_weight", "deal_weight"),
    ).orderBy(
        F.desc_nulls_first("transaction_success_rate"),
        F.desc("properties_managed"),
        "office_id",
    )


def office_management_rating(
    spark: SparkSession, data_dir: str, min_listings: int = 5
) -> DataFrame:
    """Rate the property management performance of each active office. Only active leases are included.

    The success rate divides weighted completed deals by the unweighted listing count, so it is an
    index that can far exceed 100.
    """
    tables = open_tables(spark, data_dir)
    office_workloads = _aggregate_workloads(
        tables, tables["leases"].filter("lease_status = 'active'")
    )
    rating_conditions = {
        label: f"completed_weight * 100 >= properties_managed * {min_rate}"
        for label, min_rate in MANAGEMENT_RATINGS.items()
    }
    return project(
        office_workloads.filter(f"properties_managed >= {min_listings}"),
        "office_id",
        "office_name",
        "city",
        total_agents="staff",
        properties_managed="properties_managed",
        active_leases="leases",
        clients_served="clients_served",
        avg_rent_managed=integer_ratio("weighted_rent", "lease_weight"),
        successful_transactions="completed_weight",
        appointments_handled="appointments_handled",
        avg_days_to_complete=integer_ratio("weighted_days", "closing_weight"),
        properties_per_agent="properties_managed DIV staff",
        success_rate=percent("completed_weight", "properties_managed"),
        performance_rating=first_matching_label(
            rating_conditions, "Average Performance"
        ),
    ).orderBy(F.desc("success_rate"), F.desc("properties_per_agent"), "office_id")


def office_closing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by the mean days from offer to closing of their sales. Ties share a rank."""
    tables = open_tables(spark, data_dir)
    office_totals = (
        tables["deals"]
        .filter("transaction_type = 'sale' AND closing_date IS NOT NULL")
        .groupBy("property_id")
        .agg(
            *to_aliased_columns(
                days="sum(datediff(closing_date, offer_date))", sales="count(*)"
            )
        )
        .join(tables["listings"], "property_id")
        .groupBy(*to_aliased_columns(office_id="listing_office_id"))
        .agg(*to_aliased_columns(days="sum(days)", total_sales="sum(sales)"))
        .join(tables["offices"], "office_id")
    )
    # An unpartitioned window is safe here because there is only one row per office. A decimal scale of 22
    # distinguishes means that would tie at double precision.
    return office_totals.selectExpr(
        "rank() OVER (ORDER BY CAST(days AS DECIMAL(38,22)) / total_sales) AS closing_rank",
        "office_id",
        "office_name",
        "days / total_sales AS avg_days_to_close",
        "total_sales",
    ).orderBy("closing_rank", "office_id")


def approx_office_reach(
    spark: SparkSession, data_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Count appointments and approximate distinct clients per office and year; a null office or year marks a total.

    One HyperLogLog sketch of client IDs is built per office and year, and the totals merge those sketches
    instead of rescanning the appointments. The default sketch size has a standard error under 1%.
    """
    tables = open_tables(spark, data_dir)
    cube_totals = (
        tables["appointments"]
        .join(
            tables["employees"].selectExpr("employee_id AS agent_id", "office_id"),
            "agent_id",
        )
        .groupBy("office_id", *to_aliased_columns(year="year(scheduled_datetime)"))
        .agg(
            *to_aliased_columns(
                appointments="count(*)",
                clients=f"hll_sketch_agg(client_id, {sketch_bits})",
            )
        )
        .cube("office_id", "year")
        .agg(
            *to_aliased_columns(
                appointments="sum(appointments)",
                distinct_clients="hll_sketch_estimate(hll_union_agg(clients))",
            )
        )
    )
    # A cube over empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row = inline_table(
        spark, [(0, 0)], appointments="bigint", distinct_clients="bigint"
    )
    sum_columns = to_aliased_columns(
        appointments="sum(appointments)", distinct_clients="sum(distinct_clients)"
    )
    return (
        union_padded(cube_totals, zero_row)
        .groupBy("office_id", "year")
        .agg(*sum_columns)
    )
