"""Reports on agent performance, commissions and the management hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    extend,
    first_matching_label,
    literal,
    months_before,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import money_sum
from deedworks.operators.hierarchy import climb, subtree_totals
from deedworks.operators.keyed import union_padded
from deedworks.operators.ordering import rank_within
from deedworks.rules import IS_COMPLETED_SALE
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables


def top_agents_by_commission(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE, top: int = 5
) -> DataFrame:
    """Return the top listing agents by commission booked in the last twelve months.

    Agents with only older commissions have a null total, and nulls rank first.
    """
    tables = open_tables(spark, data_dir)
    is_recent = f"commission.created_at >= {months_before(as_of, 12)}"
    sort_order = [F.desc_nulls_first("total_commission"), "agent_id"]
    top_agents = (
        tables["deals"]
        .filter("commission IS NOT NULL")
        .groupBy(*to_aliased_columns(agent_id="listing_agent_id"))
        .agg(
            *to_aliased_columns(
                total_commission=f"CAST(sum(IF({is_recent}, commission.total_amount, NULL)) AS DECIMAL(22,2))",
                transactions_count=f"count_if({is_recent})",
            )
        )
        .join(
            tables["employees"].withColumnRenamed("employee_id", "agent_id"), "agent_id"
        )
        .orderBy(*sort_order)
        .limit(top)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("rank")
    return top_agents.select(
        rank,
        "agent_id",
        "first_name",
        "last_name",
        "total_commission",
        "transactions_count",
    )


def agent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current totals per employee: completed deals and commissions as listing agent, converted leads, clients."""
    tables = open_tables(spark, data_dir)
    activity = union_padded(
        project(tables["employees"], "employee_id", employed="true"),
        project(
            tables["deals"],
            employee_id="listing_agent_id",
            completed="IF(status = 'completed', transaction_amount, NULL)",
            has_commission="commission IS NOT NULL",
            earned="commission.total_amount",
        ),
        project(
            tables["leads"].filter("lead_status = 'converted'"),
            "lead_id",
            employee_id="assigned_agent_id",
        ),
        project(
            tables["client_accounts"], "client_id", employee_id="assigned_agent_id"
        ),
    )
    agg_columns = to_aliased_columns(
        completed_deals="count(completed)",
        completed_amount=money_sum("completed"),
        commissions="count_if(has_commission)",
        commission_total=money_sum("earned"),
        converted_leads="count(lead_id)",
        clients="count(client_id)",
        employed="max(employed)",
    )
    return (
        activity.groupBy("employee_id")
        .agg(*agg_columns)
        .filter("employed")
        .drop("employed")
    )


def agent_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each employee's listings, viewings, closings and earnings for the year before ``as_of``.

    Employees are ranked by earnings within their office. An agent on both sides of a deal is credited with one
    closing and both commission shares.
    """
    tables = open_tables(spark, data_dir)

    def in_period(date_column: str) -> str:
        return f"({date_column} >= {months_before(as_of, 12)} AND {date_column} < {literal(as_of)})"

    is_closed = f"(status = 'completed' AND {in_period('closing_date')})"
    is_booked = in_period("commission.created_at")
    deal_sides = tables["deals"].selectExpr(f"""stack(2,
            listing_agent_id, IF({is_closed}, transaction_amount, NULL), IF({is_booked}, commission.listing_amount, NULL),
            selling_agent_id, IF({is_closed} AND selling_agent_id <> listing_agent_id, transaction_amount, NULL),
                IF({is_booked}, commission.selling_amount, NULL)
        ) AS (employee_id, volume, share)""")
    viewings = tables["appointments"].filter(
        f"status = 'completed' AND {in_period('scheduled_datetime')}"
    )
    activity = union_padded(
        tables["employees"].select("employee_id", "office_id"),
        project(
            tables["listings"].filter(in_period("date_listed")),
            employee_id="listing_agent_id",
            listing="true",
        ),
        project(viewings, employee_id="agent_id", viewing="true"),
        deal_sides,
    )
    scorecards = activity.groupBy("employee_id").agg(
        *to_aliased_columns(
            office_id="max(office_id)",
            new_listings="count(listing)",
            viewings="count(viewing)",
            closed_deals="count(volume)",
            closed_volume=money_sum("volume"),
            earned=money_sum("share"),
        )
    )
    ranked = rank_within(
        scorecards.filter("office_id IS NOT NULL"),
        ["office_id"],
        "-earned",
        "employee_id",
        "office_rank",
    )
    return extend(ranked, office_rank="CAST(office_rank AS INT)")


def _build_manager_edges(employees: DataFrame) -> DataFrame:
    """Return a ``node``/``parent`` edge per employee, with a null parent if the manager does not exist."""
    managers = employees.selectExpr(
        "employee_id AS manager_id", "employee_id AS parent"
    )
    return employees.join(managers, "manager_id", "left").selectExpr(
        "employee_id AS node", "parent"
    )


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employee's management chain.

    The outcome is ``top`` if it reaches a root, ``broken`` if it hits an unknown manager id, or ``ring`` for a cycle.
    """
    employees = open_tables(spark, data_dir)["employees"]
    root_lookup = employees.selectExpr("employee_id AS root", "manager_id")
    return project(
        climb(_build_manager_edges(employees)).join(root_lookup, "root", "left"),
        employee_id="node",
        outcome=first_matching_label(
            {"ring": "root IS NULL", "top": "manager_id IS NULL"}, "broken"
        ),
        top_id="root",
        depth="CAST(depth AS INT)",
    )


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team size and completed listing-agent sales over each employee and their direct and indirect reports."""
    tables = open_tables(spark, data_dir)
    sales = (
        tables["deals"]
        .filter(IS_COMPLETED_SALE)
        .groupBy(*to_aliased_columns(node="listing_agent_id"))
        .agg(
            *to_aliased_columns(
                sales="count(*)", volume=money_sum("transaction_amount")
            )
        )
    )
    measures = {
        "team_size": "1L",
        "team_sales": "coalesce(sales, 0)",
        "team_volume": "coalesce(volume, 0BD)",
    }
    members = project(
        _build_manager_edges(tables["employees"]).join(sales, "node", "left"),
        "node",
        "parent",
        **measures,
    )
    return subtree_totals(members, list(measures)).withColumnRenamed(
        "node", "employee_id"
    )
