"""Reports on marketing campaign effectiveness and ROI."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    literal,
    months_before,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import (
    divide_unrounded,
    percent,
    ratio,
    round_double,
    integer_mean,
)
from deedworks.operators.intervals import sum_over_ranges
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables


def marketing_effectiveness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    min_campaigns: int = 5,
) -> DataFrame:
    """Return cost, leads and share of listings sold by campaign type, for completed campaigns of the last 18 months."""
    tables = open_tables(spark, data_dir)
    return (
        tables["campaigns"]
        .filter(f"status = 'completed' AND start_date >= {months_before(as_of, 18)}")
        .join(
            project(tables["listings"], "property_id", sold="current_status = 'sold'"),
            "property_id",
        )
        .groupBy("campaign_type")
        .agg(
            *to_aliased_columns(
                total_campaigns="count(*)",
                **{
                    f"avg_{column}": integer_mean(column)
                    for column in ("budget", "actual_cost", "leads_generated")
                },
                leads_per_dollar=round_double(
                    f"avg({divide_unrounded('leads_generated', 'actual_cost')})", 4
                ),
                properties_sold="count_if(sold)",
                success_rate=percent("count_if(sold)", "count(*)"),
            )
        )
        .filter(f"total_campaigns >= {min_campaigns}")
        .orderBy(
            F.desc("success_rate"),
            F.desc_nulls_first("leads_per_dollar"),
            "campaign_type",
        )
    )


def campaign_roi(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each campaign's attributed revenue, ROI multiplier and revenue per lead.

    For campaigns started in the last year, every deal on the listing that closes during the campaign is
    attributed to it, so overlapping campaigns each get the full amount. Older campaigns have zero revenue.
    """
    tables = open_tables(spark, data_dir)
    cutoff_date = months_before(as_of, 12)
    campaigns = tables["campaigns"]
    campaign_ranges = project(
        campaigns.filter(f"start_date >= {cutoff_date}"),
        id="campaign_id",
        key="property_id",
        first_day="start_date",
        last_day=f"coalesce(end_date, {literal(as_of)})",
    )
    closed_deals = tables.recent("deals", as_of, 12)
    revenue = sum_over_ranges(
        campaign_ranges,
        project(
            closed_deals,
            key="property_id",
            day="closing_date",
            value="transaction_amount",
        ),
    )
    return project(
        campaigns.join(
            revenue.withColumnRenamed("id", "campaign_id"), "campaign_id", "left"
        ),
        "campaign_id",
        "campaign_name",
        "actual_cost",
        "leads_generated",
        total_revenue="CAST(coalesce(total, 0) AS DECIMAL(22,2))",
        roi_multiplier=ratio("total_revenue", "actual_cost"),
        revenue_per_lead=ratio("total_revenue", "leads_generated"),
    ).orderBy(F.desc_nulls_last("roi_multiplier"), "campaign_id")
