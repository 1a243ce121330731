"""Reports on client roles and lead conversion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    bucketize,
    start_of_day,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import divide_unrounded, percent
from deedworks.operators.keyed import with_global_aggregates
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables

FUNNEL_STAGES = ("contacted", "qualified", "converted")

# Exclusive upper bound of each budget band.
_BUDGET_BANDS = {
    "under_50k": 50_000,
    "under_300k": 300_000,
    "under_500k": 500_000,
    "under_750k": 750_000,
}
BUDGET_BAND_EXPR = f"IF(budget_max IS NULL, 'unknown', {bucketize('budget_max', _BUDGET_BANDS, 'over_750k')})"


def has_active_role(role_type: str) -> str:
    """Return a SQL predicate that checks whether a client has an active role of the given type."""
    return f"array_contains(roles, named_struct('role_type', '{role_type}', 'is_active', true))"


def buyers_who_also_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with both an active buyer role and an active seller role."""
    clients = open_tables(spark, data_dir)["client_accounts"]
    dual_role_clients = clients.filter(
        f"{has_active_role('buyer')} AND {has_active_role('seller')}"
    )
    return project(dual_role_clients, "client_id", "full_name", roles="'buyer, seller'")


def lead_funnel_by_source(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count this year's leads by source and funnel stage. A lead is counted only at its current stage."""
    stage_count_exprs = {
        stage: f"count_if(lead_status = '{stage}')" for stage in FUNNEL_STAGES
    }
    return (
        open_tables(spark, data_dir)["leads"]
        .filter(f"created_at >= {start_of_day(date(as_of.year, 1, 1))}")
        .groupBy("lead_source")
        .agg(
            *to_aliased_columns(
                total_leads="count(*)",
                **stage_count_exprs,
                conversion_rate_pct=percent(stage_count_exprs["converted"], "count(*)"),
            )
        )
        .orderBy(F.desc("conversion_rate_pct"), "lead_source")
    )


def lead_segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate and lift of closed (converted or lost) leads by source, interest and budget band."""
    segments = (
        open_tables(spark, data_dir)["leads"]
        .filter("lead_status IN ('converted', 'closed_lost')")
        .groupBy(
            "lead_source",
            "interest_type",
            *to_aliased_columns(budget_band=BUDGET_BAND_EXPR),
        )
        .agg(
            *to_aliased_columns(
                decided="count(*)", converted="count_if(lead_status = 'converted')"
            )
        )
    )
    return project(
        with_global_aggregates(
            segments, segments, overall_rate="sum(converted) / sum(decided)"
        ),
        "* EXCEPT (overall_rate)",
        conversion_rate="converted / decided",
        lift=divide_unrounded("conversion_rate", "overall_rate"),
    )
