"""Reports on leases, tenants and rental agents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    first_matching_label,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import (
    money_sum,
    divide_unrounded,
    percent,
    round_double,
    integer_mean,
    integer_ratio,
)
from deedworks.reports.clients import has_active_role
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables

# Maximum duration in days of each lease term category, and the label for all longer leases.
LEASE_TERMS = {"Short-term (≤6 months)": 180, "Standard (6-12 months)": 365}
LONGEST_LEASE_TERM = "Long-term (>12 months)"


def best_rental_agents(
    spark: SparkSession, data_dir: str, min_leases: int = 3
) -> DataFrame:
    """Return active agents with at least ``min_leases`` active leases on rented listings, largest portfolio first."""
    tables = open_tables(spark, data_dir)
    portfolios = (
        tables["leases"]
        .filter("lease_status = 'active'")
        .groupBy("property_id")
        .agg(*to_aliased_columns(leases="count(*)", rent="sum(monthly_rent)"))
        .join(tables["listings"].filter("current_status = 'rented'"), "property_id")
        .groupBy(*to_aliased_columns(employee_id="listing_agent_id"))
        .agg(
            *to_aliased_columns(
                rental_properties_managed="count(*)",
                active_leases="sum(leases)",
                avg_rental_price=integer_ratio("sum(rent)", "sum(leases)"),
                # collect_set stays small: one label per bedroom count, regardless of the number of listings.
                property_types_managed="array_join(sort_array(collect_set(concat_ws('', bedrooms, '-bed'))), ', ')",
            )
        )
        .filter(f"active_leases >= {min_leases}")
    )
    active_agents = tables["employees"].filter("employment_status = 'active'")
    appointment_counts = (
        tables["appointments"]
        .groupBy(*to_aliased_columns(employee_id="agent_id"))
        .count()
    )
    return (
        portfolios.join(active_agents, "employee_id")
        .join(appointment_counts, "employee_id", "left")
        .join(tables["offices"].select("office_id", "office_name"), "office_id")
        .selectExpr(
            "employee_id",
            "first_name || ' ' || last_name AS agent_name",
            "phone",
            "email",
            "office_name",
            *portfolios.columns[1:],
            "coalesce(count, 0) AS total_appointments",
        )
        .orderBy(F.desc("rental_properties_managed"), "employee_id")
    )


def tenant_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active renter's lease history and payment success rate.

    The average rent is weighted by each lease's payment count (minimum 1).
    """
    tables = open_tables(spark, data_dir)
    payment_counts = (
        tables["lease_payments"]
        .groupBy("lease_id")
        .agg(
            *to_aliased_columns(
                payments="count(*)", completed="count_if(status = 'completed')"
            )
        )
    )
    weight_expr = "coalesce(payments, 1)"
    lease_histories = (
        tables["leases"]
        .join(payment_counts, "lease_id", "left")
        .groupBy(*to_aliased_columns(client_id="renter_id"))
        .agg(
            *to_aliased_columns(
                total_leases="count(*)",
                current_leases="count_if(lease_status = 'active')",
                avg_rental_amount=integer_ratio(
                    f"sum(monthly_rent * {weight_expr})", f"sum({weight_expr})"
                ),
                first_lease_date="min(lease_start_date)",
                latest_lease_end="max(lease_end_date)",
                total_payments_made="coalesce(sum(payments), 0)",
                successful_payments="coalesce(sum(completed), 0)",
                payment_success_rate=percent("sum(completed)", "sum(payments)"),
            )
        )
    )
    return (
        tables["client_accounts"]
        .filter(has_active_role("renter"))
        .select("client_id", "full_name", "email", "registration_date")
        .join(lease_histories, "client_id")
        .orderBy(
            F.desc_nulls_first("payment_success_rate"),
            F.desc("total_leases"),
            "client_id",
        )
    )


def lease_term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rent and deposit statistics by lease term category for active and expired leases."""
    duration_expr = "datediff(lease_end_date, lease_start_date)"
    term_conditions = {
        label: f"{duration_expr} <= {max_days}"
        for label, max_days in LEASE_TERMS.items()
    }
    return (
        open_tables(spark, data_dir)["leases"]
        .filter("lease_status IN ('active', 'expired')")
        .groupBy(
            *to_aliased_columns(
                lease_term_category=first_matching_label(
                    term_conditions, LONGEST_LEASE_TERM
                )
            )
        )
        .agg(
            *to_aliased_columns(
                lease_count="count(*)",
                avg_duration_days=integer_mean(duration_expr),
                avg_monthly_rent=integer_mean("monthly_rent"),
                avg_security_deposit=integer_mean("security_deposit"),
                deposit_to_rent_ratio=round_double(
                    f"avg({divide_unrounded('security_deposit', 'monthly_rent')})", 1
                ),
                min_rent="CAST(round(min(monthly_rent)) AS BIGINT)",
                max_rent="CAST(round(max(monthly_rent)) AS BIGINT)",
            )
        )
        .orderBy("avg_duration_days")
    )


def lease_arrears(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return active leases where the rent paid before ``as_of`` is less than the rent due.

    Rent is due on the start date and then monthly until the lease ends. Only completed payments are counted.
    """
    tables = open_tables(spark, data_dir)
    payment_totals = (
        tables["lease_payments"]
        .filter(
            f"payment_type = 'rent' AND status = 'completed' AND payment_date < {literal(as_of)}"
        )
        .groupBy("lease_id")
        .agg(
            *to_aliased_columns(
                paid=money_sum("amount"), last_paid_on="max(payment_date)"
            )
        )
    )
    active_leases = project(
        tables["leases"]
        .filter("lease_status = 'active'")
        .join(payment_totals, "lease_id", "left"),
        "*",
        until=f"least(lease_end_date, {literal(as_of)})",
        months="12 * (year(until) - year(lease_start_date)) + month(until) - month(lease_start_date)",
    )
    return project(
        active_leases,
        "lease_id",
        "renter_id",
        months_due="greatest(0, months + int(add_months(lease_start_date, months) < until))",
        rent_due="CAST(months_due * monthly_rent AS DECIMAL(22,2))",
        rent_paid="coalesce(paid, 0BD)",
        last_paid_on="last_paid_on",
        arrears="CAST(rent_due - rent_paid AS DECIMAL(22,2))",
    ).filter("arrears > 0")
