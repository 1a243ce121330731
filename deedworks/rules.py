"""Business rules for deals, shared by the load, change, streaming and reporting jobs."""

from datetime import date

from pyspark.sql import DataFrame

from deedworks.functions.expressions import project
from deedworks.schema import COMMISSIONS, EXPORTS, NESTED_COMMISSION_TYPES, PRICE_TYPE
from deedworks.settings import COMPLETION_COMMISSION_RATE

IS_COMPLETED_SALE = "transaction_type = 'sale' AND status = 'completed'"
IS_PRICED_SALE = f"{IS_COMPLETED_SALE} AND transaction_amount > 0"

# Status assigned to a listing when its deal completes.
CLOSED_STATUS_EXPR = (
    "CASE transaction_type WHEN 'sale' THEN 'sold' WHEN 'rental' THEN 'rented' END"
)

# Exclusive upper bound for a bookable commission total.
COMMISSION_LIMIT = 100_000_000

COMMISSION_AMOUNT_COLUMNS = ("total_amount", "listing_amount", "selling_amount")
IS_VALID_COMMISSION = f"(total_amount > 0 AND greatest(total_amount, abs(listing_amount), abs(selling_amount)) < {COMMISSION_LIMIT})"


def completion_commission_total(price_expr: str) -> str:
    """Return a SQL expression for the commission due when a deal completes, rounded to cents."""
    return f"CAST({price_expr} * {COMPLETION_COMMISSION_RATE} AS {PRICE_TYPE})"


def is_bookable(total_expr: str) -> str:
    """Return a SQL predicate that checks a commission total is positive and below ``COMMISSION_LIMIT``."""
    return f"({total_expr} > 0 AND {total_expr} < {COMMISSION_LIMIT})"


def with_commission_amounts(
    deals: DataFrame, price_expr: str, employees: DataFrame
) -> DataFrame:
    """Add the ``total_amount``, ``listing_amount`` and ``selling_amount`` due when a deal completes.

    The total is rounded to cents first. Each agent's own rate is applied to it, so the shares may not sum to
    the total. A share is null if the agent or rate is unknown. The selling share is zero if the deal has no
    selling agent.
    """
    for side in ("listing", "selling"):
        rates = employees.selectExpr(
            f"employee_id AS {side}_agent_id", f"commission_rate AS {side}_rate"
        )
        deals = deals.join(rates, f"{side}_agent_id", "left")
    total_expr = completion_commission_total(price_expr)
    return project(
        deals,
        "* EXCEPT (listing_rate, selling_rate)",
        total_amount=total_expr,
        listing_amount=f"CAST({total_expr} * listing_rate * 0.01 AS {PRICE_TYPE})",
        selling_amount=f"CAST({total_expr} * IF(selling_agent_id IS NULL, 0BD, selling_rate) * 0.01 AS {PRICE_TYPE})",
    )


def nest_commissions(commissions: DataFrame, business_date: date) -> DataFrame:
    """Apply defaults to new commissions and return ``transaction_id`` with the export's ``commission`` struct."""
    struct_expr = f"CAST(struct({', '.join(NESTED_COMMISSION_TYPES)}) AS {EXPORTS['deals']['commission'].type})"
    return project(
        COMMISSIONS.conform(commissions, business_date),
        "transaction_id",
        commission=struct_expr,
    )
