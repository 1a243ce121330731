"""Rules for deriving records from status changes, shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame

from deedworks.changes.history import transitions_to
from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.operators.keyed import first_row_per_key
from deedworks.rules import is_bookable, with_commission_amounts
from deedworks.schema import NESTED_COMMISSION_TYPES


def get_first_transitions(
    history: DataFrame, entity_type: str, status: str, *columns: str
) -> DataFrame:
    """Return ``update_id`` and ``columns`` of the first transition to ``status`` for each entity of the given type."""
    first_exprs = {
        column: f"min_by({column}, step)" for column in ("update_id", *columns)
    }
    return (
        history.filter(f"entity = '{entity_type}' AND {transitions_to(status)}")
        .groupBy("entity_id")
        .agg(*to_aliased_columns(**first_exprs))
    )


def build_commissions(
    completions: DataFrame, unbooked_deals: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build commissions for the ``completions`` (entity_id, update_id, amount) that match ``unbooked_deals``.

    A deal is skipped if the listing agent's rate is unknown or the total is out of range.
    """
    deal_agents = unbooked_deals.select(
        "transaction_id", "listing_agent_id", "selling_agent_id"
    )
    completed_deals = completions.withColumnRenamed("entity_id", "transaction_id").join(
        deal_agents, "transaction_id"
    )
    commissions = with_commission_amounts(completed_deals, "amount", employees)
    amount_columns = ("total_amount", "listing_amount", "selling_amount")
    return project(
        commissions.filter(
            f"listing_amount IS NOT NULL AND {is_bookable('total_amount')}"
        ),
        "transaction_id",
        "update_id",
        "listing_agent_id",
        "selling_agent_id",
        **{
            column: f"try_cast({column} AS {NESTED_COMMISSION_TYPES[column]})"
            for column in amount_columns
        },
        payout_status="'pending'",
    )


def build_clients_from_leads(
    conversions: DataFrame, time_column: str, leads: DataFrame
) -> DataFrame:
    """Build a candidate client for each row of ``conversions`` (entity_id, update_id, ``time_column``).

    Leads missing an email or a phone number are skipped.
    """
    contactable_leads = leads.filter("email IS NOT NULL AND phone IS NOT NULL")
    return project(
        conversions.withColumnRenamed("entity_id", "lead_id").join(
            contactable_leads, "lead_id"
        ),
        "email",
        "lead_id",
        "update_id",
        time_column,
        full_name="first_name || ' ' || last_name",
        phone="phone",
        assigned_agent_id="assigned_agent_id",
        client_type="'individual'",
        notes="'Converted from lead ID: ' || lead_id",
    )


def select_new_clients(
    candidates: DataFrame, time_column: str, clients: DataFrame
) -> DataFrame:
    """Return the earliest candidate from ``build_clients_from_leads`` for each email not already in ``clients``."""
    earliest = first_row_per_key(candidates, ["email"], [time_column, "update_id"])
    return earliest.join(clients.select("email").distinct(), "email", "left_anti")
