"""Match leads to listings by location and budget."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import is_in, project
from deedworks.operators.keyed import skew_join
from deedworks.operators.range_search import search_ranges
from deedworks.sources.tables import open_tables

OPEN_LEAD_STATUSES = ("new", "contacted", "qualified")

_MAX_PRICE_CENTS = 10**12 - 1
_ANY_LOCATION = "''"


def _to_cents(price_expr: str) -> str:
    return f"CAST({price_expr} * 100 AS BIGINT)"


def match_leads_to_listings(
    spark: SparkSession, data_dir: str, shortlist: int = 5
) -> DataFrame:
    """Return the newest active listings matching each open buying lead's location and budget, with the match count.

    Locations are trimmed and compared case-insensitively. A null location matches any city, and a null budget
    bound means no limit. Ties on listing date are broken by property ID. Leads without a match are omitted.
    The full set of matching lead-listing pairs is never materialized.
    """
    tables = open_tables(spark, data_dir)
    candidates = project(
        tables["listings"].filter("current_status = 'active' AND list_price > 0"),
        key=f"explode(array_distinct(array({_ANY_LOCATION}, lower(trim(city)))))",
        value=_to_cents("list_price"),
        item="struct(-unix_date(date_listed) AS age, property_id, list_price)",
    )
    lead_criteria = project(
        tables["leads"].filter(
            f"interest_type = 'buying' AND {is_in('lead_status', OPEN_LEAD_STATUSES)}"
        ),
        "lead_id",
        key=f"coalesce(lower(trim(preferred_location)), {_ANY_LOCATION})",
        low=f"greatest({_to_cents('budget_min')}, 0L)",
        high=f"coalesce({_to_cents('budget_max')}, {_MAX_PRICE_CENTS})",
    )
    range_matches = search_ranges(
        lead_criteria.drop("lead_id").distinct(),
        candidates,
        shortlist,
        _MAX_PRICE_CENTS,
    )
    ranked_matches = skew_join(
        lead_criteria, range_matches, ["key", "low", "high"]
    ).selectExpr("lead_id", "matches", "posexplode(best)")
    return ranked_matches.selectExpr(
        "lead_id", "pos + 1 AS rank", "col.property_id", "col.list_price", "matches"
    )
