"""Reconcile a store against the latest values in the feed.

The load sets most columns of a property or deal from its first feed row and never updates them, so a closing date
that arrives in a later row is dropped. This module reports such discrepancies for manual review.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import repartition_to_cores
from deedworks.feed.parsing import (
    parse_feed,
    read_feed,
    parse_room_counts,
    with_address,
)
from deedworks.functions.expressions import literal, to_aliased_columns, project
from deedworks.plans.load import QUARANTINE, load_feed
from deedworks.plans.normalise import BUSINESS_KEYS
from deedworks.sources.files import resolve_target
from deedworks.sources.store import Snapshot, Store

# Insert-only columns, mapped to their expressions over the parsed feed. Fallback defaults do not count as feed values.
_PROPERTY_COLUMN_MAP = {
    **{
        column: column
        for column in ("listing_office_name", "listing_agent_email", "square_footage")
    },
    **{column: column for column in ("address", "city", "state", "zip_code")},
    **parse_room_counts("bed_bath_info"),
    "date_listed": "listed_on",
}
_TRANSACTION_COLUMN_MAP = {
    "mls_number": "mls_number",
    "transaction_type": "transaction_type",
    "offer_date": "offered_on",
    "offer_amount": "nullif(offered_amount, 0BD)",
    "accepted_date": "accepted_on",
    "closing_date": "closing_on",
}


def _find_discrepancies(
    table_name: str,
    stored_df: DataFrame,
    feed_df: DataFrame,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Compare stored values with the latest non-null feed values for each business key.

    The feed is aggregated by key before the join, so hot keys do not skew it. Values are compared in their
    native types, and only keys with a mismatch are unpivoted to one row per column.
    """
    key = BUSINESS_KEYS[table_name]
    feed_values_df = project(feed_df, "row_seq", business_key=key, **column_map)
    latest_value_exprs = {
        f"told_{name}": f"max(IF({name} IS NULL, NULL, struct(row_seq, {name} AS value)))"
        for name in column_map
    }
    comparison_df = feed_values_df.groupBy("business_key").agg(
        *to_aliased_columns(**latest_value_exprs)
    )
    comparison_df = comparison_df.join(
        project(stored_df, *column_map, business_key=key), "business_key"
    )
    comparison_df = comparison_df.filter(
        " OR ".join(
            f"(told_{name} IS NOT NULL AND NOT {name} <=> told_{name}.value)"
            for name in column_map
        )
    )
    struct_type = "struct<row_seq: bigint, value: string>"
    stack_args = ", ".join(
        f"{literal(name)}, string({name}), CAST(told_{name} AS {struct_type})"
        for name in column_map
    )
    unpivoted_df = comparison_df.selectExpr(
        "business_key",
        f"stack({len(column_map)}, {stack_args}) AS (column_name, stored_value, told)",
    )
    return unpivoted_df.filter(
        "told IS NOT NULL AND NOT (stored_value <=> told.value)"
    ).selectExpr(
        f"{literal(table_name)} AS table_name",
        "business_key",
        "column_name",
        "IF(stored_value IS NULL, 'missing', 'conflict') AS finding",
        "stored_value",
        "told.value AS feed_value",
        "told.row_seq AS row_seq",
    )


def reconcile(snapshot: Snapshot, feed_df: DataFrame) -> DataFrame:
    """Return one row per property or deal column whose stored value differs from the latest non-null feed value.

    ``finding`` is ``missing`` if the stored value is null and ``conflict`` otherwise. Both values are returned as
    strings, with the ``row_seq`` of the source row. Quarantined rows are ignored, and the store is not modified.
    """
    parsed_df = parse_feed(
        feed_df.filter("row_seq IS NOT NULL").join(
            snapshot[QUARANTINE], "row_seq", "left_anti"
        )
    )
    offices_df = project(
        snapshot["offices"],
        listing_office_id="office_id",
        listing_office_name="office_name",
    )
    agents_df = project(
        snapshot["employees"],
        listing_agent_id="employee_id",
        listing_agent_email="email",
    )
    properties_df = snapshot["properties"]
    enriched_properties_df = properties_df.join(
        offices_df, "listing_office_id", "left"
    ).join(agents_df, "listing_agent_id", "left")
    deals_df = snapshot["transactions"].join(
        properties_df.select("property_id", "mls_number"), "property_id", "left"
    )
    property_diffs_df = _find_discrepancies(
        "properties",
        enriched_properties_df,
        with_address(parsed_df, "property_address_full"),
        _PROPERTY_COLUMN_MAP,
    )
    return property_diffs_df.union(
        _find_discrepancies(
            "transactions",
            deals_df,
            parsed_df.filter("is_deal"),
            _TRANSACTION_COLUMN_MAP,
        )
    )


def reconcile_store_with_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed in ``data_dir`` into the store at ``target``, and report later feed values that were not applied."""
    feed_df = repartition_to_cores(read_feed(spark, data_dir))
    return reconcile(
        load_feed(
            Store(spark, resolve_target(spark, target)), feed_df, delivery=data_dir
        ),
        feed_df,
    )
