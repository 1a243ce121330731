"""Row-level validation of the feed's core records (office, agents, property, deal)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import repartition_to_cores
from deedworks.feed.parsing import (
    select_raw_columns,
    parse_feed,
    read_feed,
    with_address,
)
from deedworks.feed.properties import IS_VALID_PROPERTY, FEATURE_TOO_LONG
from deedworks.functions.expressions import first_matching_label, project
from deedworks.functions.text import is_missing, is_present
from deedworks.schema import MAX_COMMISSION_RATE, PROPERTIES
from deedworks.sources.files import resolve_target

_ADDRESS_PARTS = ("address", "city", "state", "zip_code")

AGENT_WITHOUT_EMAIL = f"{is_missing('listing_agent_email')} OR ({is_present('selling_agent_name')} AND {is_missing('selling_agent_email')})"

# Reject reason -> condition. Order matters: the first matching condition determines the reason.
REJECT_REASONS = {
    "office": is_missing("listing_office_name"),
    "agent": f"{AGENT_WITHOUT_EMAIL} OR listing_rate NOT BETWEEN 0 AND {MAX_COMMISSION_RATE}",
    "property": f"type_name IS NULL OR ({IS_VALID_PROPERTY}) IS NOT TRUE",
    "address": " OR ".join(
        f"{part} IS NULL OR length({part}) > {PROPERTIES[part].length}"
        for part in _ADDRESS_PARTS
    ),
    "feature": FEATURE_TOO_LONG,
    "deal": "price <> 0 AND (NOT is_deal OR offered_amount < 0 OR buyer_name IS NULL OR seller_name IS NULL)",
}


def with_reject_reason(
    df: DataFrame, reasons: Mapping[str, str] = REJECT_REASONS
) -> DataFrame:
    """Add ``reject_reason`` to parsed rows: the first matching entry in ``reasons``, or null if the row is valid."""
    return project(
        with_address(df, "property_address_full"),
        f"* EXCEPT ({', '.join(_ADDRESS_PARTS)})",
        reject_reason=first_matching_label(reasons),
    )


def validate_feed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the feed into accepted and rejected rows, and return each row's reject reason (null if accepted).

    The raw rows and their reject reasons are written in a single pass to the ``<target>/verdict=accepted`` and
    ``<target>/verdict=rejected`` partitions.
    """
    target = resolve_target(spark, target)
    validated_df = select_raw_columns(
        with_reject_reason(
            parse_feed(repartition_to_cores(read_feed(spark, data_dir)))
        ),
        "reject_reason",
        "IF(reject_reason IS NULL, 'accepted', 'rejected') AS verdict",
    )
    validated_df.write.partitionBy("verdict").parquet(target)
    return (
        spark.read.schema(validated_df.schema)
        .parquet(target)
        .select("row_seq", "reject_reason")
    )
