"""Reports computed directly from the raw feed, without loading it first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import repartition_to_cores
from deedworks.feed.deals import transaction_rows
from deedworks.feed.parsing import parse_feed, read_feed
from deedworks.feed.properties import property_rows
from deedworks.feed.validation import with_reject_reason
from deedworks.reports.market import sales_by_quarter
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import checkpoint

# Columns read by the property and transaction builders.
_REQUIRED_COLUMNS = """
    row_seq mls_number type_name property_address_full bed_bath_info square_footage listed_on asking_price
    listing_status transaction_code transaction_type is_deal price offered_amount offered_on accepted_on
    closing_on deal_status
""".split()


def feed_to_seasonal_report(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Validate the feed, aggregate it into properties and transactions, and report sales by quarter."""
    validated = with_reject_reason(
        parse_feed(repartition_to_cores(read_feed(spark, data_dir)))
    ).selectExpr(*_REQUIRED_COLUMNS, "reject_reason")
    valid_rows = checkpoint(validated).filter("reject_reason IS NULL")
    deals = transaction_rows(valid_rows, as_of)
    properties = property_rows(valid_rows)
    return sales_by_quarter(deals, properties, "mls_number", as_of).orderBy("quarter")
