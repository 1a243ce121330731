"""Close listings when deals are inserted with a completed status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import start_of_day, to_aliased_columns, project
from deedworks.operators.keyed import update_rows
from deedworks.rules import CLOSED_STATUS_EXPR
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables, output_folder


def build_closings(deals: DataFrame) -> DataFrame:
    """Return one closing record per completed sale or rental."""
    return project(
        deals.filter("status = 'completed' AND transaction_type IN ('sale', 'rental')"),
        "property_id",
        closings="1L",
        closed_by="transaction_id",
        current_status=CLOSED_STATUS_EXPR,
        date_sold="closing_date",
        sold_price="transaction_amount",
    )


def get_latest_closings(closings: DataFrame, today: date) -> DataFrame:
    """Aggregate closings to one row per listing, using the highest deal id's values. The result can be re-aggregated."""
    latest_exprs = {
        column: f"max_by({column}, closed_by)"
        for column in ("current_status", "date_sold", "sold_price")
    }
    return closings.groupBy("property_id").agg(
        *to_aliased_columns(
            closings="sum(closings)",
            closed_by="max(closed_by)",
            **latest_exprs,
            updated_at=start_of_day(today),
        )
    )


def close_listings_on_deals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Update each listing's status, sale date, sale price and update time for its latest completed deal.

    Writes the listings with that deal's id in an extra ``closed_by`` column. Returns the listing id and updated columns.
    """
    tables = open_tables(spark, data_dir)
    closings = get_latest_closings(build_closings(tables["deals"]), today).drop(
        "closings"
    )
    listings = output_folder(spark, target).write(
        "listings", update_rows(tables["listings"], closings, "property_id")
    )
    return listings.selectExpr(*closings.columns)
