"""Reports on market seasonality, days on market, prices and revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    bucketize,
    first_matching_label,
    literal,
    months_before,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import (
    money_sum,
    divide_unrounded,
    percent,
    ratio,
    round_double,
    integer_mean,
    integer_ratio,
)
from deedworks.operators.keyed import union_all, with_global_aggregates
from deedworks.operators.ordering import exact_median
from deedworks.rules import IS_COMPLETED_SALE
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.tables import open_tables

# Lookback period in months for the seasonal sales comparison.
SEASON_MONTHS = 24
# Labels of the four quarters.
SEASONS = ("Q1 (Jan-Mar)", "Q2 (Apr-Jun)", "Q3 (Jul-Sep)", "Q4 (Oct-Dec)")

# Exclusive upper bound of each size band in square feet, and the label for all larger sizes.
SIZE_BANDS = {
    "Small (<1000 sqft)": 1000,
    "Medium (1000-1500 sqft)": 1500,
    "Large (1500-2000 sqft)": 2000,
}
TOP_SIZE_BAND = "Extra Large (>2000 sqft)"

# Minimum offer count for each activity level, as a multiple of the monthly average.
ACTIVITY_LEVELS = {"High Activity": "1.2", "Normal Activity": "0.8"}

# Per-listing deal aggregates, used to derive total days on market after the join to listings.
CLOSING_AGGREGATES = {
    "closings": "count(closing_date)",
    "closing_days": "sum(unix_date(closing_date))",
}
TOTAL_DAYS_TO_CLOSE = "(closing_days - closings * unix_date(date_listed))"


def sales_by_quarter(
    deals: DataFrame, listings: DataFrame, join_key: str, as_of: date
) -> DataFrame:
    """Return price, days on market and sale-to-list ratio by quarter for completed sales in the last two years."""
    return (
        deals.filter(
            f"{IS_COMPLETED_SALE} AND closing_date >= {months_before(as_of, SEASON_MONTHS)}"
        )
        .join(listings.select(join_key, "list_price", "date_listed"), join_key)
        .groupBy(*to_aliased_columns(quarter="quarter(closing_date)"))
        .agg(
            *to_aliased_columns(
                total_sales="count(*)",
                avg_sale_price=integer_mean("transaction_amount"),
                avg_days_on_market=integer_mean("datediff(closing_date, date_listed)"),
                avg_sale_to_list_ratio=round_double(
                    f"100 * avg({divide_unrounded('transaction_amount', 'list_price')})",
                    2,
                ),
                sales_above_asking="count_if(transaction_amount > list_price)",
            )
        )
    )


def best_quarter_to_sell(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compare sale prices and days on market across the quarters of the year."""
    tables = open_tables(spark, data_dir)
    quarterly_sales = sales_by_quarter(
        tables.recent("deals", as_of, SEASON_MONTHS),
        tables["listings"],
        "property_id",
        as_of,
    )
    season_expr = f"elt(quarter, {', '.join(map(literal, SEASONS))}) AS season"
    return quarterly_sales.selectExpr(
        "quarter", season_expr, "* EXCEPT (quarter)"
    ).orderBy("quarter")


def monthly_market_activity(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate the last two years of offers by calendar month and rate each month against the monthly average."""
    monthly_stats = (
        open_tables(spark, data_dir)["deals"]
        .filter(f"offer_date >= {months_before(as_of, 24)}")
        .groupBy(*to_aliased_columns(month="month(offer_date)"))
        .agg(
            *to_aliased_columns(
                month_name="date_format(min(offer_date), 'MMMM')",
                quarter="quarter(min(offer_date))",
                total_transactions="count(*)",
                sales="count_if(transaction_type = 'sale')",
                rentals="count_if(transaction_type = 'rental')",
                avg_transaction_value=integer_mean("transaction_amount"),
                completion_rate=percent("count_if(status = 'completed')", "count(*)"),
            )
        )
    )
    level_conditions = {
        label: f"total_transactions * months >= {factor} * offers"
        for label, factor in ACTIVITY_LEVELS.items()
    }
    return project(
        with_global_aggregates(
            monthly_stats,
            monthly_stats,
            months="count(*)",
            offers="sum(total_transactions)",
        ),
        "* EXCEPT (months, offers)",
        activity_level=first_matching_label(level_conditions, "Low Activity"),
    ).orderBy("month")


def size_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price per square foot and sell-through rate by size band, weighting listings by sale count (minimum 1)."""
    tables = open_tables(spark, data_dir)
    sales_by_property = (
        tables["deals"]
        .filter("transaction_type = 'sale'")
        .groupBy("property_id")
        .agg(
            *to_aliased_columns(
                deals="count(*)",
                completed="count_if(status = 'completed')",
                **CLOSING_AGGREGATES,
            )
        )
    )
    weighted_listings = project(
        tables["listings"]
        .filter("square_footage IS NOT NULL AND list_price > 0")
        .join(sales_by_property, "property_id", "left"),
        "*",
        weight="coalesce(deals, 1)",
        per_sqft=divide_unrounded("list_price", "square_footage"),
    )
    band_stats = weighted_listings.groupBy(
        *to_aliased_columns(
            size_category=bucketize("square_footage", SIZE_BANDS, TOP_SIZE_BAND)
        )
    ).agg(
        *to_aliased_columns(
            property_count="sum(weight)",
            avg_list_price=integer_ratio("sum(list_price * weight)", "sum(weight)"),
            avg_price_per_sqft=round_double(
                "sum(per_sqft * weight) / sum(IF(per_sqft IS NULL, NULL, weight))", 2
            ),
            min_price_per_sqft=round_double("min(per_sqft)", 2),
            max_price_per_sqft=round_double("max(per_sqft)", 2),
            sold_count="coalesce(sum(completed), 0)",
            avg_days_to_sell=integer_ratio(
                f"sum({TOTAL_DAYS_TO_CLOSE})", "sum(closings)"
            ),
            sell_through_rate=percent("coalesce(sum(completed), 0)", "sum(weight)"),
        )
    )
    return band_stats.orderBy(F.asc_nulls_last("avg_price_per_sqft"), "size_category")


def days_on_market_by_type(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the average days from listing to sale per property type. Unsold listings use ``as_of`` as the end date."""
    days_on_market_expr = (
        f"datediff(coalesce(date_sold, {literal(as_of)}), date_listed)"
    )
    return (
        open_tables(spark, data_dir)["listings"]
        .groupBy("type_name")
        .agg(
            *to_aliased_columns(
                avg_days_on_market=ratio(f"sum({days_on_market_expr})", "count(*)"),
                properties_count="count(*)",
            )
        )
        .orderBy(F.desc("avg_days_on_market"), "type_name")
    )


def monthly_revenue_growth(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return monthly sale and rental revenue since a year before ``as_of``, with growth over the previous row."""
    tables = open_tables(spark, data_dir)
    sales = tables.recent("deals", as_of, 12).filter("transaction_type = 'sale'")
    rent_payments = tables.recent("lease_payments", as_of, 12).filter(
        "payment_type = 'rent'"
    )
    rent_payments = rent_payments.join(tables["leases"], "lease_id", "left_semi")
    monthly_revenue = (
        project(sales, day="closing_date", sale="transaction_amount", rent="0BD")
        .unionByName(
            project(rent_payments, day="payment_date", sale="0BD", rent="amount")
        )
        .groupBy(*to_aliased_columns(month="trunc(day, 'month')"))
        .agg(
            *to_aliased_columns(
                sale_revenue=money_sum("sale"),
                rental_income=money_sum("rent"),
                total_revenue=money_sum("sale + rent"),
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    with_prev_month = project(
        monthly_revenue,
        "*",
        prev_month_revenue="lag(total_revenue) OVER (ORDER BY month)",
    )
    growth_expr = percent("total_revenue - prev_month_revenue", "prev_month_revenue")
    return project(with_prev_month, "*", mom_growth_pct=growth_expr).orderBy("month")


def neighborhood_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listings, inquiries, viewings, closed sales and the exact median sale price per zip code and month."""
    tables = open_tables(spark, data_dir)
    listings = tables["listings"]
    zip_codes = listings.select("property_id", "zip_code")
    group_keys = ["zip_code", "month"]

    def to_events(
        df: DataFrame, event_type: str, time_col: str, *columns: str
    ) -> DataFrame:
        dated_df = df.filter(f"{time_col} IS NOT NULL")
        return project(
            dated_df,
            *columns,
            kind=literal(event_type),
            month=f"trunc(CAST({time_col} AS DATE), 'month')",
        )

    sale_columns = ("transaction_id", "transaction_amount")
    sales = to_events(
        tables["deals"].filter(IS_COMPLETED_SALE),
        "closed_sales",
        "closing_date",
        "property_id",
        *sale_columns,
    )
    viewings = tables["appointments"].filter("status = 'completed'")
    events = union_all(
        [
            to_events(tables["leads"], "inquiries", "created_at", "property_id"),
            to_events(viewings, "viewings", "scheduled_datetime", "property_id"),
            sales.drop(*sale_columns),
        ]
    )
    event_types = ("new_listings", "inquiries", "viewings", "closed_sales")
    event_counts = (
        events.join(zip_codes, "property_id")
        .unionByName(
            to_events(
                listings, "new_listings", "date_listed", "property_id", "zip_code"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                **{
                    event_type: f"count_if(kind = '{event_type}')"
                    for event_type in event_types
                }
            )
        )
    )
    median_prices = exact_median(
        sales.join(zip_codes, "property_id"),
        group_keys,
        "transaction_amount",
        "transaction_id",
        "median_sale_price",
    )
    return event_counts.join(median_prices, group_keys, "left")
