"""Pricing reports based on historical sales."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.functions.rounding import divide_unrounded
from deedworks.operators.keyed import top_rows_per_key, union_padded
from deedworks.rules import IS_PRICED_SALE
from deedworks.sources.tables import open_tables

_MARKET_KEYS = ["zip_code", "type_name"]
_MARKET_DAY_KEYS = [*_MARKET_KEYS, "day"]


def _build_comparable_shortlists(
    sales: DataFrame, target_days: DataFrame, count: int, days_back: int
) -> DataFrame:
    """Return a ``shortlist`` of earlier sales, latest first, for each market and day in ``target_days``.

    A listing's own sales are excluded from its comparables. Keeping the latest ``2 * count`` sales, with at
    most ``count`` per property, preserves the correct top ``count`` whichever property is excluded, so all
    listings for a market and day can share one list. The window runs over one row per day, regardless of
    market size.
    """
    latest_sales = top_rows_per_key(
        sales, _MARKET_DAY_KEYS, ["transaction_id DESC"], 2 * count
    )
    sales_and_targets = union_padded(
        project(
            latest_sales,
            *_MARKET_DAY_KEYS,
            sale="struct(transaction_id, property_id, per_sqft)",
        ),
        project(target_days, *_MARKET_DAY_KEYS, wanted="true"),
    )
    daily_sales = sales_and_targets.groupBy(*_MARKET_DAY_KEYS).agg(
        *to_aliased_columns(
            sales="sort_array(collect_list(sale))", wanted="max(wanted)"
        )
    )
    window_spec = f"PARTITION BY {', '.join(_MARKET_KEYS)} ORDER BY day RANGE BETWEEN {days_back} PRECEDING AND 1 PRECEDING"
    recent_sales = project(
        daily_sales,
        *_MARKET_DAY_KEYS,
        "wanted",
        recent=f"collect_list(sales) OVER ({window_spec})",
    ).filter("wanted")
    same_property_expr = "filter(kept, other -> other.property_id = sale.property_id)"
    has_capacity = (
        f"array_size(kept) < {2 * count} AND array_size({same_property_expr}) < {count}"
    )
    shortlist_expr = f"""aggregate(
        reverse(flatten(recent)),
        CAST(array() AS {daily_sales.schema["sales"].dataType.simpleString()}),
        (kept, sale) -> IF({has_capacity}, array_append(kept, sale), kept))"""
    return project(recent_sales, *_MARKET_DAY_KEYS, shortlist=shortlist_expr)


def comparable_sales_pricing(
    spark: SparkSession, data_dir: str, count: int = 5, days_back: int = 365
) -> DataFrame:
    """Price each active listing at the median price per square foot of its comparables.

    Comparables are the latest ``count`` sales of other properties with the same zip code and type that closed
    in the ``days_back`` days before the listing date. Listings are never joined to every sale in their market.
    """
    tables = open_tables(spark, data_dir)
    listings_with_sqft = tables["listings"].filter("square_footage > 0")
    closed_sales = project(
        tables["deals"].filter(f"{IS_PRICED_SALE} AND closing_date IS NOT NULL"),
        "*",
        day="closing_date",
    )
    candidate_sales = project(
        top_rows_per_key(
            closed_sales, ["property_id", "day"], ["transaction_id DESC"], count
        ).join(listings_with_sqft, "property_id"),
        *_MARKET_DAY_KEYS,
        "transaction_id",
        "property_id",
        per_sqft=divide_unrounded("transaction_amount", "square_footage"),
    )
    active_listings = project(
        listings_with_sqft.filter("current_status = 'active'"), "*", day="date_listed"
    )
    priced_listings = project(
        active_listings.join(
            _build_comparable_shortlists(
                candidate_sales, active_listings, count, days_back
            ),
            _MARKET_DAY_KEYS,
        ),
        "property_id",
        "list_price",
        chosen=f"slice(filter(shortlist, sale -> sale.property_id <> property_id), 1, {count})",
        prices="sort_array(chosen.per_sqft)",
        comparables="array_size(chosen)",
        latest_comparable_id="get(chosen, 0).transaction_id",
        median_price_per_sqft="(get(prices, int((comparables - 1) / 2)) + get(prices, int(comparables / 2))) / 2",
        suggested_price="median_price_per_sqft * square_footage",
    )
    return priced_listings.drop("chosen", "prices")


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Return approximate 10th, 50th and 90th percentiles of sale price by state and property type.

    Each group uses a mergeable quantile sketch of bounded size, with a relative rank error of at most 1/``accuracy``.
    """
    tables = open_tables(spark, data_dir)
    quantiles = (
        tables["deals"]
        .filter(IS_PRICED_SALE)
        .join(tables["listings"], "property_id")
        .groupBy("state", "type_name")
        .agg(
            *to_aliased_columns(
                closed_sales="count(*)",
                prices=f"percentile_approx(transaction_amount, array(0.1, 0.5, 0.9), {accuracy})",
            )
        )
    )
    return project(
        quantiles,
        "* EXCEPT (prices)",
        p10="prices[0]",
        p50="prices[1]",
        p90="prices[2]",
    )
