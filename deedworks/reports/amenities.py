"""Reports on property amenities and their effect on prices and rents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    bucketize,
    extend,
    first_matching_label,
    to_aliased_columns,
    project,
)
from deedworks.functions.rounding import (
    divide_unrounded,
    percent,
    round_double,
    integer_mean,
    integer_ratio,
)
from deedworks.operators.keyed import skew_join, with_global_aggregates
from deedworks.rules import IS_PRICED_SALE
from deedworks.schema import PROPERTY_FEATURES
from deedworks.sources.scratch import checkpoint
from deedworks.sources.tables import open_tables

# Exclusive upper bound of each price band, and the label for all higher prices.
PRICE_BANDS = {"Under $300K": 300_000, "$300K-500K": 500_000, "$500K-750K": 750_000}
TOP_PRICE_BAND = "Over $750K"

# Keywords that identify a security feature, and the minimum percentage of such features for each rating.
SECURITY_KEYWORDS = ("security", "alarm", "gate")
SECURITY_RATINGS = {"High Security Area": 50, "Medium Security Area": 25}

_IS_PRICED_FOR_SALE = "current_status IN ('active', 'sold') AND list_price > 0"
_FEATURE_KEYS = ("feature_type", "feature_name")


def _contains_any(text_expr: str, *keywords: str) -> str:
    return f"{text_expr} RLIKE '(?i){'|'.join(keywords)}'"


def amenities_by_price_band(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Return each feature's count and share per price band, among features with at least ``min_count`` occurrences."""
    feature_counts = (
        open_tables(spark, data_dir)
        .listing_features()
        .filter(_IS_PRICED_FOR_SALE)
        .groupBy(
            *to_aliased_columns(
                price_range=bucketize("list_price", PRICE_BANDS, TOP_PRICE_BAND)
            ),
            *_FEATURE_KEYS,
        )
        .agg(*to_aliased_columns(feature_count="count(*)"))
        .filter(f"feature_count >= {min_count}")
    )
    feature_shares = project(
        extend(
            feature_counts,
            band_count="sum(feature_count) OVER (PARTITION BY price_range)",
        ),
        "* EXCEPT (band_count)",
        percentage_in_range=percent("feature_count", "band_count"),
    )
    return feature_shares.orderBy(
        "price_range", F.desc("percentage_in_range"), *_FEATURE_KEYS
    )


def amenity_rent_premium(
    spark: SparkSession, data_dir: str, min_count: int = 3
) -> DataFrame:
    """Return the rent premium of rented properties with each feature over the average active lease.

    A feature is counted once per active lease on its property.
    """
    tables = open_tables(spark, data_dir)
    active_leases = tables["leases"].filter("lease_status = 'active'")
    property_rents = active_leases.groupBy("property_id").agg(
        *to_aliased_columns(leases="count(*)", rent="sum(monthly_rent)")
    )
    feature_rents = (
        tables.listing_features()
        .filter("current_status = 'rented'")
        .join(property_rents, "property_id")
        .groupBy(*_FEATURE_KEYS)
        .agg(
            *to_aliased_columns(
                pairs="sum(leases)",
                rent="sum(rent)",
                per_sqft=divide_unrounded(
                    f"sum({divide_unrounded('rent', 'square_footage')})",
                    "sum(leases) FILTER (WHERE square_footage <> 0)",
                ),
            )
        )
        .filter(f"pairs >= {min_count}")
    )
    market_rents = property_rents.join(tables["listings"], "property_id", "left_semi")
    premiums = project(
        with_global_aggregates(
            feature_rents,
            market_rents,
            market_rent="sum(rent)",
            market_leases="sum(leases)",
        ),
        *_FEATURE_KEYS,
        properties_with_feature="pairs",
        avg_rent_with_feature=integer_ratio("rent", "pairs"),
        # Use a common denominator so that neither mean is rounded before the subtraction.
        rent_premium=integer_ratio(
            "rent * market_leases - market_rent * pairs", "1BD * pairs * market_leases"
        ),
        rent_per_sqft=round_double("per_sqft", 2),
    )
    return premiums.orderBy(F.desc("rent_premium"), *_FEATURE_KEYS)


def neighborhood_security_index(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Return each neighborhood's share of security features and its price index (100 is the average neighborhood).

    A listing is counted once per feature, or once if it has none.
    """
    neighborhood_stats = (
        open_tables(spark, data_dir)
        .listing_features(featureless=True)
        .filter(_IS_PRICED_FOR_SALE)
        .groupBy("city", "zip_code")
        .agg(
            *to_aliased_columns(
                total_properties="count(*)",
                avg_property_value=integer_mean("list_price"),
                security_properties=f"count_if({_contains_any('feature_name', *SECURITY_KEYWORDS)})",
                exact_value=divide_unrounded("sum(list_price)", "count(*)"),
            )
        )
        .filter(f"total_properties >= {min_count}")
    )
    rating_conditions = {
        label: f"security_properties * 100 >= total_properties * {min_pct}"
        for label, min_pct in SECURITY_RATINGS.items()
    }
    rated_neighborhoods = project(
        with_global_aggregates(
            neighborhood_stats, neighborhood_stats, typical_value="avg(exact_value)"
        ),
        "* EXCEPT (exact_value, typical_value)",
        security_feature_percentage=percent("security_properties", "total_properties"),
        security_rating=first_matching_label(rating_conditions, "Standard Area"),
        relative_value_index=round_double("100 * exact_value / typical_value", 2),
    )
    return rated_neighborhoods.orderBy(
        F.desc("security_feature_percentage"),
        F.desc("avg_property_value"),
        "city",
        "zip_code",
    )


def pool_and_garage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose features mention both a pool and a garage, with all feature names comma-separated.

    Rows of the flat features table are pre-aggregated by name and collected only for matching listings.
    """
    tables = open_tables(spark, data_dir)
    keywords = ("pool", "garage")
    nested_names_expr = "coalesce(features.feature_name, array())"
    listings = project(
        tables["listings"],
        "property_id",
        "address",
        "city",
        "state",
        names=nested_names_expr,
    )
    nested_conditions = {
        keyword: _contains_any("array_join(names, ', ')", keyword)
        for keyword in keywords
    }
    if (flat_features := tables.flat(PROPERTY_FEATURES.name)) is None:
        listings = listings.filter(" AND ".join(nested_conditions.values()))
    else:
        flag_exprs = {
            keyword: f"max({_contains_any('feature_name', keyword)})"
            for keyword in keywords
        }
        keyword_flags = (
            flat_features.filter(_contains_any("feature_name", *keywords))
            .groupBy("property_id")
            .agg(*to_aliased_columns(**flag_exprs))
        )
        listings = listings.join(keyword_flags, "property_id", "left")
        listings = checkpoint(
            listings.filter(
                " AND ".join(
                    f"({keyword} OR {nested_conditions[keyword]})"
                    for keyword in keywords
                )
            )
        )
        feature_counts = (
            flat_features.groupBy("property_id", "feature_name")
            .count()
            .join(listings, "property_id", "left_semi")
        )
        counts_by_property = feature_counts.groupBy("property_id").agg(
            *to_aliased_columns(tally="collect_list(struct(feature_name, count))")
        )
        flat_names_expr = "flatten(transform(tally, each -> array_repeat(each.feature_name, CAST(each.count AS INT))))"
        listings = extend(
            listings.join(counts_by_property, "property_id", "left"),
            names=f"coalesce(names || {flat_names_expr}, names)",
        )
    return project(
        listings,
        "property_id",
        "address",
        "city",
        "state",
        features="array_join(sort_array(names), ', ')",
    )


def amenity_sale_premium(
    spark: SparkSession, data_dir: str, min_sales: int = 3
) -> DataFrame:
    """Return the sale price premium of each amenity, controlling for property size and zip code.

    A sale's index is its price per square foot divided by the mean for its zip code. The mean index of sales
    with an amenity is compared with that of all other sales, which is derived from the grand total.
    """
    tables = open_tables(spark, data_dir)
    sales = (
        tables["deals"]
        .filter(IS_PRICED_SALE)
        .groupBy("property_id")
        .agg(*to_aliased_columns(sales="count(*)", amount="sum(transaction_amount)"))
        .join(tables["listings"].filter("square_footage > 0"), "property_id")
    )
    sales = project(
        sales,
        "property_id",
        "zip_code",
        "sales",
        per_sqft=divide_unrounded("amount", "square_footage"),
    )
    zip_code_means = sales.groupBy("zip_code").agg(
        *to_aliased_columns(level="sum(per_sqft) / sum(sales)")
    )
    normalized_sales = checkpoint(
        project(
            skew_join(sales, zip_code_means, "zip_code"),
            "property_id",
            "sales",
            index="per_sqft / level",
        )
    )
    amenity_totals = (
        project(
            tables.listing_features(),
            "property_id",
            amenity="lower(trim(feature_name))",
        )
        .filter("amenity <> ''")
        .join(normalized_sales, "property_id")
        .distinct()
        .groupBy("amenity")
        .agg(*to_aliased_columns(sales_with="sum(sales)", index="sum(index)"))
        .filter(f"sales_with >= {min_sales}")
    )
    return project(
        with_global_aggregates(
            amenity_totals,
            normalized_sales,
            all_sales="sum(sales)",
            all_index="sum(index)",
        ),
        "amenity",
        "sales_with",
        index_with="index / sales_with",
        index_without=divide_unrounded("all_index - index", "all_sales - sales_with"),
        price_ratio=divide_unrounded("index_with", "index_without"),
    )
