"""Sale price prediction for listed homes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import (
    extend,
    first_matching_label,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.models.linear import (
    TRAINING_CUTOFF,
    hash_feature,
    hash_features,
    predict_ridge,
)
from deedworks.operators.keyed import skew_join
from deedworks.rules import IS_PRICED_SALE
from deedworks.schema import PROPERTY_FEATURES
from deedworks.sources.scratch import checkpoint
from deedworks.sources.tables import Tables, open_tables

# Coarsest to finest. Each area's price level is shrunk toward its parent's, which is weighted as _PRIOR_SALES sales.
_AREA_KEYS = (["state"], ["state", "city"], ["zip_code"])
_PRIOR_SALES = 2

# Values outside these bounds are assumed to be data entry errors and treated as missing.
_VALID_RANGES = {
    "square_footage": (50, 100_000),
    "bedrooms": (0, 30),
    "bathrooms": (0, 30),
    "year_built": (1500, 2200),
}


def _with_amenity_features(tables: Tables) -> DataFrame:
    """Return the listings with their hashed amenities. Hashing bounds the number of distinct features."""

    def hash_amenity(column: str) -> str:
        return hash_feature("amenity", f"lower(trim({column}))")

    nested_amenities = f"transform(array_compact(features.feature_name), name -> {hash_amenity('name')})"
    listings = extend(
        tables["listings"], amenities=f"coalesce({nested_amenities}, array())"
    )
    if (flat_features := tables.flat(PROPERTY_FEATURES.name)) is None:
        return listings
    by_property = flat_features.filter("feature_name IS NOT NULL").groupBy(
        "property_id"
    )
    listings = listings.join(
        by_property.agg(
            *to_aliased_columns(more=f"collect_set({hash_amenity('feature_name')})")
        ),
        "property_id",
        "left",
    )
    return extend(listings, amenities="coalesce(amenities || more, amenities)")


def _build_examples(listings: DataFrame, deals: DataFrame, cutoff: date) -> DataFrame:
    latest_sales = (
        deals.filter(f"{IS_PRICED_SALE} AND closing_date IS NOT NULL")
        .groupBy("property_id")
        .agg(
            *to_aliased_columns(
                sale="max(struct(closing_date, transaction_id, transaction_amount))"
            )
        )
    )
    range_checks = {
        column: f"{column} BETWEEN {low} AND {high}"
        for column, (low, high) in _VALID_RANGES.items()
    }
    base_features = hash_features(
        type="lower(type_name)",
        **{column: f"({check}) IS TRUE" for column, check in range_checks.items()},
    )
    return project(
        listings.join(latest_sales, "property_id", "left"),
        "property_id",
        **{
            column: f"lower(trim({column}))" for column in ("state", "city", "zip_code")
        },
        **{
            column: f"IF({check}, {column}, NULL)"
            for column, check in range_checks.items()
        },
        traits=f"concat({base_features}, amenities)",
        subset=first_matching_label(
            {
                "unsold": "sale IS NULL",
                "train": f"sale.closing_date < {literal(cutoff)}",
            },
            "test",
        ),
        actual_price="sale.transaction_amount",
        label="ln(sale.transaction_amount)",
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict every listing's sale price. Its latest sale is in the ``train`` set if it closed before ``cutoff``.

    A ridge regression models the log price from size, rooms, age, type and amenities. Its residuals
    are averaged by state, city and zip code. Those averages are joined rather than stored in the model,
    so there is no limit on the number of locations.
    """
    tables = open_tables(spark, data_dir)
    numeric_features = [
        "5 * ln(square_footage / 1500)",
        "bedrooms - 2",
        "bathrooms - 2",
        "(year_built - 1980) / 30",
    ]
    homes = predict_ridge(
        _build_examples(_with_amenity_features(tables), tables["deals"], cutoff),
        "traits",
        numeric_features,
    )
    homes = checkpoint(homes.drop("traits", *_VALID_RANGES))
    residuals = checkpoint(
        homes.filter("subset = 'train'")
        .groupBy("state", "city", "zip_code")
        .agg(*to_aliased_columns(residual="sum(label - prediction)", sales="count(*)"))
    )
    homes = extend(homes, level="0D")
    for area_keys in _AREA_KEYS:
        area_residuals = residuals.groupBy(*area_keys).agg(
            *to_aliased_columns(residual="sum(residual)", sales="sum(sales)")
        )
        smoothed_level = f"coalesce((residual + {_PRIOR_SALES} * level) / (sales + {_PRIOR_SALES}), level)"
        homes = extend(
            skew_join(homes, area_residuals, area_keys, "left"), level=smoothed_level
        ).drop("residual", "sales")
    return project(
        homes,
        "property_id",
        "subset",
        "actual_price",
        predicted_price="exp(prediction + level)",
    )
