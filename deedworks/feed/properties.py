"""Build properties and their types, status, features and media."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.deals import transaction_rows
from deedworks.feed.parsing import read_parsed_feed, parse_room_counts, with_address
from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.functions.rounding import percent
from deedworks.functions.text import has_item_longer_than, split_list_items, is_present
from deedworks.operators.ordering import sort_into_slices, number_rows
from deedworks.rules import CLOSED_STATUS_EXPR
from deedworks.schema import PROPERTY_FEATURES
from deedworks.settings import BUSINESS_DATE

IS_VALID_PROPERTY = (
    f"{is_present('mls_number')} AND asking_price > 0 AND listed_on IS NOT NULL"
)
FEATURE_TOO_LONG = has_item_longer_than(
    "property_features_list", PROPERTY_FEATURES["feature_name"].length
)


def _assign_ids_by_first_row(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Assign a surrogate id to each distinct non-empty value of ``key_col``, in order of first appearance."""
    keys_df = (
        df.filter(is_present(key_col))
        .groupBy(key_col)
        .agg(*to_aliased_columns(first_row="min(row_seq)"))
    )
    return number_rows(keys_df, ["first_row"], id_col).drop("first_row")


def describe_types(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a property type record from each row's ``type_name``."""
    return project(
        df,
        "type_name",
        *extra_cols,
        description="'Property type: ' || type_name",
        is_residential="true",
    )


def property_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate feed rows into one row per MLS number.

    Price and status come from the latest row; the other attributes and ``extra_cols`` come from the earliest.
    Addresses and room counts are parsed after aggregation, so only once per property.
    """
    first_row_cols = (
        "property_address_full",
        "bed_bath_info",
        "square_footage",
        "type_name",
        *extra_cols,
    )
    aggregated_df = df.groupBy("mls_number").agg(
        *to_aliased_columns(
            **{column: f"min_by({column}, row_seq)" for column in first_row_cols},
            date_listed="min_by(listed_on, row_seq)",
            list_price="max_by(asking_price, row_seq)",
            current_status="max_by(listing_status, row_seq)",
            last_row_seq="max(row_seq)",
            row_seq="min(row_seq)",
        )
    )
    return project(
        with_address(aggregated_df, "property_address_full"),
        "* EXCEPT (property_address_full, bed_bath_info)",
        **parse_room_counts("bed_bath_info"),
    )


def apply_closings(properties_df: DataFrame, new_deals_df: DataFrame) -> DataFrame:
    """Update properties from deals whose initial status is completed. Deals that complete later are ignored.

    The latest such deal sets ``date_sold`` and ``sold_price``, which are null if there is none. It also sets
    ``current_status``, unless the property has a later feed row.
    """
    closings_df = (
        new_deals_df.filter("first_status = 'completed'")
        .groupBy("mls_number")
        .agg(
            *to_aliased_columns(
                closed_in="max(row_seq)",
                closed_status=f"max_by({CLOSED_STATUS_EXPR}, row_seq)",
                date_sold="max_by(closing_date, row_seq)",
                sold_price="max_by(first_price, row_seq)",
            )
        )
    )
    return extend(
        properties_df.join(closings_df, "mls_number", "left"),
        current_status="IF(closed_in = last_row_seq, closed_status, current_status)",
    ).drop("closed_in", "closed_status")


def feature_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each row's feature list into amenities numbered by ``position``, keeping duplicates."""
    exploded_df = df.filter(f"NOT {FEATURE_TOO_LONG}").selectExpr(
        "*",
        f"posexplode({split_list_items('property_features_list')}) AS (_index, feature_name)",
    )
    return exploded_df.selectExpr(
        "row_seq",
        "_index + 1 AS position",
        *extra_cols,
        "'amenity' AS feature_type",
        "feature_name",
    )


def media_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Generate the default photo and floor plan records for each row. Requires a ``property_id`` column."""
    media_dir = "'/media/property_' || property_id"
    return df.selectExpr(
        "row_seq",
        *extra_cols,
        f"""stack(2,
            1, 'photo', 'Main Property Photo', true, {media_dir} || '/main.jpg',
            2, 'floor_plan', 'Floor Plan', false, {media_dir} || '/floorplan.pdf'
        ) AS (position, media_type, title, is_primary, file_url)""",
    )


def _read_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parsed_feed(spark, data_dir).filter(is_present("mls_number"))


def build_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of property types in the feed, with abbreviations expanded."""
    return describe_types(
        _assign_ids_by_first_row(
            read_parsed_feed(spark, data_dir), "type_name", "type_id"
        ),
        "type_id",
    )


def build_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build properties from the feed rows that have an MLS number, a positive price and a listing date."""
    listing_cols = ("listing_office_name", "listing_agent_email")
    properties_df = property_rows(
        read_parsed_feed(spark, data_dir).filter(IS_VALID_PROPERTY), *listing_cols
    )
    return project(
        properties_df,
        "mls_number",
        *listing_cols,
        "date_listed",
        "address",
        "city",
        "state",
        "zip_code",
        "bedrooms",
        "bathrooms",
        "square_footage",
        "list_price",
    )


def build_property_status(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the status, sale date and sale price that each property would have after loading the feed."""
    listings_df = _read_listing_rows(spark, data_dir)
    properties_df = apply_closings(
        property_rows(listings_df), transaction_rows(listings_df, load_date)
    )
    return project(
        properties_df, "mls_number", "current_status", "date_sold", "sold_price"
    )


def build_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amenities listed in each feed row."""
    return feature_rows(_read_listing_rows(spark, data_dir), "mls_number")


def build_property_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two default media records for each feed row, with paths based on the property's surrogate id."""
    listings_df = _read_listing_rows(spark, data_dir)
    with_ids_df = listings_df.join(
        _assign_ids_by_first_row(listings_df, "mls_number", "property_id"), "mls_number"
    )
    media_df = media_rows(
        with_ids_df, "mls_number", "property_id", "listing_agent_email AS uploaded_by"
    )
    return project(
        media_df,
        "row_seq",
        "media_type",
        "mls_number",
        "property_id",
        "title",
        "is_primary",
        "file_url",
        "uploaded_by",
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a listing's asking price in the feed. The target tables keep only the latest price."""
    valid_df = read_parsed_feed(spark, data_dir).filter(IS_VALID_PROPERTY)
    prices_df = project(
        valid_df, "mls_number", "row_seq", "file_date", new_price="asking_price"
    )
    history = sort_into_slices(prices_df, ["mls_number"], ["row_seq"]).with_earlier_max(
        previous="struct(_rank, new_price)"
    )
    return project(
        history.rows.filter("previous.new_price <> new_price"),
        "mls_number",
        "row_seq",
        "file_date",
        old_price="previous.new_price",
        new_price="new_price",
        change_pct=percent("new_price - old_price", "old_price"),
    )
