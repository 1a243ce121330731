"""Parse the feed's raw strings into typed values, addresses, room counts and client details."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions import codes
from deedworks.functions.expressions import literal, to_aliased_columns, project
from deedworks.functions.text import (
    first_name,
    last_name,
    trimmed_element_at,
    pieces,
    is_present,
    squeeze,
    trim,
)
from deedworks.functions.values import amount, day, is_number, number, whole_number
from deedworks.schema import DEAL_FEED, PRICE_TYPE, Table
from deedworks.sources.tables import ExportFolder

# Feed field -> (typed column name, parser). The raw string stays available under the original field name.
TYPED_FIELDS = {
    "listing_agent_commission_rate": ("listing_rate", amount),
    "list_price": ("asking_price", amount),
    "final_price": ("final_amount", amount),
    "offer_amount": ("offered_amount", amount),
    "commission_total": ("commission_amount", amount),
    "appraisal_amount": ("appraised_value", amount),
    "monthly_rent": ("rent", amount),
    "security_deposit": ("deposit", amount),
    "marketing_spend": ("spend", amount),
    "square_feet": ("square_footage", whole_number),
    "listing_date": ("listed_on", day),
    "offer_date": ("offered_on", day),
    "accepted_date": ("accepted_on", day),
    "closing_date": ("closing_on", day),
    "inspection_date": ("inspected_on", day),
}

# Rename the feed's business keys to match the target tables, which frees `transaction_id` for the surrogate key.
_KEY_COLUMN_RENAMES = {
    "transaction_id": "transaction_code",
    "mls_listing_number": "mls_number",
}

_ROOMS_PATTERN = literal(r"(?:(?<!\d)(\d++)BR|Studio)/(\d++(?:\.\d++)?)BA")

# Both address patterns expect each word to be followed by a single space. Possessive quantifiers
# keep matching linear and avoid stack overflows on very long values.
_BEFORE_STATE_PATTERN = literal(r"^[^ ]++ .+ (?=[^ ]++ [^ ]++\z)")
_CAPITALISED = r"(?:\p{Lu}[^ ]*+ )"
_PLAIN = r"(?:\P{Lu}[^ ]*+ )"
_CITY_SPLIT_PATTERN = literal(
    rf"^((?:{_CAPITALISED}*+{_PLAIN}++(?=\p{{Lu}}))*+)({_CAPITALISED}*+)(.*)"
)


def parse_party_name(info_col: str) -> str:
    """Return a SQL expression for the name in ``name | profession | budget | note``, or null if it is empty."""
    return f"nullif({trim(f"substring_index({info_col}, ' | ', 1)")}, '')"


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Add the derived columns shared by the builders. Spark prunes any that are not used.

    Adds the ``TYPED_FIELDS`` columns, buyer and seller names, mapped codes, ``price`` (the final price, or the
    offer if that is null or zero) and ``is_deal`` (a sale or rental with a transaction code and a positive price).
    """
    typed_df = project(
        feed_df.withColumnsRenamed(_KEY_COLUMN_RENAMES),
        "*",
        **{name: parser(field) for field, (name, parser) in TYPED_FIELDS.items()},
        buyer_name=parse_party_name("client_buyer_info"),
        seller_name=parse_party_name("client_seller_info"),
        type_name=codes.PROPERTY_TYPE.translate("nullif(property_type, '')"),
        listing_status=codes.LISTING_STATUS.translate("status_current"),
        deal_status=codes.DEAL_STATUS.translate("status_current"),
    )
    price = "coalesce(nullif(final_amount, 0BD), offered_amount)"
    is_transaction = (
        f"{is_present('transaction_code')} AND transaction_type IN ('sale', 'rental')"
    )
    return project(
        typed_df,
        "*",
        price=price,
        is_deal=f"coalesce({is_transaction} AND {price} > 0, false)",
    )


def select_raw_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the original feed columns from parsed rows, with values unchanged, followed by ``extra_cols``."""
    return df.selectExpr(
        *(
            f"{_KEY_COLUMN_RENAMES.get(name, name)} AS {name}"
            for name in DEAL_FEED.columns
        ),
        *extra_cols,
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``deal_feed`` table from ``data_dir``."""
    return ExportFolder(spark, data_dir)[DEAL_FEED.name]


def read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the ``deal_feed`` table from ``data_dir``."""
    return parse_feed(read_feed(spark, data_dir))


def with_address(df: DataFrame, address_col: str) -> DataFrame:
    """Split a one-line address into ``address``, ``city``, ``state`` and ``zip_code``.

    The last two words are the state and zip code. The city is the last run of capitalised words before them,
    so an adjacent capitalised street name is parsed as part of the city. Values with fewer than four words
    are left unsplit in ``address``.
    """
    normalized_df = project(
        df,
        "*",
        _line=squeeze(address_col),
        _head=f"regexp_substr(_line, {_BEFORE_STATE_PATTERN})",
    )

    def extract_groups(group_refs: str) -> str:
        return f"rtrim(regexp_replace(_head, {_CITY_SPLIT_PATTERN}, '{group_refs}'))"

    return project(
        normalized_df,
        "* EXCEPT (_line, _head)",
        address=f"nullif(IF(_head IS NULL, {address_col}, {extract_groups('$1$3')}), '')",
        city=f"nullif({extract_groups('$2')}, '')",
        state="substring_index(substring(_line, length(_head) + 1), ' ', 1)",
        zip_code="IF(_head IS NULL, NULL, substring_index(_line, ' ', -1))",
    )


def parse_room_counts(rooms_col: str) -> dict[str, str]:
    """Return SQL for ``bedrooms`` and ``bathrooms``, taken from the first match like ``2BR/1.5BA`` or ``Studio/1BA``."""

    def cast_if_matched(digits: str, sql_type: str) -> str:
        return f"IF({rooms_col} RLIKE {_ROOMS_PATTERN}, try_cast({digits} AS {sql_type}), NULL)"

    return {
        "bedrooms": cast_if_matched(
            f"'0' || regexp_extract({rooms_col}, {_ROOMS_PATTERN}, 1)", "INT"
        ),
        "bathrooms": cast_if_matched(
            f"regexp_extract({rooms_col}, {_ROOMS_PATTERN}, 2)", "DECIMAL(3,1)"
        ),
    }


def build_count_overflow_checks(listings_table: Table) -> dict[str, str]:
    """Return SQL predicates that detect room counts or square footage overflowing their ``listings_table`` columns."""
    has_value = dict.fromkeys(
        ("bedrooms", "bathrooms"), f"bed_bath_info RLIKE {_ROOMS_PATTERN}"
    )
    has_value["square_footage"] = is_number("square_feet")
    value_exprs = parse_room_counts("bed_bath_info") | {
        "square_footage": "square_footage"
    }
    return {
        name: f"{has_value[name]} AND try_cast({value_exprs[name]} AS {listings_table[name].type}) IS NULL"
        for name in value_exprs
    }


def unstored_values(df: DataFrame, listings_table: Table) -> DataFrame:
    """Find values in parsed rows that would be stored as null because they are unparseable or too large.

    Returns ``row_seq``, ``field`` and the raw value as ``text``.
    """
    invalid_conditions = {
        field: f"{name} IS NULL" for field, (name, _) in TYPED_FIELDS.items()
    }
    invalid_conditions["bed_bath_info"] = " OR ".join(
        f"try_cast({expr} AS {listings_table[name].type}) IS NULL"
        for name, expr in parse_room_counts("bed_bath_info").items()
    )
    invalid_conditions["client_buyer_info"] = (
        "client_buyer_info LIKE '% | Budget%' AND (budget_min IS NULL OR budget_max IS NULL)"
    )
    stack_args = ", ".join(
        f"'{field}', IF({condition}, {field}, NULL)"
        for field, condition in invalid_conditions.items()
    )
    with_buyer_df = with_party_details(df, "client_buyer_info")
    return with_buyer_df.selectExpr(
        "row_seq", f"stack({len(invalid_conditions)}, {stack_args}) AS (field, text)"
    ).filter(is_present("text"))


def with_party_details(df: DataFrame, info_col: str) -> DataFrame:
    """Parse a column in the format ``name | profession | Budget 450K-1.2M | note``.

    Adds ``first_name``, ``last_name``, ``profession``, ``budget_min``, ``budget_max`` and ``notes``. If the lower
    bound is unparseable, both bounds are null. If the upper bound is, the lower bound's K/M suffix is ignored.
    """
    split_df = project(
        df,
        "*",
        _pieces=pieces(info_col, " | "),
        _budget=trimmed_element_at("_pieces", 3),
        _bounds="IF(_budget LIKE '%Budget%' AND _budget LIKE '%-%', split(replace(_budget, 'Budget '), '-'), NULL)",
        _low="translate(get(_bounds, 0), 'MK', '')",
        _high="translate(get(_bounds, 1), 'MK', '')",
    )

    def parse_multiplier(index: int) -> str:
        bound = f"get(_bounds, {index})"
        return f"CASE WHEN {bound} LIKE '%M%' THEN 1000000BD WHEN {bound} LIKE '%K%' THEN 1000BD ELSE 1BD END"

    def scale_bound(bound: str, multiplier: str) -> str:
        return f"try_cast({number(bound, 30, 20)} * {multiplier} AS {PRICE_TYPE})"

    return project(
        split_df,
        "* EXCEPT (_pieces, _budget, _bounds, _low, _high)",
        first_name=first_name("get(_pieces, 0)"),
        last_name=last_name("get(_pieces, 0)"),
        profession=trimmed_element_at("_pieces", 2),
        budget_min=scale_bound(
            "_low", f"IF({is_number('_high')}, {parse_multiplier(0)}, 1BD)"
        ),
        budget_max=scale_bound(
            "_high", f"IF({is_number('_low')}, {parse_multiplier(1)}, NULL)"
        ),
        notes=trimmed_element_at("_pieces", 4),
    )


def type_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed row's numeric and date fields, and count the fields that fail to parse."""
    typed_cols = {field: name for field, (name, _) in TYPED_FIELDS.items()}
    error_count = " + ".join(
        f"int({is_present(field)} AND {name} IS NULL)"
        for field, name in typed_cols.items()
    )
    return project(
        read_parsed_feed(spark, data_dir),
        "row_seq",
        **typed_cols,
        unreadable_fields=error_count,
    )


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed row's property address into street address, city, state and zip code."""
    addresses_df = with_address(read_feed(spark, data_dir), "property_address_full")
    return project(addresses_df, "row_seq", "address", "city", "state", "zip_code")


def parse_bed_bath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's bedroom and bathroom counts."""
    return project(
        read_feed(spark, data_dir), "row_seq", **parse_room_counts("bed_bath_info")
    )


def parse_client_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the name, profession, budget and notes of every named buyer and seller in the feed."""
    parties_df = read_feed(spark, data_dir).selectExpr(
        "row_seq",
        "stack(2, 'buyer', client_buyer_info, 'seller', client_seller_info) AS (side, packed)",
    )
    return with_party_details(
        parties_df.filter(f"{parse_party_name('packed')} IS NOT NULL"), "packed"
    ).drop("packed")


def audit_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped code values, with their row counts and the fallback values they are silently stored as."""
    code_maps = {
        "status_current": codes.LISTING_STATUS,
        "payout_status": codes.PAYOUT_STATUS,
        "property_type": codes.PROPERTY_TYPE,
        "lead_source": codes.LEAD_SOURCE,
        "campaign_type": codes.CAMPAIGN_TYPE,
    }
    value_counts_df = (
        read_feed(spark, data_dir)
        .unpivot("row_seq", list(code_maps), "field", "raw_value")
        .filter(is_present("raw_value"))
        .groupBy("field", "raw_value")
        .agg(*to_aliased_columns(row_count="count(*)", first_row_seq="min(row_seq)"))
    )
    fallback_cases = " ".join(
        f"WHEN field = '{field}' AND NOT {code_map.knows('raw_value')} THEN {code_map.fallback('raw_value')}"
        for field, code_map in code_maps.items()
    )
    audit_df = value_counts_df.selectExpr(
        "field",
        "raw_value",
        f"CASE {fallback_cases} END AS stored_as",
        "row_count",
        "first_row_seq",
    )
    return audit_df.filter("stored_as IS NOT NULL")
