"""Build one office per office name in the feed, with a generated code that must be unique."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.parsing import read_feed, with_address
from deedworks.functions.expressions import (
    extend,
    first_matching_label,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.functions.text import default_if_empty, is_present
from deedworks.operators.keyed import union_padded
from deedworks.operators.ordering import number_rows
from deedworks.schema import OFFICES
from deedworks.settings import (
    DEFAULT_CITY,
    DEFAULT_STATE,
    DEFAULT_ZIP_CODE,
    OFFICE_CODE_REWRITES,
    OFFICE_EMAIL_SUFFIX,
    PLACEHOLDER_PHONE,
)

_STORED_COLUMNS = ("office_id", "office_code AS stored_code")


def office_code(name_col: str) -> str:
    """Return a SQL expression that derives an office code from the office name."""
    abbreviated = reduce(
        lambda acc, rewrite: f"replace({acc}, {literal(rewrite[0])}, {literal(rewrite[1])})",
        OFFICE_CODE_REWRITES,
        name_col,
    )
    return f"left({abbreviated}, {OFFICES['office_code'].length})"


def build_office_attributes(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the office attributes for each row, filling missing address parts and phone with defaults."""
    code_expr = office_code("listing_office_name")
    return project(
        with_address(df, "listing_office_address"),
        "row_seq",
        *extra_cols,
        office_name="listing_office_name",
        office_code=code_expr,
        email=f"concat('info@', lower({code_expr}), {literal(OFFICE_EMAIL_SUFFIX)})",
        address=f"coalesce(address, {default_if_empty('listing_office_address', None)})",
        city=default_if_empty("city", DEFAULT_CITY),
        state=default_if_empty("state", DEFAULT_STATE),
        zip_code=default_if_empty("zip_code", DEFAULT_ZIP_CODE),
        phone=default_if_empty("listing_office_phone", PLACEHOLDER_PHONE),
    )


def office_rows(df: DataFrame, existing_df: DataFrame | None = None) -> DataFrame:
    """Deduplicate offices by name, keeping the first row's attributes, and label each with an ``action``.

    A name in ``existing_df`` is ``found`` and keeps its id and code. A new name is ``inserted``, or ``refused``
    if its code collides (case-insensitively) with that of an existing office or an earlier new name.
    """
    contact_cols = ("listing_office_address", "listing_office_phone")
    feed_offices_df = df.filter(is_present("listing_office_name")).selectExpr(
        "listing_office_name", "row_seq", *contact_cols
    )
    existing_dfs = (
        []
        if existing_df is None
        else [
            existing_df.selectExpr(
                "office_name AS listing_office_name", *_STORED_COLUMNS
            )
        ]
    )
    combined_df = union_padded(
        extend(feed_offices_df, office_id="bigint(NULL)", stored_code="string(NULL)"),
        *existing_dfs,
    )
    deduped_df = combined_df.groupBy("listing_office_name").agg(
        *to_aliased_columns(
            **{column: f"min_by({column}, row_seq)" for column in contact_cols},
            stored_code="min_by(stored_code, office_id)",
            office_id="min(office_id)",
            row_seq="min(row_seq)",
        )
    )
    # Check for code collisions across distinct names, not feed rows. Every existing office is included in the
    # check, then filtered out by its null row_seq.
    candidates_df = union_padded(
        build_office_attributes(deduped_df, "office_id", "stored_code"), *existing_dfs
    ).drop("listing_office_name")
    code_window = "OVER (PARTITION BY lower(coalesce(stored_code, office_code)))"
    has_collision = (
        f"count(office_id) {code_window} > 0 OR row_seq > min(row_seq) {code_window}"
    )
    return project(
        candidates_df,
        "* EXCEPT (stored_code, office_code)",
        office_code="coalesce(stored_code, office_code)",
        action=first_matching_label(
            {"found": "office_id IS NOT NULL", "refused": has_collision}, "inserted"
        ),
    ).filter("row_seq IS NOT NULL")


def resolve_offices(
    df: DataFrame, existing_df: DataFrame | None, last_id: int
) -> DataFrame:
    """Return ``office_rows`` with ids after ``last_id`` assigned to inserted offices. The result is checkpointed."""
    numbered_df = number_rows(
        office_rows(df, existing_df),
        ["action <> 'inserted'", "row_seq"],
        "_number",
        last_id,
    )
    return extend(
        numbered_df, office_id="IF(action = 'inserted', _number, office_id)"
    ).drop("_number")


def build_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offices in the feed. ``refused`` flags those whose code collides with an earlier office's."""
    return office_rows(read_feed(spark, data_dir)).selectExpr(
        "office_name",
        "office_code",
        "email",
        "action = 'refused' AS refused",
        "address",
        "city",
        "state",
        "zip_code",
        "phone",
    )
