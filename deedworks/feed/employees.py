"""Build one employee per agent email in the feed, with employee codes numbered sequentially per office."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.offices import office_code
from deedworks.feed.parsing import read_parsed_feed
from deedworks.functions.expressions import extend, literal, to_aliased_columns, project
from deedworks.functions.text import first_name, last_name, default_if_empty, is_present
from deedworks.operators.keyed import first_row_per_key, skew_join
from deedworks.operators.ordering import sort_into_slices
from deedworks.schema import EMPLOYEES, MAX_COMMISSION_RATE, RATE_TYPE
from deedworks.settings import PLACEHOLDER_PHONE

# The feed has no commission rate for selling agents, so they all default to this percentage.
SELLING_AGENT_RATE = "2.50"

# Ignore the selling agent's email unless their name is also present.
SELLING_AGENT_EMAIL = (
    f"IF({is_present('selling_agent_name')}, selling_agent_email, NULL)"
)

_EMPLOYEE_CODE_TEMPLATE = "format_string('%s-%04d', office_code, {})"
_EMPLOYEE_CODE_PATTERN = literal(r"(?s)^(.*)-(\d{1,18})\z")


def build_agent_candidates(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each row into its listing agent (``seat`` 0) and selling agent (``seat`` 1).

    Agents without an email are dropped. Both agents are assigned to the row's listing office.
    ``commission_rate`` is null if the feed's rate is out of range.
    """
    listing_rate = (
        f"coalesce(nullif(listing_rate, 0BD), {EMPLOYEES['commission_rate'].default})"
    )
    candidates_df = df.selectExpr(
        "row_seq",
        "listing_office_name AS office_name",
        *extra_cols,
        f"""stack(2,
            0, listing_agent_email, listing_agent_name, listing_agent_phone, {listing_rate},
            1, {SELLING_AGENT_EMAIL}, selling_agent_name, selling_agent_phone,
               CAST({SELLING_AGENT_RATE} AS DECIMAL(12,2))
        ) AS (seat, email, name, phone, commission_rate)""",
    )
    valid_rate = f"IF(commission_rate BETWEEN 0 AND {MAX_COMMISSION_RATE}, commission_rate, NULL)"
    return extend(
        candidates_df.filter(is_present("email")),
        commission_rate=f"CAST({valid_rate} AS {RATE_TYPE})",
    )


def build_employee_attributes(candidates_df: DataFrame) -> DataFrame:
    """Derive the employee attributes for each candidate, filling missing values with defaults."""
    return extend(
        candidates_df,
        first_name=default_if_empty(first_name("name"), "Unknown"),
        last_name=default_if_empty(last_name("name"), "Agent"),
        phone=default_if_empty("phone", PLACEHOLDER_PHONE),
        job_title="'Agent'",
    )


def _get_max_code_numbers(existing_df: DataFrame) -> DataFrame:
    """Return the highest employee sequence number in use for each office code."""
    code_parts_df = project(
        existing_df.filter(f"employee_code RLIKE {_EMPLOYEE_CODE_PATTERN}"),
        office_code=f"regexp_extract(employee_code, {_EMPLOYEE_CODE_PATTERN}, 1)",
        number="CAST(substring_index(employee_code, '-', -1) AS BIGINT)",
    )
    return code_parts_df.groupBy("office_code").agg(
        *to_aliased_columns(last_number="max(number)")
    )


def get_max_employee_codes(existing_df: DataFrame) -> DataFrame:
    """Return the highest ``employee_code`` per office code, which is all that is needed to continue numbering."""
    return project(
        _get_max_code_numbers(existing_df),
        employee_code=_EMPLOYEE_CODE_TEMPLATE.format("last_number"),
    )


def deduplicate_by_email(candidates_df: DataFrame) -> DataFrame:
    """Keep the earliest candidate for each email."""
    return first_row_per_key(candidates_df, ["email"], ["row_seq", "seat"])


def build_new_employees(
    candidates_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build the employees to insert. ``candidates_df`` must have one row per new email and an ``office_code``.

    Codes are assigned in feed order, continuing from the highest number for that office code in ``existing_df``.
    Numbers are zero-padded to at least four digits and never truncated.
    """
    if existing_df is None:
        candidates_df = extend(candidates_df, last_number="0L")
    else:
        candidates_df = skew_join(
            candidates_df, _get_max_code_numbers(existing_df), "office_code", "left"
        )
    ranked_df = (
        sort_into_slices(candidates_df, ["office_code"], ["row_seq", "seat"])
        .with_positions()
        .result()
    )
    code_expr = _EMPLOYEE_CODE_TEMPLATE.format("coalesce(last_number, 0) + position")
    return build_employee_attributes(extend(ranked_df, employee_code=code_expr)).drop(
        "name", "last_number", "position", "group_size"
    )


def build_standalone_agent_candidates(df: DataFrame) -> DataFrame:
    """Return the valid agent candidates from the feed alone, deriving office codes from office names."""
    with_office_df = df.filter(is_present("listing_office_name"))
    candidates_df = build_agent_candidates(
        with_office_df, f"{office_code('listing_office_name')} AS office_code"
    )
    return candidates_df.filter("commission_rate IS NOT NULL")


def build_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each agent in the feed, with a generated employee code."""
    employees_df = build_new_employees(
        deduplicate_by_email(
            build_standalone_agent_candidates(read_parsed_feed(spark, data_dir))
        )
    )
    return project(
        employees_df,
        "email",
        "first_name",
        "last_name",
        "phone",
        "office_name",
        "commission_rate",
        "employee_code",
    )
