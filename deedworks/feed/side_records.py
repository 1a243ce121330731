"""Build a feed row's optional side records: appointments, documents, leads, leases and campaigns.

Each record type is validated independently. Rejecting a side record does not affect the row's core records or
its other side records. ``find_rejected_side_records`` reports what was rejected and why.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.parsing import read_parsed_feed, with_party_details
from deedworks.functions import codes
from deedworks.functions.expressions import (
    with_columns_evaluated_once,
    first_matching_label,
    literal,
    project,
)
from deedworks.functions.text import (
    first_name,
    has_item_longer_than,
    last_name,
    split_list_items,
    is_missing,
    default_if_empty,
    trimmed_element_at,
    pieces,
    is_present,
    snake_case,
    trim,
)
from deedworks.functions.values import day
from deedworks.operators.keyed import first_row_per_key
from deedworks.rules import COMMISSION_LIMIT
from deedworks.schema import (
    CAMPAIGNS,
    DOCUMENTS,
    LEADS,
    SMALL_AMOUNT_TYPE,
    SMALL_AMOUNT_LIMIT,
)
from deedworks.settings import BUSINESS_DATE, DEFAULT_LEASE_DAYS, RENTAL_BUDGET_LIMIT

_CAMPAIGN_NAME = "campaign_type || ' - ' || mls_number"
_MAX_NAME_LENGTH = LEADS["last_name"].length

# Numeric fields whose presence triggers a side record, even if the value is unparseable.
TRIGGER_FIELDS = ("commission_total", "monthly_rent", "marketing_spend")

# Record type -> condition under which a row triggers that side record.
_TRIGGER_CONDITIONS = {
    "commission": f"{is_present('commission_total')} AND is_deal",
    "documents": f"{is_present('documents_required')} AND is_deal",
    "lead": f"{is_present('lead_source')} AND buyer_name IS NOT NULL",
    "lease": f"transaction_type = 'rental' AND {is_present('monthly_rent')}",
    "campaign": f"{is_present('campaign_type')} AND {is_present('marketing_spend')}",
}

# Record type -> {reject reason: condition}. The lease conditions require the lease date columns.
_REJECT_CONDITIONS = {
    "commission": {
        "total is unreadable": "commission_amount IS NULL",
        "total is out of range": f"commission_amount < 0 OR commission_amount >= {COMMISSION_LIMIT}",
    },
    "documents": {
        "name is too long": has_item_longer_than(
            "documents_required", DOCUMENTS["document_name"].length
        )
    },
    "lead": {
        "name is too long": f"""length(buyer_name) > {_MAX_NAME_LENGTH}
            AND greatest(length({first_name("buyer_name")}), length({last_name("buyer_name")})) > {_MAX_NAME_LENGTH}"""
    },
    "lease": {
        "row has no deal": "NOT is_deal",
        "end is not after start": "(lease_end_date > lease_start_date) IS NOT TRUE",
        "rent is out of range": f"(rent > 0 AND rent < {SMALL_AMOUNT_LIMIT}) IS NOT TRUE",
        "deposit is out of range": f"(deposit >= 0 AND deposit < {SMALL_AMOUNT_LIMIT}) IS NOT TRUE",
    },
    "campaign": {
        "listing is incomplete": f"{is_missing('mls_number')} OR listed_on IS NULL",
        "name is too long": f"length({_CAMPAIGN_NAME}) > {CAMPAIGNS['campaign_name'].length}",
        "spend is out of range": f"abs(spend) >= {SMALL_AMOUNT_LIMIT}",
    },
}


def _is_storable(record_type: str) -> str:
    is_rejected = " OR ".join(
        f"({condition})" for condition in _REJECT_CONDITIONS[record_type].values()
    )
    return f"{_TRIGGER_CONDITIONS[record_type]} AND ({is_rejected}) IS NOT TRUE"


def appointment_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a completed appointment per ``date - type - attendees - outcome`` entry in rows that have a buyer.

    Entries without a parseable date or a type are dropped individually, leaving a gap in ``position``.
    """
    entries_df = df.filter("buyer_name IS NOT NULL").selectExpr(
        "*", f"posexplode({pieces('appointment_history', ' | ')}) AS (_index, _record)"
    )
    entries_df = project(entries_df, "*", _parts=pieces(trim("_record"), " - "))
    appointments_df = with_columns_evaluated_once(
        entries_df, _day=f"IF(array_size(_parts) >= 2, {day('get(_parts, 0)')}, NULL)"
    )
    return project(
        appointments_df.filter("_day IS NOT NULL"),
        "row_seq",
        "_index + 1 AS position",
        *extra_cols,
        scheduled_datetime="CAST(_day AS TIMESTAMP_NTZ)",
        appointment_type=codes.APPOINTMENT_TYPE.translate(
            trimmed_element_at("_parts", 2)
        ),
        status="'completed'",
        feedback=f"coalesce({trimmed_element_at('_parts', 4)}, '')",
        notes="_record",
    )


def document_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each deal row's required documents, appending an appraisal report if it was appraised and inspected."""

    def build_document_struct(name: str, document_type: str, file_stem: str) -> str:
        path = f"'/documents/' || {file_stem} || '.pdf'"
        return f"named_struct('document_name', {name}, 'document_type', {document_type}, 'file_path', {path})"

    required_doc = build_document_struct(
        "name", codes.DOCUMENT_TYPE.translate("name"), snake_case("name")
    )
    appraisal_doc = build_document_struct(
        "'Property Appraisal Report'", "'appraisal'", "'appraisal_' || transaction_code"
    )
    documents = f"""concat(
        transform({split_list_items("documents_required")}, name -> {required_doc}),
        IF(appraised_value <> 0 AND inspected_on IS NOT NULL, array({appraisal_doc}), array()))"""
    exploded_df = df.filter(_is_storable("documents")).selectExpr(
        "*", f"posexplode({documents}) AS (_index, _paper)"
    )
    return exploded_df.selectExpr(
        "row_seq",
        "_index + 1 AS position",
        *extra_cols,
        "_paper.*",
        "true AS is_required",
    )


def lead_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a converted lead for each row that has a buyer and a lead source."""
    return with_party_details(
        df.filter(_is_storable("lead")), "client_buyer_info"
    ).selectExpr(
        "row_seq",
        *extra_cols,
        "first_name",
        "last_name",
        f"{codes.LEAD_SOURCE.translate('lead_source')} AS lead_source",
        f"IF(budget_max <> 0 AND budget_max < {RENTAL_BUDGET_LIMIT}, 'renting', 'buying') AS interest_type",
        "budget_min",
        "budget_max",
        "'converted' AS lead_status",
        "notes",
    )


def with_lease_candidate(df: DataFrame, load_date: date) -> DataFrame:
    """Add the lease dates and ``lease_number``, which is null unless the row has a valid lease.

    The dates are parsed from ``start - end``. If the start is missing or unparseable, the lease runs for the
    default term from the closing date, or from ``load_date`` if there is none.
    """
    default_start = f"coalesce(closing_on, {literal(load_date)})"
    with_dates_df = project(
        df,
        "*",
        _range=pieces("lease_start_end", " - "),
        _start=f"IF(array_size(_range) = 2, {day('get(_range, 0)')}, NULL)",
        lease_start_date=f"coalesce(_start, {default_start})",
        lease_end_date=f"IF(_start IS NULL, date_add({default_start}, {DEFAULT_LEASE_DAYS}), {day('get(_range, 1)')})",
    )
    lease_number = f"IF({_is_storable('lease')}, 'LEASE-' || transaction_code, NULL)"
    return project(
        with_dates_df, "* EXCEPT (_range, _start)", lease_number=lease_number
    )


def build_lease_candidates(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an active lease per valid row from ``with_lease_candidate``. Callers keep only the first per deal."""
    return project(
        df.filter("lease_number IS NOT NULL"),
        "row_seq",
        "lease_number",
        *extra_cols,
        "lease_start_date",
        "lease_end_date",
        monthly_rent=f"try_cast(rent AS {SMALL_AMOUNT_TYPE})",
        security_deposit=f"try_cast(deposit AS {SMALL_AMOUNT_TYPE})",
        lease_terms=default_if_empty("lease_terms", None),
        lease_status="'active'",
    )


def build_lease_payments(
    leases_df: DataFrame, load_date: date, *extra_cols: str
) -> DataFrame:
    """Build the deposit (if nonzero) and first month's rent payments for each new lease, dated ``load_date``."""
    payments_df = leases_df.selectExpr(
        *extra_cols,
        """stack(2,
            1, 'deposit', security_deposit, 'Security deposit payment',
            2, 'rent', monthly_rent, 'First month rent payment'
        ) AS (position, payment_type, amount, notes)""",
    )
    return project(
        payments_df.filter("amount <> 0"),
        "* EXCEPT (notes)",
        payment_date=literal(load_date),
        payment_method="'bank_transfer'",
        status="'completed'",
        notes="notes",
    )


def campaign_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a completed campaign, starting on the listing date, for each row with a campaign type and a spend."""
    return project(
        df.filter(_is_storable("campaign")),
        "row_seq",
        *extra_cols,
        campaign_name=_CAMPAIGN_NAME,
        campaign_type=codes.CAMPAIGN_TYPE.translate("campaign_type"),
        start_date="listed_on",
        budget=f"try_cast(spend AS {SMALL_AMOUNT_TYPE})",
        actual_cost=f"try_cast(spend AS {SMALL_AMOUNT_TYPE})",
        status="'completed'",
        leads_generated="0",
    )


def find_rejected_side_records(df: DataFrame) -> DataFrame:
    """Return the ``record_type`` and ``reason`` of each rejected side record in ``with_lease_candidate`` output."""
    reason_exprs = {
        record_type: f"IF({_TRIGGER_CONDITIONS[record_type]}, {first_matching_label(conditions)}, NULL)"
        for record_type, conditions in _REJECT_CONDITIONS.items()
    }
    stack_args = ", ".join(
        f"'{record_type}', {reason}" for record_type, reason in reason_exprs.items()
    )
    unpivoted_df = df.filter(
        f"coalesce({', '.join(reason_exprs.values())}) IS NOT NULL"
    ).selectExpr(
        "row_seq",
        f"stack({len(_REJECT_CONDITIONS)}, {stack_args}) AS (record_type, reason)",
        "transaction_code",
    )
    return unpivoted_df.filter("reason IS NOT NULL")


def build_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build appointments from each feed row's appointment history."""
    return appointment_rows(
        read_parsed_feed(spark, data_dir),
        "mls_number",
        "listing_agent_email AS agent_email",
    )


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the required documents for each deal row."""
    return document_rows(read_parsed_feed(spark, data_dir), "transaction_code")


def build_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leads from the buyers in the feed."""
    return lead_rows(read_parsed_feed(spark, data_dir), "mls_number")


def build_leases(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DATE
) -> DataFrame:
    """Build one lease per rental deal, from its first feed row with valid dates, rent and deposit."""
    rentals_df = read_parsed_feed(spark, data_dir).filter(_TRIGGER_CONDITIONS["lease"])
    candidates_df = build_lease_candidates(
        with_lease_candidate(rentals_df, load_date), "mls_number"
    )
    return first_row_per_key(candidates_df, ["lease_number"], ["row_seq"]).drop(
        "row_seq"
    )


def build_payments(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DATE
) -> DataFrame:
    """Build the initial payments for the leases in the feed."""
    return build_lease_payments(
        build_leases(spark, data_dir, load_date), load_date, "lease_number"
    ).drop("position")


def build_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marketing campaigns from the feed."""
    return campaign_rows(read_parsed_feed(spark, data_dir))


def quarantine_side_records(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the side records in the feed that fail validation."""
    return find_rejected_side_records(
        with_lease_candidate(read_parsed_feed(spark, data_dir), load_date)
    ).drop("reason")
