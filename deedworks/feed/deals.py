"""Build transactions and commissions. A deal has a feed row per stage; these are aggregated into one record."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.employees import build_standalone_agent_candidates
from deedworks.feed.parsing import read_parsed_feed
from deedworks.functions.codes import PAYOUT_STATUS
from deedworks.functions.expressions import (
    extend,
    with_columns_evaluated_once,
    literal,
    to_aliased_columns,
    project,
)
from deedworks.functions.text import pieces, is_present
from deedworks.functions.values import amount
from deedworks.operators.keyed import first_row_per_key, prepare_skew_join
from deedworks.operators.ordering import sort_into_slices
from deedworks.rules import (
    COMMISSION_AMOUNT_COLUMNS,
    IS_VALID_COMMISSION,
    is_bookable,
    with_commission_amounts,
)
from deedworks.schema import COMMISSION_AMOUNT_TYPE, PRICE_TYPE
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.scratch import keep

_AGENT_ID_COLUMNS = ("listing_agent_id", "selling_agent_id")


def transaction_rows(df: DataFrame, load_date: date, *extra_cols: str) -> DataFrame:
    """Aggregate deal rows into one row per transaction code.

    Status and transaction amount come from the latest row; the other attributes and ``extra_cols`` come from
    the earliest. ``row_seq``, ``first_status`` and ``first_price`` record the deal's initial state.
    """
    first_row_exprs = {
        **{
            column: column for column in ("mls_number", "transaction_type", *extra_cols)
        },
        "offer_date": f"coalesce(offered_on, listed_on, {literal(load_date)})",
        "offer_amount": "coalesce(nullif(offered_amount, 0BD), price)",
        "accepted_date": "accepted_on",
        "closing_date": "closing_on",
        "first_status": "deal_status",
        "first_price": "price",
    }
    return (
        df.filter("is_deal")
        .groupBy("transaction_code")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"min_by({expr}, row_seq)"
                    for name, expr in first_row_exprs.items()
                },
                transaction_amount="max_by(price, row_seq)",
                status="max_by(deal_status, row_seq)",
                row_seq="min(row_seq)",
            )
        )
    )


def _parse_commission_share(label: str, condition: str) -> str:
    """Return SQL for the last parseable amount in the commission split parts matching ``condition``, null if zero."""
    parts = f"filter({pieces('commission_split_info', ', ')}, part -> {condition})"
    amounts = f"array_compact(transform({parts}, part -> {amount(f"replace(part, '{label}')")}))"
    return f"nullif(try_element_at({amounts}, -1), 0BD)"


def extract_stated_commissions(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the commission from each deal row with a valid commission total.

    If the listing share is missing, the listing agent gets the full total, unless both a selling agent and a
    selling share are present, in which case it is split evenly. Explicit shares are kept even if they do not
    sum to the total.
    """
    shares_df = with_columns_evaluated_once(
        df.filter(f"{is_bookable('commission_amount')} AND is_deal"),
        listing_share=_parse_commission_share("Listing:", "part LIKE '%Listing:%'"),
        selling_share=_parse_commission_share(
            "Selling:", "part LIKE '%Selling:%' AND part NOT LIKE '%Listing:%'"
        ),
    )
    even_split = f"IF({is_present('selling_agent_name')} AND selling_share IS NOT NULL, commission_amount * 0.5, NULL)"
    return project(
        shares_df,
        "transaction_code",
        "row_seq",
        *extra_cols,
        total_amount="commission_amount",
        listing_amount=f"CAST(coalesce(listing_share, {even_split}, commission_amount) AS {PRICE_TYPE})",
        selling_amount=f"CAST(coalesce(IF(listing_share IS NULL, {even_split}, selling_share), 0) AS {PRICE_TYPE})",
        payout_status=PAYOUT_STATUS.translate("payout_status"),
    )


def find_completion_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows where a deal transitions to completed. ``is_first`` is true if the deal has no earlier row."""
    statuses_df = project(
        df.filter("is_deal"),
        "transaction_code",
        "row_seq",
        "price",
        *extra_cols,
        status="deal_status",
    )
    history = sort_into_slices(
        statuses_df, ["transaction_code"], ["row_seq"]
    ).with_earlier_max(previous="struct(_rank, status)")
    completions_df = history.result().filter(
        "status = 'completed' AND NOT (previous.status <=> 'completed')"
    )
    return project(
        completions_df, "* EXCEPT (status, previous)", is_first="previous IS NULL"
    )


def build_commission_candidates(
    df: DataFrame,
    completions_df: DataFrame,
    deals_df: DataFrame,
    rates_df: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Union the commissions stated in the feed with those computed on deal completion, labeled by ``origin``.

    :param df: parsed rows with ``listing_agent_id`` and ``selling_agent_id``.
    :param completions_df: the output of ``find_completion_rows`` for ``df``.
    :param deals_df: one row per ``transaction_code`` with the deal's two agent ids and ``was_open``, which is
        true if the deal was stored with a status other than completed before this batch.
    :param rates_df: ``employee_id`` and ``commission_rate``.
    :param extra_cols: columns to pass through from each candidate's source row.
    """
    transitions_df = completions_df.join(
        deals_df.select("transaction_code", "was_open", *_AGENT_ID_COLUMNS),
        "transaction_code",
    )
    computed_df = with_commission_amounts(
        transitions_df.filter("was_open OR NOT is_first"), "price", rates_df
    )
    computed_df = project(
        computed_df,
        "* EXCEPT (price, was_open, is_first)",
        payout_status="'pending'",
        origin="'completion'",
    )
    return computed_df.unionByName(
        extend(
            extract_stated_commissions(df, *_AGENT_ID_COLUMNS, *extra_cols),
            origin="'feed'",
        )
    )


def deduplicate_commissions(candidates_df: DataFrame) -> DataFrame:
    """Keep the earliest valid commission per deal, breaking ties in favor of the one computed on completion."""
    return first_row_per_key(
        candidates_df.filter(IS_VALID_COMMISSION),
        ["transaction_code"],
        ["row_seq", "origin = 'feed'"],
    )


def build_transactions(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the latest state of each deal in the feed."""
    deals_df = transaction_rows(read_parsed_feed(spark, data_dir), load_date)
    return deals_df.drop("first_status", "first_price", "row_seq")


def build_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first commission stated in the feed for each deal, with each agent's share."""
    commissions_df = extract_stated_commissions(read_parsed_feed(spark, data_dir))
    return first_row_per_key(commissions_df, ["transaction_code"], ["row_seq"]).drop(
        "row_seq"
    )


def build_commission_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission that a load would store for each deal, using emails as agent ids.

    The feed is scanned and parsed once, and only the required columns are materialized.
    """
    parsed_df = keep(
        project(
            read_parsed_feed(spark, data_dir),
            *(
                "row_seq",
                "transaction_code",
                "is_deal",
                "deal_status",
                "price",
                "listing_office_name",
                "listing_rate",
            ),
            *("commission_amount", "commission_split_info", "payout_status"),
            *(
                f"{side}_agent_{field}"
                for side in ("listing", "selling")
                for field in ("name", "email", "phone")
            ),
            listing_agent_id="listing_agent_email",
            selling_agent_id=f"IF({is_present('selling_agent_name')}, coalesce(selling_agent_email, ''), NULL)",
        )
    )
    agent_id_aggs = {
        column: f"min_by({column}, row_seq)" for column in _AGENT_ID_COLUMNS
    }
    deals_df = (
        parsed_df.filter("is_deal")
        .groupBy("transaction_code")
        .agg(*to_aliased_columns(**agent_id_aggs, was_open="false"))
    )
    rates_df = (
        build_standalone_agent_candidates(parsed_df)
        .groupBy(*to_aliased_columns(employee_id="email"))
        .agg(
            *to_aliased_columns(
                commission_rate="min_by(commission_rate, struct(row_seq, seat))"
            )
        )
    )
    candidates_df = build_commission_candidates(
        parsed_df,
        find_completion_rows(parsed_df),
        prepare_skew_join(deals_df),
        prepare_skew_join(rates_df),
    )
    amount_casts = {
        column: f"CAST({column} AS {COMMISSION_AMOUNT_TYPE})"
        for column in COMMISSION_AMOUNT_COLUMNS
    }
    return project(
        deduplicate_commissions(candidates_df),
        "transaction_code",
        "origin",
        **amount_casts,
    )
