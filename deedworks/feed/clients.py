"""Build clients and their roles. A returning client can only be matched by an email that the buyer provided.

Sellers have no contact details, so every seller is a new client. By default, a returning client gets no new role.
"""

from pyspark.sql import DataFrame, SparkSession

from deedworks.feed.parsing import read_parsed_feed
from deedworks.functions.expressions import literal, project
from deedworks.functions.text import (
    default_if_empty,
    trimmed_element_at,
    pieces,
    is_present,
)
from deedworks.operators.identity import Mention
from deedworks.operators.keyed import first_row_per_key
from deedworks.schema import CLIENT_ROLES
from deedworks.settings import CLIENT_EMAIL_SUFFIX, PLACEHOLDER_PHONE

# How to resolve the buyer and seller foreign keys for the output of `with_client_emails`.
CLIENT_REFERENCES = {
    "buyer_id": Mention("clients", "buyer_email", reuse="buyer_email_given"),
    "seller_id": Mention("clients", "seller_email", reuse="false"),
}


def with_client_emails(feed: DataFrame) -> DataFrame:
    """Add ``buyer_email`` and ``seller_email`` for named parties, and ``buyer_email_given`` (false for a placeholder).

    The contact field has the format ``name: email | phone`` and is ignored if the second part is missing.
    """

    def build_placeholder_email(name_column: str) -> str:
        return (
            f"replace(lower({name_column}), ' ', '.') || {literal(CLIENT_EMAIL_SUFFIX)}"
        )

    parsed_email = "nullif(replace(substring_index(client_contact_details, ' | ', 1), buyer_name || ': '), '')"
    provided_email = (
        f"IF(contains(client_contact_details, ' | '), {parsed_email}, NULL)"
    )
    return project(
        feed,
        "*",
        buyer_email=f"coalesce({provided_email}, {build_placeholder_email('buyer_name')})",
        buyer_email_given=f"{provided_email} IS NOT NULL",
        seller_email=build_placeholder_email("seller_name"),
    )


def build_client_candidates(feed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one candidate client per named buyer and seller in the output of ``with_client_emails``."""
    parties = feed.selectExpr(
        "*",
        """stack(2,
            'buyer', 'renter', buyer_name, client_buyer_info, buyer_email, buyer_email_given, client_contact_details,
            'seller', 'landlord', seller_name, client_seller_info, seller_email, false, NULL
        ) AS (side, rental_role, full_name, packed, email, email_given, contact)""",
    )
    profession = trimmed_element_at("details", 2)
    note = trimmed_element_at("details", 4)
    return project(
        project(
            parties.filter("full_name IS NOT NULL"),
            "*",
            details=pieces("packed", " | "),
        ),
        "row_seq",
        "side",
        *passthrough_columns,
        "full_name",
        "email",
        "email_given",
        phone=default_if_empty(
            f"get({pieces('contact', ' | ')}, 1)", PLACEHOLDER_PHONE
        ),
        role_type="IF(transaction_type = 'sale', side, rental_role)",
        notes=f"IF({is_present(profession)}, 'Profession: ' || {profession} || '. ' || coalesce({note}, 'None'), {note})",
    )


def build_resolved_clients(feed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build client candidates with ``client_id`` and ``is_new`` from rows whose ``CLIENT_REFERENCES`` are resolved."""
    reference_columns = ("buyer_id", "creates_buyer_id", "seller_id")
    return project(
        build_client_candidates(feed, *reference_columns, *passthrough_columns),
        f"* EXCEPT ({', '.join(reference_columns)})",
        is_new="side = 'seller' OR creates_buyer_id",
        client_id="IF(side = 'buyer', buyer_id, seller_id)",
    )


def extract_client_roles(deals: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot stored deals into one row per party, with its ``client_id`` and ``role_type``."""
    roles = CLIENT_ROLES["role_type"].values
    stack_args = ", ".join(f"'{role}', {role}_id" for role in roles)
    client_roles = deals.selectExpr(
        *passthrough_columns,
        f"stack({len(roles)}, {stack_args}) AS (role_type, client_id)",
    )
    return client_roles.filter("client_id IS NOT NULL")


def build_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a client for every party in the feed, except buyers whose provided email has already appeared."""
    candidates = build_client_candidates(
        with_client_emails(read_parsed_feed(spark, data_dir))
    )
    new_buyers = first_row_per_key(
        candidates, ["email"], ["row_seq", "side = 'seller'"]
    ).filter("email_given")
    return (
        candidates.filter("NOT email_given").unionByName(new_buyers).drop("email_given")
    )
