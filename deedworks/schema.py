"""Schema definitions for the brokerage's tables.

Readers, the load, column defaults and all integrity checks are driven by these definitions.
``TABLES`` is the normalised model of sixteen tables. ``EXPORTS`` is the same data as exported by the
operational database: ten tables with nested roles, features and commissions.
"""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from deedworks.functions.expressions import literal, is_in

# Sentinel default that resolves to the job's business date (midnight for timestamps).
TODAY = object()


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark type and constraints."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    length: int | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    default: object = None

    def violation(self, nulls: bool = True) -> str:
        """Return a SQL predicate matching not-null, length or enum violations, or an empty string if none apply."""
        predicates = {
            f"{self.name} IS NULL": self.required and nulls,
            f"length({self.name}) > {self.length}": self.length,
            f"NOT {is_in(self.name, self.values)}": self.values,
        }
        return " OR ".join(
            predicate for predicate, enabled in predicates.items() if enabled
        )

    def default_on(self, business_date: date) -> str:
        """Return a SQL expression for the default value (null if there is none), cast to the column's type."""
        return f"CAST({literal(business_date if self.default is TODAY else self.default)} AS {self.type})"


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and ``checks`` holds named SQL CHECK constraints."""

    name: str
    fields: tuple[Field, ...]
    checks: dict[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [column.name for column in self.fields]

    @property
    def links(self) -> list[Field]:
        """The foreign key fields."""
        return [column for column in self.fields if column.parent]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def violations(self, columns: Collection[str]) -> dict[str, str]:
        """Map ``table.column`` to its violation predicate for each constrained column in ``columns``."""
        constrained_fields = (
            column
            for column in self.fields
            if column.name in columns and column.violation()
        )
        return {
            f"{self.name}.{column.name}": column.violation()
            for column in constrained_fields
        }

    def conform(self, df: DataFrame, business_date: date) -> DataFrame:
        """Select and cast the declared columns, filling missing ones with their defaults as an INSERT would.

        A number that overflows its column type becomes null; loads report these through ``unstored_values``.
        """
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                (
                    f"try_cast({column.name} AS {column.type}) AS {column.name}"
                    if column.name in input_columns
                    else f"{column.default_on(business_date)} AS {column.name}"
                )
                for column in self.fields
            )
        )


def _id_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _foreign_key_field(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, parent=parent)


def _text_field(
    name: str, length: int, required: bool = True, unique: bool = False
) -> Field:
    return Field(name, length=length, required=required, unique=unique)


def _enum_field(
    name: str, values: str, required: bool = True, default: str | None = None
) -> Field:
    return Field(name, values=tuple(values.split()), required=required, default=default)


def _timestamp_field(name: str = "created_at") -> Field:
    return Field(name, "timestamp_ntz", default=TODAY)


PRICE_TYPE = "decimal(12,2)"
COMMISSION_AMOUNT_TYPE = "decimal(10,2)"
SMALL_AMOUNT_TYPE = "decimal(8,2)"
SMALL_AMOUNT_LIMIT = 1_000_000
RATE_TYPE = "decimal(4,2)"
MAX_COMMISSION_RATE = 15

# The data model: column names, lengths, allowed values and defaults of the brokerage's database.
OFFICES = Table(
    "offices",
    (
        _id_field("office_id"),
        _text_field("office_code", 10, unique=True),
        _text_field("office_name", 100),
        _text_field("address", 200),
        _text_field("city", 50),
        _text_field("state", 2),
        _text_field("zip_code", 10),
        _text_field("phone", 20),
        _text_field("email", 100, unique=True),
        _foreign_key_field("manager_id", "employees", required=False),
        Field("is_active", "boolean", default=True),
        _timestamp_field(),
    ),
)
EMPLOYEES = Table(
    "employees",
    (
        _id_field("employee_id"),
        _text_field("employee_code", 20, unique=True),
        _text_field("first_name", 50),
        _text_field("last_name", 50),
        _text_field("email", 100, unique=True),
        _text_field("phone", 20),
        _text_field("job_title", 50),
        _enum_field(
            "employment_status", "active inactive terminated", default="active"
        ),
        _foreign_key_field("office_id", "offices"),
        _foreign_key_field("manager_id", "employees", required=False),
        Field("hire_date", "date", required=True),
        Field("commission_rate", RATE_TYPE, default=Decimal("3.00")),
        _timestamp_field(),
    ),
    {"commission_rate": f"commission_rate BETWEEN 0 AND {MAX_COMMISSION_RATE}"},
)
CLIENTS = Table(
    "clients",
    (
        _id_field("client_id"),
        _enum_field("client_type", "individual company", default="individual"),
        _text_field("full_name", 150),
        _text_field("company_name", 150, required=False),
        _text_field("email", 100),
        _text_field("phone", 20),
        _text_field("address", 200, required=False),
        _text_field("city", 50, required=False),
        _text_field("state", 2, required=False),
        _text_field("zip_code", 10, required=False),
        _foreign_key_field("assigned_agent_id", "employees", required=False),
        Field("registration_date", "date", required=True, default=TODAY),
        Field("is_vip", "boolean", default=False),
        Field("notes"),
        _timestamp_field(),
    ),
    {
        "company_client": "client_type = 'individual' OR (client_type = 'company' AND company_name IS NOT NULL)"
    },
)
CLIENT_ROLES = Table(
    "client_roles",
    (
        _id_field("client_role_id"),
        _foreign_key_field("client_id", "clients"),
        _enum_field("role_type", "buyer seller renter landlord"),
        Field("is_active", "boolean", default=True),
        _timestamp_field(),
    ),
)
PROPERTY_TYPES = Table(
    "property_types",
    (
        _id_field("type_id"),
        _text_field("type_name", 50, unique=True),
        _text_field("description", 200, required=False),
        Field("typical_features"),
        Field("is_residential", "boolean", default=True),
        _timestamp_field(),
    ),
)
PROPERTIES = Table(
    "properties",
    (
        _id_field("property_id"),
        _text_field("mls_number", 50, required=False, unique=True),
        _foreign_key_field("property_type_id", "property_types"),
        _foreign_key_field("listing_office_id", "offices"),
        _foreign_key_field("listing_agent_id", "employees"),
        _text_field("address", 200),
        _text_field("city", 50),
        _text_field("state", 2),
        _text_field("zip_code", 10),
        Field("list_price", PRICE_TYPE, required=True),
        Field("square_footage", "int"),
        Field("bedrooms", "int"),
        Field("bathrooms", "decimal(3,1)"),
        Field("year_built", "int"),
        Field("lot_size", "decimal(8,2)"),
        _enum_field(
            "current_status", "active pending sold rented withdrawn", default="active"
        ),
        Field("date_listed", "date", required=True, default=TODAY),
        Field("date_sold", "date"),
        Field("sold_price", PRICE_TYPE),
        Field("description"),
        _timestamp_field(),
        _timestamp_field("updated_at"),
    ),
    {"list_price": "list_price > 0", "sold_price": "sold_price > 0"},
)
PROPERTY_FEATURES = Table(
    "property_features",
    (
        _id_field("feature_id"),
        _foreign_key_field("property_id", "properties"),
        _enum_field("feature_type", "amenity appliance structural outdoor parking"),
        _text_field("feature_name", 100),
        _text_field("feature_value", 200, required=False),
        _timestamp_field(),
    ),
)
PROPERTY_MEDIA = Table(
    "property_media",
    (
        _id_field("media_id"),
        _foreign_key_field("property_id", "properties"),
        _enum_field("media_type", "photo video document floor_plan"),
        _text_field("file_url", 500),
        _text_field("title", 100, required=False),
        _text_field("description", 200, required=False),
        Field("is_primary", "boolean", default=False),
        Field("display_order", "int", default=0),
        _foreign_key_field("uploaded_by", "employees"),
        _timestamp_field("upload_date"),
    ),
)
APPOINTMENTS = Table(
    "appointments",
    (
        _id_field("appointment_id"),
        _foreign_key_field("agent_id", "employees"),
        _foreign_key_field("client_id", "clients"),
        _foreign_key_field("property_id", "properties"),
        Field("scheduled_datetime", "timestamp_ntz", required=True),
        Field("duration_minutes", "int", default=60),
        _enum_field(
            "appointment_type",
            "showing open_house virtual_tour inspection",
            required=False,
            default="showing",
        ),
        _enum_field(
            "status",
            "scheduled confirmed completed cancelled no_show",
            required=False,
            default="scheduled",
        ),
        Field("notes"),
        Field("feedback"),
        _timestamp_field(),
        _foreign_key_field("created_by", "employees"),
    ),
    {"duration": "duration_minutes BETWEEN 1 AND 480"},
)
TRANSACTIONS = Table(
    "transactions",
    (
        _id_field("transaction_id"),
        _text_field("transaction_code", 30, unique=True),
        _foreign_key_field("property_id", "properties"),
        _foreign_key_field("listing_agent_id", "employees"),
        _foreign_key_field("selling_agent_id", "employees", required=False),
        _foreign_key_field("buyer_id", "clients", required=False),
        _foreign_key_field("seller_id", "clients", required=False),
        _foreign_key_field("renter_id", "clients", required=False),
        _foreign_key_field("landlord_id", "clients", required=False),
        _enum_field("transaction_type", "sale rental"),
        _enum_field(
            "status",
            "pending in_escrow completed cancelled",
            required=False,
            default="pending",
        ),
        Field("offer_date", "date", required=True),
        Field("offer_amount", PRICE_TYPE, required=True),
        Field("accepted_date", "date"),
        Field("transaction_amount", PRICE_TYPE, required=True),
        Field("closing_date", "date"),
        _timestamp_field(),
    ),
    {
        "transaction_parties": """CASE transaction_type
            WHEN 'sale' THEN isnotnull(buyer_id) AND isnotnull(seller_id) AND isnull(coalesce(renter_id, landlord_id))
            WHEN 'rental' THEN isnotnull(renter_id) AND isnotnull(landlord_id) AND isnull(coalesce(buyer_id, seller_id))
            ELSE false END""",
        "amounts": "transaction_amount > 0 AND offer_amount > 0",
    },
)
COMMISSIONS = Table(
    "commissions",
    (
        _id_field("commission_id"),
        replace(_foreign_key_field("transaction_id", "transactions"), unique=True),
        Field("total_amount", COMMISSION_AMOUNT_TYPE, required=True),
        _foreign_key_field("listing_agent_id", "employees"),
        Field("listing_amount", COMMISSION_AMOUNT_TYPE, required=True),
        _foreign_key_field("selling_agent_id", "employees", required=False),
        Field("selling_amount", COMMISSION_AMOUNT_TYPE),
        Field("office_split_percentage", RATE_TYPE, default=Decimal("50.00")),
        _enum_field("payout_status", "pending approved paid", default="pending"),
        Field("payout_date", "date"),
        _timestamp_field(),
    ),
    {"commission_amounts": "total_amount > 0"},
)
LEASES = Table(
    "leases",
    (
        _id_field("lease_id"),
        _text_field("lease_number", 30, unique=True),
        _foreign_key_field("property_id", "properties"),
        _foreign_key_field("transaction_id", "transactions"),
        _foreign_key_field("renter_id", "clients"),
        _foreign_key_field("landlord_id", "clients"),
        Field("lease_start_date", "date", required=True),
        Field("lease_end_date", "date", required=True),
        Field("monthly_rent", SMALL_AMOUNT_TYPE, required=True),
        Field("security_deposit", SMALL_AMOUNT_TYPE, required=True),
        _enum_field(
            "lease_status", "active expired terminated renewed", default="active"
        ),
        Field("lease_terms"),
        _timestamp_field(),
        _foreign_key_field("created_by", "employees"),
    ),
    {
        "lease_dates": "lease_end_date > lease_start_date",
        "lease_amounts": "monthly_rent > 0 AND security_deposit >= 0",
    },
)
PAYMENTS = Table(
    "payments",
    (
        _id_field("payment_id"),
        _foreign_key_field("lease_id", "leases"),
        Field("payment_date", "date", required=True),
        Field("amount", SMALL_AMOUNT_TYPE, required=True),
        _enum_field("payment_type", "rent deposit late_fee utility maintenance other"),
        _enum_field("payment_method", "check cash bank_transfer online money_order"),
        _text_field("reference_number", 50, required=False),
        _enum_field(
            "status",
            "completed pending failed refunded",
            required=False,
            default="completed",
        ),
        Field("notes"),
        _timestamp_field(),
    ),
)
CAMPAIGNS = Table(
    "campaigns",
    (
        _id_field("campaign_id"),
        _foreign_key_field("property_id", "properties"),
        _text_field("campaign_name", 100),
        _enum_field(
            "campaign_type", "online print social_media open_house email direct_mail"
        ),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("budget", SMALL_AMOUNT_TYPE),
        Field("actual_cost", SMALL_AMOUNT_TYPE),
        Field("leads_generated", "int", default=0),
        _enum_field(
            "status",
            "planned active paused completed cancelled",
            required=False,
            default="planned",
        ),
        _foreign_key_field("created_by", "employees"),
        _timestamp_field(),
    ),
)
LEADS = Table(
    "leads",
    (
        _id_field("lead_id"),
        _text_field("first_name", 50),
        _text_field("last_name", 50),
        _text_field("email", 100, required=False),
        _text_field("phone", 20, required=False),
        _enum_field(
            "lead_source",
            "website referral walk_in phone_call social_media advertisement other",
        ),
        _foreign_key_field("property_id", "properties", required=False),
        _enum_field("interest_type", "buying selling renting leasing"),
        Field("budget_min", PRICE_TYPE),
        Field("budget_max", PRICE_TYPE),
        _text_field("preferred_location", 100, required=False),
        _foreign_key_field("assigned_agent_id", "employees", required=False),
        _enum_field(
            "lead_status",
            "new contacted qualified converted closed_lost",
            required=False,
            default="new",
        ),
        Field("notes"),
        Field("follow_up_date", "date"),
        _timestamp_field(),
    ),
)
DOCUMENTS = Table(
    "documents",
    (
        _id_field("document_id"),
        _foreign_key_field("transaction_id", "transactions", required=False),
        _foreign_key_field("property_id", "properties", required=False),
        _enum_field(
            "document_type",
            "contract disclosure inspection_report appraisal title_report insurance other",
        ),
        _text_field("document_name", 200),
        _text_field("file_path", 500),
        Field("file_size_bytes", "int"),
        _foreign_key_field("uploaded_by", "employees"),
        _timestamp_field("upload_date"),
        Field("is_required", "boolean", default=False),
        Field("expiry_date", "date"),
    ),
)

TABLES = {
    table.name: table
    for table in (
        OFFICES,
        EMPLOYEES,
        CLIENTS,
        CLIENT_ROLES,
        PROPERTY_TYPES,
        PROPERTIES,
        PROPERTY_FEATURES,
        PROPERTY_MEDIA,
        APPOINTMENTS,
        TRANSACTIONS,
        COMMISSIONS,
        LEASES,
        PAYMENTS,
        CAMPAIGNS,
        LEADS,
        DOCUMENTS,
    )
}

# The date column that reports filter each large table on. Sorting files by it enables Parquet data skipping.
REPORTING_DATE_COLUMNS = {
    "transactions": "closing_date",
    "payments": "payment_date",
    "appointments": "scheduled_datetime",
    "campaigns": "start_date",
    "leads": "created_at",
}

# Maps each of the ten exported tables from its normalised name to its export name.
EXPORT_NAMES = {
    "offices": "offices",
    "employees": "employees",
    "clients": "client_accounts",
    "properties": "listings",
    "transactions": "deals",
    "leases": "leases",
    "payments": "lease_payments",
    "appointments": "appointments",
    "campaigns": "campaigns",
    "leads": "leads",
}

# Field types of the commission struct nested in an exported deal.
NESTED_COMMISSION_TYPES = {
    "total_amount": COMMISSION_AMOUNT_TYPE,
    "listing_amount": COMMISSION_AMOUNT_TYPE,
    "selling_amount": COMMISSION_AMOUNT_TYPE,
    "office_split_percentage": RATE_TYPE,
    "payout_status": "string",
    "payout_date": "date",
    "created_at": "timestamp_ntz",
}
# Columns with a narrower type in the operational database than in the store.
_EXPORT_TYPE_OVERRIDES = {"bedrooms": "smallint"}
_NESTED_FIELDS = {
    "clients": Field("roles", "array<struct<role_type:string,is_active:boolean>>"),
    "properties": Field(
        "features",
        "array<struct<feature_type:string,feature_name:string,feature_value:string>>",
    ),
    "transactions": Field(
        "commission",
        f"struct<{','.join(map(':'.join, NESTED_COMMISSION_TYPES.items()))}>",
    ),
}


def _to_export_table(table: Table) -> Table:
    fields = [
        (
            _text_field("type_name", PROPERTY_TYPES["type_name"].length)
            if column.parent == PROPERTY_TYPES.name
            else replace(
                column,
                parent=EXPORT_NAMES.get(column.parent),
                type=_EXPORT_TYPE_OVERRIDES.get(column.name, column.type),
            )
        )
        for column in table.fields
    ]
    if table.name in _NESTED_FIELDS:
        fields.append(_NESTED_FIELDS[table.name])
    nested_checks = (
        {"commission_amounts": "commission.total_amount > 0"}
        if table is TRANSACTIONS
        else {}
    )
    return Table(EXPORT_NAMES[table.name], tuple(fields), table.checks | nested_checks)


EXPORTS = {
    export_name: _to_export_table(TABLES[name])
    for name, export_name in EXPORT_NAMES.items()
}

STATUS_UPDATES = Table(
    "status_updates",
    (
        _id_field("update_id"),
        _foreign_key_field("transaction_id", "deals", required=False),
        _foreign_key_field("lead_id", "leads", required=False),
        Field("new_status"),
        Field("new_amount", PRICE_TYPE),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
)

# String columns of a deal file, in header order.
FEED_FIELDS = """
    transaction_id transaction_type mls_listing_number property_type
    listing_office_name listing_office_address listing_office_phone
    listing_agent_name listing_agent_email listing_agent_phone listing_agent_commission_rate
    selling_agent_name selling_agent_email selling_agent_phone
    client_buyer_info client_contact_details client_seller_info
    property_address_full bed_bath_info list_price square_feet status_current listing_date property_features_list
    final_price offer_amount offer_date accepted_date closing_date appointment_history
    commission_total commission_split_info payout_status documents_required inspection_date appraisal_amount
    lead_source monthly_rent lease_start_end security_deposit lease_terms campaign_type marketing_spend
""".split()

DEAL_FEED = Table(
    "deal_feed",
    (
        _id_field("row_seq"),
        Field("file_date", "date", required=True),
        *map(Field, FEED_FIELDS),
    ),
)
