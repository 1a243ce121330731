"""Generate a copy of the sample tables with the edge cases their schemas allow.

All anomalies are synthetic: nulls in nullable columns, a hot key covering a third of a table, orphaned
foreign keys, ties, cycles in the manager hierarchy, and feed values at the boundaries of every rule.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedworks.sources.tables import DECLARED_TABLES

NBSP = "\N{NO-BREAK SPACE}"

_EDGE_CASE_NUMBERS = [
    "0",
    "-5",
    "0.004",
    "0.005",
    "8.5E+05",
    f"{NBSP}12\t",
    "$9",
    "999999.995",
    "1e8",
    "9999999999.995",
    "",
]
_EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "1/2/25",
    "12/31/2024",
    " 2025-03-04 23:59:59 ",
    "2025-3-4",
    "soon",
    "",
]
_EDGE_CASE_PARTIES = [
    " | Chef",
    "Solo",
    f"Ann{NBSP}de  Vries | | Budget 1M-xx | ",
    "Cy Dee | Pilot | Budget xx-2M | a | b",
    "Eve Fay | Nurse | Budget 0.0045K - 49.999995K",
    "Gil " + "H" * 51 + " | Poet | Budget 99999M-0",
]
_FEED_EDGE_CASES = {
    **dict.fromkeys(
        [
            "list_price",
            "final_price",
            "offer_amount",
            "commission_total",
            "appraisal_amount",
        ],
        _EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        ["monthly_rent", "security_deposit", "marketing_spend", "square_feet"],
        _EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        ["listing_date", "offer_date", "closing_date", "inspection_date"],
        _EDGE_CASE_DATES,
    ),
    **dict.fromkeys(["client_buyer_info", "client_seller_info"], _EDGE_CASE_PARTIES),
    "client_contact_details": [
        "solo@email.example | 1",
        "Solo:  | ",
        "no separator",
        "a@b.example |  | c",
    ],
    "listing_agent_commission_rate": ["0", "15", "15.01", "-1", "100", "n/a"],
    "listing_agent_name": ["Mononym", " ", "A  B\tC"],
    "selling_agent_name": ["Lone Wolf", ""],
    "listing_office_name": [
        "Zelvora Estates Longtownname A",
        "Zelvora Estates LONGTOWNNAME B",
        "Estates",
        "b 2",
    ],
    "listing_office_address": ["Just Three Words", "All Capital Words NY 1", ""],
    "property_address_full": [
        "  ",
        "a b c d",
        "9 York unit 5 NY 10002",
        "1 x\nÉbrel  Fell\tNY 1",
        "7 a Osk New 13001",
    ],
    "bed_bath_info": [
        "99999999999BR/1BA",
        "1BR/99.95BA",
        "x Studio/0.25BA 2BR/1BA",
        "2br/1ba",
    ],
    "property_features_list": ["a,b, , c ,  d", "Pool, " + "x" * 101, ", ", "y" * 100],
    "documents_required": [
        " ",
        "Deed, " + "d" * 201,
        "Title Report, Title Report, ÉTAT Civil",
    ],
    "appointment_history": [
        "1/2/25 - Final walkthrough | x - y |  1/3/25 - a - b - c - d ",
        "1/2/25 - ",
        " | ",
    ],
    "commission_split_info": [
        "Selling: 5",
        "Listing: 5, Listing: 0",
        "Listing: Selling: 5",
        "Listing: 7, Listing: x",
    ],
    "lease_start_end": [
        "1/1/25 - 1/1/25",
        "1/1/25 - x",
        "x - 1/1/26",
        "1/1/25 - 2/1/25 - 3/1/25",
    ],
    "campaign_type": ["PRINT ADVERTISING", "c" * 95, "Direct Mail "],
    "status_current": ["SOLD", "RENTED", "PENDING", "sold"],
    "transaction_type": ["sale", "rental", "Sale"],
}
_STORED_EDGE_CASES = {
    "listings": {
        "square_footage": [0, -5, 1000],
        "list_price": [Decimal(0), Decimal(300_000)],
        "features": [[None], []],
    },
    "client_accounts": {
        "roles": [[None], [{"role_type": None, "is_active": True}] * 2],
        "phone": ["", "0-0", "1", "+1"],
    },
    "campaigns": {"actual_cost": [Decimal(0), Decimal(-3)], "leads_generated": [0, -2]},
    "deals": {
        "transaction_amount": [Decimal(0), Decimal("9999999999.99")],
        "transaction_type": ["swap"],
    },
    "leases": {"monthly_rent": [Decimal(0), Decimal("-0.50")]},
    "status_updates": {
        "new_status": ["completed", "converted", "pending"],
        "new_amount": [Decimal("0.08"), Decimal(7)],
    },
}
# In each of these columns, a third of the rows are set to the same value to simulate skew.
_SKEWED_COLUMNS = {
    "deal_feed": ["transaction_id", "mls_listing_number", "listing_agent_email"],
    "employees": ["office_id"],
    "client_accounts": ["email", "assigned_agent_id"],
    "listings": ["zip_code", "city", "type_name"],
    "deals": ["property_id", "closing_date"],
    "leases": ["property_id", "renter_id"],
    "lease_payments": ["lease_id"],
    "appointments": ["property_id"],
    "campaigns": ["property_id"],
    "leads": ["property_id", "email"],
    "status_updates": ["transaction_id", "lead_id", "changed_at"],
}


def _inject_edge_cases(
    table_name: str, rows: list[dict], hot_property_id: int, rng: random.Random
) -> None:
    for column in _SKEWED_COLUMNS.get(table_name, []):
        hot_value = (
            hot_property_id
            if column == "property_id"
            else next(row[column] for row in rows if row[column])
        )
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_value
    edge_cases = (
        _FEED_EDGE_CASES
        if table_name == "deal_feed"
        else _STORED_EDGE_CASES.get(table_name, {})
    )
    for row in rows[1:]:
        for column in DECLARED_TABLES[table_name].fields[1:]:
            random_value = rng.random()
            if random_value < 0.07 and column.name in edge_cases:
                row[column.name] = rng.choice(edge_cases[column.name])
            elif random_value < 0.02 and column.parent:
                row[column.name] = -1
            elif (
                random_value > (0.99 if table_name == "deal_feed" else 0.93)
                and not column.required
            ):
                row[column.name] = None


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the tables in ``source_dir`` to ``output_dir`` with edge cases injected, and return the output path."""
    rng = random.Random(seed)
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in DECLARED_TABLES
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    tables["status_updates"] = list(
        {update["update_id"]: update for update in tables["status_updates"]}.values()
    )

    hot_listing = tables["listings"][0]
    last_closing_date = max(
        deal["closing_date"] for deal in tables["deals"] if deal["closing_date"]
    )
    hot_listing.update(
        current_status="active",
        square_footage=900,
        date_listed=last_closing_date - timedelta(days=100),
    )
    for name, rows in tables.items():
        _inject_edge_cases(name, rows, hot_listing["property_id"], rng)
    manager_cycle = rng.sample(tables["employees"], 3)
    for employee, manager in zip(
        manager_cycle, manager_cycle[1:] + manager_cycle[:1], strict=True
    ):
        employee["manager_id"] = manager["employee_id"]
    tables["status_updates"] += rng.choices(tables["status_updates"], k=40)

    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
