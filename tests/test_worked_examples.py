"""Hand-computed test cases for band boundaries, thresholds, nulls and rounding ties, run with codegen enabled."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from deedworks.catalog import JOBS
from tests.support import sort_rows, run_concurrently, write_tables

BASE_DATE = date(2025, 1, 1)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=False)) for row in values]


def make_features(*names: str | None) -> list[dict]:
    return [{"feature_name": name} for name in names]


def roles(*entries: tuple) -> list[dict]:
    return rows("role_type is_active", *entries)


def make_commission(
    total: int, created_at: datetime | None = datetime(2024, 10, 1)
) -> dict:
    return {"total_amount": Decimal(total), "created_at": created_at}


# Agent 1 has weight 6 (2 clients x 3 appointments), agent 2 has weight 1, agent 3 is inactive,
# and office 2 is below the minimum size.
OFFICE_TABLES = {
    "offices": rows("office_name", ("Osk",), ("Small",), is_active=True),
    "employees": [{}, {}, {"employment_status": "inactive"}, {"office_id": 2}],
    "listings": [
        {"listing_agent_id": agent_id} for agent_id in (1, 1, 1, 2, 2, 3, 4, 4)
    ],
    "client_accounts": [{"assigned_agent_id": 1}] * 2,
    "appointments": [{}] * 3,
    "leases": rows(
        "property_id monthly_rent lease_status",
        (1, 100),
        (1, 200, "expired"),
        (4, 1000),
    ),
    "deals": rows(
        "property_id status closing_date",
        (1, "completed", day(10)),
        (1, "pending"),
        (5, "completed", day(80)),
    ),
}

# Job name -> (input tables, expected rows).
EXAMPLES = {
    "amenities_by_price_band": (
        {
            "listings": rows(
                "list_price features current_status",
                (
                    299_999.99,
                    make_features(*["Pool"] * 5, *["Gym"] * 10, *["Sauna"] * 4),
                ),
                (300_000, make_features("Pool") * 5, "sold"),
                (750_000, make_features(None) * 5),
                (0, make_features("Pool") * 5),
                (100, make_features("Pool") * 5, "pending"),
            )
        },
        [
            *[
                ("Under $300K", None, "Pool", 5, 33.33),
                ("Under $300K", None, "Gym", 10, 66.67),
            ],
            *[("$300K-500K", None, "Pool", 5, 100), ("Over $750K", None, None, 5, 100)],
        ],
    ),
    "marketing_effectiveness": (
        {
            "listings": [{"current_status": "sold"}, {}],
            "campaigns": rows(
                "property_id budget actual_cost leads_generated campaign_type start_date",
                *[
                    (1, 10, 10, 1),
                    (1, 11, 0, 2),
                    (2, None, 40, 2),
                    (2,),
                    (2, None, 30, 5),
                    (9,),
                ],
                *[
                    (1, 1, 1, 1, "online", date(2024, 3, 31)),
                    *[(1, 1, 1, 1, "print")] * 4,
                ],
                status="completed",
                start_date=date(2024, 4, 1),
            ),
        },
        [("online", 5, 11, 20, 3, 0.1056, 2, 40)],
    ),
    "amenity_rent_premium": (
        {
            "listings": rows(
                "current_status square_footage features",
                ("rented", 800, make_features("Pool", "Pool", "Gym")),
                ("rented", 0, make_features("Pool")),
                ("active", 10, make_features("Pool")),
            ),
            "leases": rows(
                "property_id monthly_rent lease_status",
                (1, 1000),
                (2, 1301.5),
                (3, 400),
                (9, 99),
                (1, 5, "expired"),
            ),
        },
        [(None, "Pool", 3, 1101, 200, 1.25)],
    ),
    "best_rental_agents": (
        {
            "offices": [{"office_name": "Osk"}],
            "employees": rows(
                "first_name last_name phone email", ("Ada", "Lister", "1", "a@x"), ()
            ),
            "listings": rows(
                "bedrooms listing_agent_id",
                (10,),
                (2,),
                (None,),
                (1, 2),
                current_status="rented",
            ),
            "leases": rows(
                "property_id monthly_rent",
                (1, 100),
                (1, 100),
                (2, 100),
                (3, 102),
                (4, 1),
                (4, 1),
            ),
            "appointments": [{}, {}],
        },
        [(1, "Ada Lister", "1", "a@x", "Osk", 3, 4, 101, "-bed, 10-bed, 2-bed", 2)],
    ),
    "tenant_reliability": (
        {
            "client_accounts": [
                {"roles": roles(("renter", is_active)) * 2}
                for is_active in (True, True, False, True)
            ],
            "leases": rows(
                "renter_id monthly_rent lease_start_date lease_end_date lease_status",
                *[
                    (1, 100, day(-9), day(0), "expired"),
                    (1, 202, day(0), day(9)),
                    (2, 50),
                    (3, 1),
                ],
            ),
            "lease_payments": rows(
                "status", ("completed",), ("completed",), ("failed",)
            ),
        },
        [
            (1, "x", "x", BASE_DATE, 2, 1, 126, day(-9), day(9), 3, 2, 66.67),
            (2, "x", "x", BASE_DATE, 1, 1, 50, BASE_DATE, BASE_DATE, 0, 0, None),
        ],
    ),
    "office_performance": (OFFICE_TABLES, [(1, "Osk", "x", 2, 5, 2, 184, 3, 13, 52)]),
    "office_management_rating": (
        OFFICE_TABLES,
        [(1, "Osk", "x", 2, 5, 2, 2, 169, 7, 3, 20, 2, 140, "Excellent Performance")],
    ),
    "best_quarter_to_sell": (
        {
            "listings": rows("list_price date_listed", (200, date(2023, 9, 30)), (0,)),
            "deals": rows(
                "property_id transaction_amount closing_date",
                *[
                    (1, 201, date(2023, 10, 1)),
                    (2, 100, day(-4)),
                    (1, 200, date(2023, 9, 30)),
                    (9, 1, day(0)),
                ],
                status="completed",
            ),
        },
        [(4, "Q4 (Oct-Dec)", 2, 151, -2, 100.5, 2)],
    ),
    "lease_term_profile": (
        {
            "leases": rows(
                "lease_end_date monthly_rent security_deposit lease_status",
                *[
                    (day(180), 100, 125),
                    (day(-1), 0, 50),
                    (day(181), 10.5, 0),
                    (day(365), 20, 20),
                ],
                *[(day(366), 1, 1, "expired"), (day(400), 9, 9, "terminated")],
            )
        },
        [
            ("Short-term (≤6 months)", 2, 90, 50, 88, 1.3, 0, 100),
            ("Standard (6-12 months)", 2, 273, 15, 10, 0.5, 11, 20),
            ("Long-term (>12 months)", 1, 366, 1, 1, 1, 1, 1),
        ],
    ),
    "monthly_market_activity": (
        {
            "deals": rows(
                "offer_date transaction_type transaction_amount status",
                *[
                    *[(day(0),)] * 5,
                    (day(0), "sale", 1, "completed"),
                    *[(day(31), "rental", n) for n in (1, 1, 2, 2)],
                ],
                *[
                    *[(date(2023, 10, 1),)] * 2,
                    (date(2024, 10, 9),),
                    *[(day(-1),)] * 7,
                    (date(2023, 9, 30),),
                ],
            )
        },
        [
            (1, "January", 1, 6, 6, 0, 1, 16.67, "High Activity"),
            (2, "February", 1, 4, 0, 4, 2, 0, "Normal Activity"),
            (10, "October", 4, 3, 3, 0, 1, 0, "Low Activity"),
            (12, "December", 4, 7, 7, 0, 1, 0, "High Activity"),
        ],
    ),
    "size_value_bands": (
        {
            "listings": rows(
                "square_footage list_price",
                (999, 999),
                (0, 100),
                (1000, 1005),
                (2000, 2000),
                (None, 5),
            ),
            "deals": rows(
                "property_id status closing_date transaction_type",
                *[
                    (1, "completed", day(10)),
                    (1, "pending", day(5)),
                    (3, "completed", day(1), "rental"),
                ],
            ),
        },
        [
            ("Small (<1000 sqft)", 3, 699, 1, 1, 1, 1, 8, 33.33),
            ("Medium (1000-1500 sqft)", 1, 1005, 1.01, 1.01, 1.01, 0, None, 0),
            ("Extra Large (>2000 sqft)", 1, 2000, 1, 1, 1, 0, None, 0),
        ],
    ),
    "neighborhood_security_index": (
        {
            "listings": rows(
                "zip_code list_price features",
                *[
                    ("a", 100, make_features("ALARM", "Floodgates", *["Pool"] * 5)),
                    ("a", 500, []),
                ],
                *[
                    ("b", 450, make_features("security", None) * 3),
                    ("c", 1, make_features("Gate") * 4),
                ],
            )
        },
        [
            ("x", "a", 8, 150, 2, 25, "Medium Security Area", 50),
            ("x", "b", 6, 450, 3, 50, "High Security Area", 150),
        ],
    ),
    "top_agents_by_commission": (
        {
            "employees": [{}] * 7,
            "deals": rows(
                "listing_agent_id commission",
                *[
                    (1, make_commission(10)),
                    (1, make_commission(5)),
                    (2, make_commission(99, datetime(2024, 9, 30, 23, 59, 59))),
                ],
                *[
                    (3, make_commission(15)),
                    (4, make_commission(20)),
                    (5, make_commission(1)),
                    (6, make_commission(99, None)),
                    (7,),
                ],
            ),
        },
        [
            *[
                (1, 2, "x", "x", None, 0),
                (2, 6, "x", "x", None, 0),
                (3, 4, "x", "x", 20, 1),
            ],
            *[(4, 1, "x", "x", 15, 2), (5, 3, "x", "x", 15, 1)],
        ],
    ),
    "days_on_market_by_type": (
        {
            "listings": rows(
                "type_name date_sold date_listed",
                *[
                    ("Condo", None, date(2025, 9, 29)),
                    ("Condo", day(-1)),
                    *[("Condo", day(0))] * 6,
                    ("condo",),
                ],
            )
        },
        [("Condo", 0.13, 8), ("condo", 273, 1)],
    ),
    "lead_funnel_by_source": (
        {
            "leads": rows(
                "lead_source lead_status created_at",
                *[
                    ("website", "contacted"),
                    ("website", "converted"),
                    ("website", None),
                    ("referral", "qualified"),
                ],
                *[
                    ("website", "converted", datetime(2024, 12, 31, 23, 59, 59)),
                    ("website", "converted", None),
                ],
                created_at=datetime(2025, 1, 1),
            )
        },
        [("website", 3, 1, 0, 1, 33.33), ("referral", 1, 0, 1, 0, 0)],
    ),
    "pool_and_garage_listings": (
        {
            "listings": rows(
                "features",
                (make_features("b", None, "Carpool GARAGE", "b"),),
                (make_features("Pool"),),
                ([],),
                (),
            )
        },
        [(1, "x", "x", "x", "Carpool GARAGE, b, b")],
    ),
    "monthly_revenue_growth": (
        {
            "deals": rows(
                "closing_date transaction_amount transaction_type",
                *[
                    (date(2024, 10, 1), 100),
                    (date(2024, 9, 30), 9),
                    (day(31), 7),
                    (day(31), 9, "rental"),
                ],
            ),
            "leases": [{}],
            "lease_payments": rows(
                "payment_date amount lease_id",
                *[
                    (date(2024, 10, 5), 60),
                    (day(-1), 160.2),
                    (day(0), 5),
                    (day(1), -5),
                    (day(1), 9, 9),
                ],
            ),
        },
        [
            *[
                (date(2024, 10, 1), 100, 60, 160, None, None),
                (date(2024, 12, 1), 0, 160.2, 160.2, 160, 0.13),
            ],
            *[(BASE_DATE, 0, 0, 0, 160.2, -100), (day(31), 7, 0, 7, 0, None)],
        ],
    ),
    "buyers_who_also_sell": (
        {
            "client_accounts": [
                {
                    "roles": roles(
                        ("buyer", True), ("seller", False), ("seller", is_active)
                    )
                }
                for is_active in (True, None)
            ]
        },
        [(1, "x", "buyer, seller")],
    ),
    "campaign_roi": (
        {
            "campaigns": rows(
                "start_date end_date actual_cost leads_generated",
                *[(day(-92), day(0), 8, 3), (day(0), None, 0), (day(-93), None, 1, 1)],
            ),
            "deals": rows(
                "closing_date transaction_amount",
                (day(-92), 100),
                (day(0), 1),
                (day(273), 50),
                (day(274), 9),
            ),
        },
        [
            (1, "x", 8, 3, 101, 12.63, 33.67),
            (2, "x", 0, None, 51, None, None),
            (3, "x", 1, 1, 0, 0, 0),
        ],
    ),
    "check_required_columns": (
        {"leads": rows("last_name email", ("a", ""), (None,), ("",), (" ",))},
        [("leads", "last_name", 1, 1, 2)],
    ),
    "overlapping_leases": (
        {
            "leases": rows(
                "lease_start_date lease_end_date lease_status",
                *[
                    (day(0), day(30)),
                    (day(5), day(9)),
                    (day(20), day(40)),
                    (day(40), day(50)),
                ],
                (day(1), day(99), "terminated"),
            )
        },
        [(2, 1, 1, 4), (3, 1, 1, 10)],
    ),
    "double_booked_appointments": (
        {
            "appointments": [
                {
                    "scheduled_datetime": datetime(2025, 1, 1, *start_time),
                    "duration_minutes": minutes,
                    "status": status,
                }
                for start_time, minutes, status in [
                    *[((9, 0), None, None), ((9, 45), 30, None), ((10, 15), 10, None)],
                    *[((9, 10), 60, "cancelled"), ((8, 0), 481, None)],
                ]
            ]
        },
        [(2, 1, 1, 15)],
    ),
    "missing_client_roles": (
        {
            "client_accounts": [{"roles": roles(("buyer", False))}, {}],
            "deals": rows(
                "buyer_id seller_id renter_id", (1, 2), (9, 2), (None, None, 1)
            ),
        },
        [(1, "renter", 1, 3), (2, "seller", 2, 1)],
    ),
    "listing_price_changes": (
        {
            "deal_feed": [
                {"list_price": price}
                for price in ("800", "800.00", "oops", "801", "400.5")
            ]
        },
        [("ML1", 4, BASE_DATE, 800, 801, 0.13), ("ML1", 5, BASE_DATE, 801, 400.5, -50)],
    ),
    "lease_arrears": (
        {
            "leases": rows(
                "lease_start_date lease_end_date",
                *[
                    (date(2025, 7, 1), day(999)),
                    (date(2025, 1, 31), date(2025, 3, 1)),
                    (day(273), day(999)),
                ],
                monthly_rent=100,
            ),
            "lease_payments": rows(
                "payment_date amount status",
                *[
                    (day(200), 250, "completed"),
                    (day(201), 50, "failed"),
                    (day(273), 50, "completed"),
                ],
            ),
        },
        [(1, 1, 3, 300, 250, day(200), 50), (2, 1, 2, 200, 0, None, 200)],
    ),
    "agent_positions": (
        {
            "employees": [{}, {}],
            "deals": rows(
                "status transaction_amount commission listing_agent_id",
                *[
                    ("completed", 7),
                    ("Completed", 9, make_commission(3)),
                    (None, 9, {}),
                    ("completed", 9, None, 9),
                ],
            ),
            "leads": rows(
                "lead_status assigned_agent_id",
                ("converted", 1),
                ("new", 1),
                ("converted",),
            ),
            "client_accounts": [{"assigned_agent_id": 1}, {}],
        },
        [(1, 1, 7, 2, 3, 1, 1), (2, 0, 0, 0, 0, 0, 0)],
    ),
    "approx_office_reach": ({"appointments": [{}]}, [(None, None, 0, 0)]),
    "build_commission_ledger": (
        {
            "deal_feed": rows(
                "transaction_id status_current final_price commission_total commission_split_info",
                *[
                    ("A", "ACTIVE", "1", "10", "Listing: -1e8"),
                    ("A", "SOLD", "9e9"),
                    ("A", "SOLD", "1", "20"),
                ],
                *[("B", "ACTIVE"), ("B", "SOLD", "0.08"), ("B", "SOLD", "500")],
                *[("B", "PENDING"), ("B", "SOLD", "1000")],
            )
        },
        [("A", "feed", 20, 20, 0), ("B", "completion", 60, 2.4, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(compiling, tmp_path_factory):
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    return run_concurrently(
        lambda name: JOBS[name](compiling(), data_dirs[name]).collect(), EXAMPLES
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    result = results[name].result()
    actual = (
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in result
    )
    assert sort_rows(actual) == sort_rows(EXAMPLES[name][1])
