"""Tests for report edge cases and row ordering."""

from datetime import date, timedelta

import pytest

from deedworks.catalog import JOBS
from deedworks.concurrency import map_concurrently
from deedworks.reports.offices import office_closing_rank, office_performance
from deedworks.reports.pricing import comparable_sales_pricing
from tests.support import assert_matches_sql, collect_sorted, write_tables

# Report name -> sort columns. A `-` prefix sorts descending; nulls sort as largest unless the name ends in `?`.
ROW_ORDERS = {
    "amenities_by_price_band": "price_range -percentage_in_range",
    "marketing_effectiveness": "-success_rate -leads_per_dollar",
    "amenity_rent_premium": "-rent_premium",
    "best_rental_agents": "-rental_properties_managed",
    "tenant_reliability": "-payment_success_rate -total_leases",
    "office_performance": "-transaction_success_rate -properties_managed",
    "best_quarter_to_sell": "quarter",
    "lease_term_profile": "avg_duration_days",
    "monthly_market_activity": "month",
    "size_value_bands": "avg_price_per_sqft",
    "neighborhood_security_index": "-security_feature_percentage -avg_property_value",
    "office_management_rating": "-success_rate -properties_per_agent",
    "top_agents_by_commission": "rank",
    "days_on_market_by_type": "-avg_days_on_market",
    "lead_funnel_by_source": "-conversion_rate_pct",
    "office_closing_rank": "closing_rank",
    "monthly_revenue_growth": "month",
    "campaign_roi": "-roi_multiplier?",
}


def sort_key(row, sort_spec):
    value = row[sort_spec.strip("-?")]
    if value is None:
        value = float("-inf") if sort_spec.endswith("?") else float("inf")
    return -value if sort_spec.startswith("-") else value


def test_report_rows_are_sorted(spark, awkward_dir):
    def is_sorted(name):
        rows = JOBS[name](spark, awkward_dir).collect()
        keys = [
            [sort_key(row, sort_spec) for sort_spec in ROW_ORDERS[name].split()]
            for row in rows
        ]
        return keys == sorted(keys)

    assert map_concurrently(spark, is_sorted, ROW_ORDERS) == dict.fromkeys(
        ROW_ORDERS, True
    )


def test_weighted_office_metrics_match_fan_out_join(spark, awkward_dir):
    fan_out_sql = """
        SELECT office_id, count(*) FILTER (deals.status = 'completed') AS successful_transactions,
            round(avg(monthly_rent)) AS avg_rental_price
        FROM (SELECT office_id FROM offices WHERE is_active) JOIN employees USING (office_id)
        JOIN listings ON listings.listing_agent_id = employee_id
        LEFT JOIN leases USING (property_id) LEFT JOIN deals USING (property_id)
        LEFT JOIN client_accounts ON assigned_agent_id = employee_id LEFT JOIN appointments ON agent_id = employee_id
        WHERE employment_status = 'active' GROUP BY office_id HAVING count(DISTINCT listings.property_id) >= 3"""
    weighted_df = office_performance(spark, awkward_dir).select(
        "office_id", "successful_transactions", "avg_rental_price"
    )
    assert_matches_sql(weighted_df, fan_out_sql, awkward_dir)


def test_offices_with_equal_means_share_closing_rank(spark, tmp_path):
    durations_by_office = {1: [0, 0, 1], 2: [0, 0, 0, 0, 1, 1], 3: [1], 4: [-2]}
    deals = [
        {
            "property_id": office_id,
            "closing_date": date(2025, 1, 1) + timedelta(days_to_close),
        }
        for office_id, durations in durations_by_office.items()
        for days_to_close in durations
    ]
    listings = [{"listing_office_id": office_id} for office_id in durations_by_office]
    ranked_df = office_closing_rank(
        spark, write_tables(tmp_path, offices=[{}] * 4, listings=listings, deals=deals)
    )
    assert collect_sorted(ranked_df, "office_id", "closing_rank") == [
        (1, 2),
        (2, 2),
        (3, 4),
        (4, 1),
    ]


def test_finds_comparables_for_property_with_many_own_sales(spark, tmp_path):
    date_listed = date(2025, 6, 1)

    def make_sale(property_id, days_before, price):
        closing_date = date_listed - timedelta(days_before)
        return {
            "property_id": property_id,
            "status": "completed",
            "closing_date": closing_date,
            "transaction_amount": price,
        }

    other_sales = [
        make_sale(2, *args)
        for args in [(0, 900), (3, 100), (200, 200), (300, 400), (365, 800), (366, 1)]
    ]
    own_sales = [
        make_sale(1, days_before, 7) for days_before in range(1, 5) for _ in range(12)
    ]
    listings = [
        {"square_footage": size, "date_listed": date_listed} for size in (10, 100)
    ]
    pricing_df = comparable_sales_pricing(
        spark, write_tables(tmp_path, listings=listings, deals=other_sales + own_sales)
    )
    assert collect_sorted(pricing_df.drop("list_price")) == [
        (1, 4, 2, 3.0, 30.0),
        (2, 5, 18, 0.7, pytest.approx(70)),
    ]
