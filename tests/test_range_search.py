"""Compare range search results with a brute-force scan."""

import random
from datetime import date

import pytest

from deedworks.operators.range_search import search_ranges
from deedworks.reports.matching import match_leads_to_listings
from tests.support import create_frame, collect_sorted, write_tables
from tests.tasks import task_log


@pytest.mark.parametrize("max_value", [15, 255, 5000, 10**12 - 1])
def test_counts_and_top_items_match_full_scan(cluster, max_value):
    rng = random.Random(max_value)
    boundary_values = [
        value
        for power in range(11)
        for value in (16**power - 1, 16**power)
        if value < max_value
    ]
    values = [
        *boundary_values,
        max_value,
        *(rng.randint(0, max_value) for _ in range(30)),
    ]
    items = [
        (rng.choice("aab"), rng.choice(values), item_id)
        for item_id in rng.sample(range(10**6), 400)
    ]
    ranges = {
        ("a", 0, max_value),
        *((rng.choice("abc"), *rng.choices(values, k=2)) for _ in range(400)),
    }
    expected = []
    for key, low, high in sorted(ranges):
        if matches := sorted(
            item
            for item_key, value, item in items
            if item_key == key and low <= value <= high
        ):
            expected.append((key, low, high, len(matches), matches[:3]))
    ranges_df = create_frame(cluster, ranges, "key string, low bigint, high bigint")
    items_df = create_frame(cluster, items, "key string, value bigint, item int")
    assert collect_sorted(search_ranges(ranges_df, items_df, 3, max_value)) == expected


def test_shuffle_size_scales_linearly_with_ranges_and_items(cluster, tmp_path):
    items_df = cluster.range(20_000).selectExpr(
        "'one' AS key", "id AS value", "hash(id) AS item"
    )
    ranges_df = cluster.range(5000).selectExpr(
        "'one' AS key", "id AS low", "id + 14999 AS high"
    )
    with task_log(cluster, tmp_path / "log") as tasks:
        assert collect_sorted(
            search_ranges(ranges_df, items_df, 5, 20_000), "sum(matches)"
        ) == [(5000 * 15_000,)]
    assert sum(task.rows_shuffled for task in tasks) < 400_000


def test_shortlist_matches_hand_computed_result(spark, tmp_path):
    listings = [
        (" OSK", 100, 1),
        ("osk ", 200, 3),
        ("Osk", 200, 3),
        ("Elm", 150, 9),
        ("Osk", 0, 9),
        ("", 200.01, 2),
    ]
    lead_preferences = [
        ("Osk", 100, 200),
        (" ", 150, None),
        (None, 201, 100),
        ("Elm", None, 149.99),
        ("osk", -5, 100),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            {"city": city, "list_price": price, "date_listed": date(2025, 1, day)}
            for city, price, day in listings
        ],
        leads=[
            {
                "preferred_location": location,
                "budget_min": low,
                "budget_max": high,
                "lead_status": "new",
            }
            for location, low, high in lead_preferences
        ],
    )
    assert collect_sorted(
        match_leads_to_listings(spark, data_dir, shortlist=2).drop("list_price")
    ) == [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
        (2, 1, 4, 4),
        (2, 2, 2, 4),
        (5, 1, 1, 1),
    ]
