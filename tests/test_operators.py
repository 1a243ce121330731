"""Compare the distributed operators with brute-force results, using a skewed key that spans multiple partitions."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import pytest

from deedworks.operators.components import connected_components
from deedworks.operators.identity import Mention, get_or_create
from deedworks.operators.intervals import join_days_to_ranges, sum_over_ranges
from deedworks.operators.keyed import replace_rows, update_rows
from deedworks.operators.ordering import (
    exact_median,
    sort_into_slices,
    number_rows,
    rank_within,
)
from tests.support import create_frame, sort_rows, collect_sorted


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def readings(rng):
    """Return (key, unique timestamp, value with many ties) rows. Most rows share one hot key, and one key is null."""
    timestamps = rng.sample(range(-(2**62), 2**62, 2**40), 400)
    keys = ["busy"] * 12 + ["a", "z", None]
    values = [0] * 6 + [1, 2, 9]
    return [
        (rng.choice(keys), timestamp, rng.choice(values)) for timestamp in timestamps
    ]


@pytest.fixture
def readings_frame(cluster, readings):
    return create_frame(cluster, readings, "key string, moment bigint, value int")


def test_hot_key_is_split_across_partitions(readings_frame):
    ordered = sort_into_slices(readings_frame, ["key"], ["moment"])
    partition_sizes = Counter(row["_slice"] for row in ordered.rows.collect())
    assert ordered.slices == 4
    assert max(partition_sizes.values()) < 150


def test_rows_are_numbered_without_gaps(readings, readings_frame):
    numbered_rows = collect_sorted(
        number_rows(readings_frame, ["moment"], "number", 2**40), "number", "moment"
    )
    assert numbered_rows == list(
        enumerate(sorted(timestamp for _, timestamp, _ in readings), 2**40 + 1)
    )


def test_previous_row_is_carried_across_partitions(readings, readings_frame):
    ordered = sort_into_slices(readings_frame, ["key"], ["moment"]).with_earlier_max(
        previous="struct(_rank, value)", last_nine="IF(value = 9, moment, NULL)"
    )
    expected, previous, last_nine = [], {}, {}
    for key, timestamp, value in sorted(readings, key=lambda reading: reading[1]):
        expected.append((timestamp, previous.get(key), last_nine.get(key)))
        previous[key] = value
        if value == 9:
            last_nine[key] = timestamp
    assert (
        collect_sorted(ordered.result(), "moment", "previous.value", "last_nine")
        == expected
    )


def test_ties_share_rank_across_partitions(readings, readings_frame):
    expected = [
        (
            timestamp,
            1
            + sum(
                other_key == key and other_value > value
                for other_key, _, other_value in readings
            ),
        )
        for key, timestamp, value in readings
    ]
    ranked_df = rank_within(readings_frame, ["key"], "-value", "moment", "rank")
    assert collect_sorted(ranked_df, "moment", "rank") == sorted(expected)


def test_exact_median(cluster, rng):
    groups = {
        size: [rng.randrange(1000) for _ in range(size)] for size in (1, 2, 3, 200, 301)
    }
    rows = [
        (size, index, value)
        for size, group in groups.items()
        for index, value in enumerate([*group, None])
    ]
    medians_df = exact_median(
        create_frame(cluster, rows, "key int, id int, value int"),
        ["key"],
        "value",
        "id",
        "median",
    )
    assert collect_sorted(medians_df) == [
        (size, median(group)) for size, group in groups.items()
    ]


def test_get_or_create_matches_row_by_row_lookup(cluster, rng):
    def random_key():
        return rng.choice(
            [None, "busy", "busy", f"k{rng.randrange(60)}", f"k{rng.randrange(60)}"]
        )

    rows = [
        (seq, random_key(), rng.random() < 0.7, random_key(), random_key())
        for seq in rng.sample(range(10**12), 200)
    ]
    references = {
        "first": Mention("people", "a", "identified"),
        "home": Mention("homes", "c", few=True),
        "other": Mention("people", "b"),
    }
    existing_rows = [("k1", 40), ("k1", 7), ("k2", 50), ("unused", 3)]
    resolved_df = get_or_create(
        create_frame(
            cluster,
            rows,
            "row_seq bigint, a string, identified boolean, b string, c string",
        ),
        references,
        {"people": create_frame(cluster, existing_rows, "name string, id bigint")},
        {"people": 50},
    )

    ids = {("people", "k1"): 7, ("people", "k2"): 50}
    last_ids = Counter(people=50)

    def resolve_id(table, key, reuse=True):
        if key is None or (reuse and (table, key) in ids):
            return ids.get((table, key)), False
        last_ids[table] += 1
        ids.setdefault((table, key), last_ids[table])
        return last_ids[table], True

    expected = [
        (
            seq,
            *resolve_id("people", a, identified),
            *resolve_id("homes", c),
            *resolve_id("people", b),
        )
        for seq, a, identified, b, c in sorted(rows)
    ]
    added_columns = [
        f"{prefix}{name}" for name in references for prefix in ("", "creates_")
    ]
    assert collect_sorted(resolved_df, "row_seq", *added_columns) == expected


def test_updates_can_set_null_and_replacements_match_null_keys(cluster):
    target_df = create_frame(
        cluster, [(1, "a"), (2, "b"), (None, "c")], "id int, value string"
    )
    assert collect_sorted(
        update_rows(
            target_df,
            create_frame(cluster, [(1, None), (9, "x")], "id int, value string"),
            "id",
        )
    ) == [
        (None, "c"),
        (1, None),
        (2, "b"),
    ]
    assert collect_sorted(
        replace_rows(
            target_df,
            create_frame(cluster, [(None, "n"), (9, "x")], "id int, value string"),
            ["id"],
        )
    ) == [
        (None, "n"),
        (1, "a"),
        (2, "b"),
        (9, "x"),
    ]


@pytest.fixture
def parents(rng):
    """Map nodes to parents in a long chain, a star, cycles of 1, 2, 8 and 13 nodes, a long path into a cycle, and random branches."""
    node_ids = iter(rng.sample(range(10**12), 400))
    parent_by_node = {}

    def add_chain(length, parent):
        for _ in range(length):
            node = next(node_ids)
            parent_by_node[node], parent = parent, node
        return parent

    add_chain(40, None)
    hub = add_chain(1, None)
    for cycle_length in (1, 2, 8, 13):
        cycle_start = add_chain(1, None)
        parent_by_node[cycle_start] = add_chain(cycle_length - 1, cycle_start)
    add_chain(20, cycle_start)
    for _ in range(80):
        add_chain(1, hub)
        add_chain(1, rng.choice(list(parent_by_node)))
    return parent_by_node


def path_to_root(parents, node):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_connected_components(cluster, rng):
    nodes = rng.sample(range(10**12), 400)
    edges = list(zip(nodes[:120], nodes[1:121], strict=True))
    edges += [(max(nodes[150:250]), node) for node in nodes[150:250]]
    edges += [tuple(rng.choices(nodes[250:], k=2)) for _ in range(90)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(create_frame(cluster, edges, "a bigint, b bigint"))
    ) == sorted(expected)


def test_date_range_sums_and_joins(cluster, rng):
    today = date(2025, 10, 1)

    def random_date():
        return rng.choice(
            [
                date(1, 1, 2),
                date(9999, 12, 31),
                *[today - timedelta(rng.randrange(90))] * 20,
            ]
        )

    ranges = [
        (index, rng.choice("aaab"), random_date(), random_date()) for index in range(80)
    ]
    values = [(rng.choice("aaac"), random_date(), value) for value in range(120)]
    ranges_df = create_frame(
        cluster, ranges, "id int, key string, first_day date, last_day date"
    )
    values_df = create_frame(cluster, values, "key string, day date, value bigint")
    values_by_range = {
        index: [
            value
            for value_key, day, value in values
            if value_key == key and first_day <= day <= last_day
        ]
        for index, key, first_day, last_day in ranges
        if first_day <= last_day
    }
    assert collect_sorted(sum_over_ranges(ranges_df, values_df)) == [
        (index, sum(matches)) for index, matches in values_by_range.items()
    ]
    assert collect_sorted(
        join_days_to_ranges(values_df, ranges_df, "key", today), "id", "value"
    ) == sort_rows(
        (index, value)
        for index, matches in values_by_range.items()
        for value in matches
    )
