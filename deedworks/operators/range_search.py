"""Count and top-k queries over many value ranges, without joining ranges to individual items.

As in a segment tree, values are bucketed into cells of 1, 16, 256 and so on consecutive integers, each aggregated
once. Any range is the union of at most 15 cells per level at either end, so a query reads a bounded number of
aggregates however many items it covers, and a hot key spreads over as many tasks as it has cells.
"""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.operators.keyed import skew_join, top_rows_per_key

_BITS_PER_LEVEL = 4
_CELL_KEYS = ["key", "level", "cell"]


def _aggregate_cells(items: DataFrame, num_levels: int, limit: int) -> DataFrame:
    """Return each non-empty cell with its item count as ``matches`` and its ``limit`` lowest items as ``best``."""

    def explode_levels(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(0, {num_levels - 1})) AS level"
        )
        return extend(exploded, cell=f"shiftright(value, level * {_BITS_PER_LEVEL})")

    cell_counts = (
        explode_levels(items.groupBy("key", "value").count())
        .groupBy(*_CELL_KEYS)
        .agg(*to_aliased_columns(matches="sum(count)"))
    )
    candidates = explode_levels(
        top_rows_per_key(items, ["key", "value"], ["item"], limit)
    )
    top_items = (
        top_rows_per_key(candidates, _CELL_KEYS, ["item"], limit)
        .groupBy(*_CELL_KEYS)
        .agg(*to_aliased_columns(best="collect_list(item)"))
    )
    return cell_counts.join(top_items, _CELL_KEYS)


def _decompose_ranges(ranges: DataFrame, num_levels: int) -> DataFrame:
    """Split each range into runs of adjacent cells, [``first``, ``end``), with one row per ``parent`` cell."""

    def cell_bounds(level: str) -> tuple[str, str]:
        """Return SQL for the half-open bounds of the cells at ``level`` that the range fully covers."""
        return (
            f"shiftright(low - 1, {level} * {_BITS_PER_LEVEL}) + 1",
            f"shiftright(high + 1, {level} * {_BITS_PER_LEVEL})",
        )

    (first, end), (first_parent, end_parent) = cell_bounds("level"), cell_bounds(
        "(level + 1)"
    )
    exploded = ranges.selectExpr(
        "*", f"explode(sequence(0, {num_levels - 1})) AS level"
    )
    runs = extend(exploded, first=first, end=end).filter("first < end")
    boundary_parents = f"array_distinct(array(shiftright(first, {_BITS_PER_LEVEL}), shiftright(end - 1, {_BITS_PER_LEVEL})))"
    # Skip fully covered parents, whose cells are already counted one level up.
    is_partly_covered = f"parent < {first_parent} OR parent >= {end_parent}"
    return runs.selectExpr("*", f"explode({boundary_parents}) AS parent").filter(
        is_partly_covered
    )


def search_ranges(
    ranges: DataFrame, items: DataFrame, limit: int, max_value: int
) -> DataFrame:
    """Count the ``items`` (key, value, item) within each of the distinct ``ranges`` (key, low, high) as ``matches``.

    Values and bounds are integers from 0 to ``max_value``, and both bounds are inclusive. ``best`` lists the
    ``limit`` lowest matching items in order. Ranges without a match are omitted.
    """
    num_levels = (max_value + 1).bit_length() // _BITS_PER_LEVEL + 1
    cells = extend(
        _aggregate_cells(items, num_levels, limit),
        parent=f"shiftright(cell, {_BITS_PER_LEVEL})",
    )
    matched_cells = skew_join(
        _decompose_ranges(ranges, num_levels), cells, ["key", "level", "parent"]
    ).filter("cell >= first AND cell < end")
    aggregated = matched_cells.groupBy("key", "low", "high").agg(
        *to_aliased_columns(matches="sum(matches)", best="flatten(collect_list(best))")
    )
    return project(
        aggregated,
        "key",
        "low",
        "high",
        "matches",
        best=f"slice(sort_array(best), 1, {limit})",
    )
