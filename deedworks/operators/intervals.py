"""Time range aggregation, range joins and overlap detection without a per-key cross join."""

from datetime import date

from pyspark.sql import DataFrame

from deedworks.functions.expressions import literal, to_aliased_columns, project
from deedworks.operators.ordering import sort_into_slices

PERIOD_DAYS = 32
# Periods further than this from the reference date are clamped, so that a range with an extreme end date does not
# explode into thousands of rows. That only coarsens the join key; no match is lost.
PERIODS_EACH_WAY = 128


def sum_over_ranges(ranges: DataFrame, values: DataFrame) -> DataFrame:
    """Sum the ``values`` (key, day, value) within each of that key's ``ranges`` (id, key, first_day, last_day).

    A range's total is the running total on its last day minus that on the day before its first. The cost
    grows with ranges plus values, not with their product, and a key's window holds one row per calendar
    day even for a hot key. Returns ``id`` and ``total``; ranges that end before they start are dropped.
    """
    boundaries = ranges.filter("first_day <= last_day").selectExpr(
        "id",
        "key",
        "stack(2, last_day, true, date_sub(first_day, 1), false) AS (day, is_end)",
    )
    daily_totals = (
        values.select("key", "day", "value")
        .unionByName(boundaries.selectExpr("key", "day", "0 AS value"))
        .groupBy("key", "day")
        .agg(*to_aliased_columns(value="sum(value)"))
    )
    running_totals = project(
        daily_totals,
        "key",
        "day",
        running="sum(value) OVER (PARTITION BY key ORDER BY day)",
    )
    return (
        boundaries.join(running_totals, ["key", "day"])
        .groupBy("id")
        .agg(*to_aliased_columns(total="sum(IF(is_end, running, -running))"))
    )


def join_days_to_ranges(
    df: DataFrame, ranges: DataFrame, key: str, reference_date: date
) -> DataFrame:
    """Join each row to the ranges of its ``key`` that contain its ``day``, ``first_day`` and ``last_day`` inclusive.

    Dates are binned into periods that become part of the join key. That spreads a hot key over many
    tasks and compares a row only with the ranges that overlap its period.
    """

    def period_expr(day: str) -> str:
        unclamped = f"floor(datediff({day}, {literal(reference_date)}) / {PERIOD_DAYS})"
        return f"greatest(-{PERIODS_EACH_WAY}, least({PERIODS_EACH_WAY}, {unclamped}))"

    binned_ranges = ranges.filter("first_day <= last_day").selectExpr(
        "*",
        f"explode(sequence({period_expr('first_day')}, {period_expr('last_day')})) AS _period",
    )
    joined = project(df, "*", _period=period_expr("day")).join(
        binned_ranges, [key, "_period"]
    )
    return joined.filter("day BETWEEN first_day AND last_day").drop("_period")


def find_overlaps(intervals: DataFrame) -> DataFrame:
    """Return the ``intervals`` (id, key, start, end) that start before an earlier interval of their key ends.

    An interval overlaps an earlier one if and only if it overlaps the one that ends last, so a running maximum
    replaces a self-join. Adds that interval's ``earlier_id`` and the ``overlap_end``. Empty intervals are ignored.
    """
    ordered = sort_into_slices(
        intervals.filter("start < end"), ["key"], ["start", "id"]
    ).with_earlier_max(longest="struct(end, id)")
    overlapping = ordered.result().filter("start < longest.end")
    return project(
        overlapping,
        "* EXCEPT (longest)",
        earlier_id="longest.id",
        overlap_end="least(end, longest.end)",
    )
