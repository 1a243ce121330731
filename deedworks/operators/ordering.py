"""Skew-tolerant window operations that avoid sending a whole key, or a whole table, to one task.

A standard window puts all rows of a key into one partition. Here rows are range-partitioned by key *and*
sort order, which splits a hot key across consecutive, normally sized partitions called slices. Windows run
within each slice, and a small table carries each slice's result over to the later slices of the same key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, to_aliased_columns, project
from deedworks.sources.scratch import StagingArea, checkpoint_with

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# A key that spans several slices is always the last key in each of its earlier slices.
_PRECEDING_SLICES_WINDOW = f"PARTITION BY _key ORDER BY _slice {_PRECEDING_FRAME}"
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


@dataclass(frozen=True)
class Ordered:
    """Sorted rows. ``_slice`` is a row's slice id, and ``_rank`` increases with the sort order across all slices."""

    rows: DataFrame
    keys: Sequence[str]
    seen: dict
    dealt: bool = False

    @property
    def slices(self) -> int:
        """The number of slices. Adaptive query execution coalesces a small input into one."""
        return self.seen["_last_slice"] + 1

    @property
    def _key(self) -> str:
        return f"struct({', '.join(self.keys)})"

    @property
    def _inside(self) -> str:
        return f"PARTITION BY _slice, {', '.join(self.keys)}"

    def _by_slice(self) -> DataFrame:
        """Repartition to one slice per task if needed, since a checkpoint loses the partitioning metadata."""
        return (
            self.rows.repartitionById(self.slices, "_slice")
            if self.slices > 1 and not self.dealt
            else self.rows
        )

    def _at_edge(self, agg_func: str, value: str) -> str:
        """Build a per-slice aggregate: the ``max`` of ``value`` for its last key, or the ``min`` for its first."""
        return f"{agg_func}(named_struct('key', {self._key}, 'value', {value})).value"

    def _with_carry(
        self, rows: DataFrame, slice_aggs: dict[str, str], carry_exprs: dict[str, str]
    ) -> DataFrame:
        """Add ``_carry`` to the rows of each slice's first and last key; no other key can span slices.

        :param slice_aggs: aggregates over each slice.
        :param carry_exprs: window expressions over those aggregates, for the slices that begin or end with a ``_key``.
        """
        slice_stats = self.rows.groupBy("_slice").agg(
            *to_aliased_columns(
                _first=f"min({self._key})", _last=f"max({self._key})", **slice_aggs
            )
        )
        boundary_keys = slice_stats.selectExpr(
            "*", "explode(array_distinct(array(_first, _last))) AS _key"
        )
        carry = project(
            project(boundary_keys, "_slice", "_key", **carry_exprs), _carry="struct(*)"
        )
        # At most two rows per slice are broadcast, regardless of the data size.
        return rows.join(
            F.broadcast(carry),
            F.expr(f"_slice = _carry._slice AND {self._key} = _carry._key"),
            "left",
        )

    def with_earlier_max(self, **values: str) -> "Ordered":
        """Add the running maximum of each value over the key's preceding rows, or null if there are none.

        With a struct that starts with ``_rank``, this returns the previous row's value, like ``lag``.
        """
        preceding_window = f"OVER ({self._inside} ORDER BY _rank {_PRECEDING_FRAME})"
        rows = extend(
            self._by_slice(),
            **{
                name: f"max({value}) {preceding_window}"
                for name, value in values.items()
            },
        )
        if self.slices > 1:
            rows = self._with_carry(
                rows,
                {name: self._at_edge("max", value) for name, value in values.items()},
                {
                    name: f"max({name}) OVER ({_PRECEDING_SLICES_WINDOW})"
                    for name in values
                },
            )
            rows = extend(
                rows, **{name: f"greatest({name}, _carry.{name})" for name in values}
            ).drop("_carry")
        return replace(self, rows=rows, dealt=True)

    def with_positions(self) -> "Ordered":
        """Add each row's 1-based ``position`` within its key, and the key's ``group_size``."""
        rows = extend(
            self._by_slice(),
            position=f"CAST(row_number() OVER ({self._inside} ORDER BY _rank) AS BIGINT)",
            group_size=f"count(*) OVER ({self._inside})",
        )
        if self.slices > 1:
            rows = self._with_carry(
                rows,
                {
                    "first_size": f"1 - {self._at_edge('min', '-_rank')} - min(_rank)",
                    "last_size": f"1 + {self._at_edge('max', '-_rank')} + max(_rank)",
                },
                {
                    "earlier": f"sum(last_size) OVER ({_PRECEDING_SLICES_WINDOW})",
                    "total": "sum(IF(_key = _last, last_size, first_size)) OVER (PARTITION BY _key)",
                },
            )
            rows = extend(
                rows,
                position="position + coalesce(_carry.earlier, 0)",
                group_size="coalesce(_carry.total, group_size)",
            ).drop("_carry")
        return replace(self, rows=rows, dealt=True)

    def with_numbers(self, output_col: str, offset: int = 0) -> "Ordered":
        """Add consecutive row numbers across all keys, starting at ``offset + 1``."""
        slice_sizes = (
            dict(self.rows.groupBy("_slice").count().collect())
            if self.slices > 1
            else {}
        )
        slice_starts = accumulate(
            (slice_sizes.get(index, 0) for index in range(self.slices - 1)),
            initial=offset + 1,
        )
        start_expr = (
            f"array({', '.join(f'{start}L' for start in slice_starts)})[_slice]"
        )
        return replace(
            self,
            rows=extend(
                self.rows, **{output_col: f"{start_expr} + (_rank & {_POSITION_MASK})"}
            ),
        )

    def result(self) -> DataFrame:
        """Return the rows without the internal ``_slice`` and ``_rank`` columns."""
        return self.rows.drop("_slice", "_rank")


def sort_into_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stage: StagingArea | None = None,
    /,
    **aggregates: str,
) -> Ordered:
    """Sort by the ``keys`` columns and then by the ``order`` expressions, ascending with nulls first.

    Slice boundaries come from sampling, so the result is checkpointed: every later step, and every
    retried task, sees the same slices. Global ``aggregates`` are computed in the same pass and exposed as ``seen``.
    Prefer passing a ``stage`` when several steps each read only part of the rows.
    """
    sort_cols = [F.expr(expression) for expression in (*keys, *order)]
    sliced = project(
        rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        "*",
        _slice="spark_partition_id()",
        _rank="monotonically_increasing_id()",
    )
    materialise = stage.keep_with if stage else checkpoint_with
    sliced, metrics = materialise(
        sliced, _last_slice="coalesce(max(_slice), 0)", **aggregates
    )
    return Ordered(sliced, keys, metrics)


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at ``offset + 1`` and computed in parallel."""
    return sort_into_slices(rows, [], order).with_numbers(output_col, offset).result()


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: str, tiebreaker: str, output_col: str
) -> DataFrame:
    """Add SQL ``RANK`` per key by the ascending expression ``order``. ``tiebreaker`` lets a large tie span slices."""
    positioned = sort_into_slices(rows, keys, [order, tiebreaker]).with_positions()
    # The maximum over the preceding rows is the first row of the most recent run of equal values.
    positioned = positioned.with_earlier_max(
        _run=f"named_struct('value', {order}, 'start', -position)"
    )
    rank_expr = (
        f"IF(_run IS NOT NULL AND _run.value <=> ({order}), -_run.start, position)"
    )
    return extend(positioned.result(), **{output_col: rank_expr}).drop(
        "position", "group_size", "_run"
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, tiebreaker: str, output_col: str
) -> DataFrame:
    """Return the median of each key's non-null values, averaging the middle two for even counts."""
    positioned = (
        sort_into_slices(rows.filter(f"{value} IS NOT NULL"), keys, [value, tiebreaker])
        .with_positions()
        .result()
    )
    middle_rows = positioned.filter("2 * position - group_size BETWEEN 0 AND 2")
    return middle_rows.groupBy(*keys).agg(
        *to_aliased_columns(**{output_col: f"CAST(avg({value}) AS DOUBLE)"})
    )
