"""Deduplicate, join and upsert rows by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    inline_table,
    literal,
    to_aliased_columns,
    project,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_padded(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different columns, filling the missing ones with nulls.

    Grouping such a union combines several tables by key in one shuffle of partial aggregates, whereas
    joining them would shuffle every row and could fan out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order``.

    Spark applies the limit on both sides of the shuffle, so each input partition emits at most
    ``limit`` rows per key, even for a hot key.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        project(df, "*", _place=row_number).filter(f"_place <= {limit}").drop("_place")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_rows_per_key(df, keys, order, 1)


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated table for a join on its grouping key, where the other side may be skewed.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle. An aggregated
    side would keep the partitioning of its aggregation and so prevent that; a rebalanced one does not.
    """
    return aggregated.hint("rebalance")


def skew_join(
    df: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table grouped by ``on``, allowing a hot key to be split over several tasks."""
    return df.join(prepare_skew_join(aggregated), on, how)


def regroup_after_skew_join(
    joined: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate the result of a ``skew_join`` by its join key.

    Grouping by the key itself would reuse the join's partitioning, and to preserve it Spark would leave a
    hot key in one task. Grouping by a struct of the key costs a shuffle of partial aggregates instead.
    """
    grouped = joined.groupBy(
        *to_aliased_columns(_keys=f"struct({', '.join(keys)})")
    ).agg(*to_aliased_columns(**aggregates))
    return grouped.selectExpr("_keys.*", *aggregates)


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to the distinct keys in ``keys_df``. A small key set avoids shuffling the table."""
    return table.join(keys_df.selectExpr(*keys).distinct(), list(keys), "left_semi")


def min_id_per_key(table: DataFrame, key: str, id_column: str) -> DataFrame:
    """Map each business key to its id, taking the lowest one for duplicate keys."""
    return table.groupBy(key).agg(
        *to_aliased_columns(**{id_column: f"min({id_column})"})
    )


def replace_rows(table: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``newer`` into ``table``, replacing all rows with a matching key. Key comparison is null-safe."""
    join_condition = F.expr(" AND ".join(f"old.{key} <=> new.{key}" for key in keys))
    return (
        table.alias("old")
        .join(newer.selectExpr(*keys).alias("new"), join_condition, "left_anti")
        .unionByName(newer)
    )


def update_rows(
    table: DataFrame, updates: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Overwrite the matching rows of ``table`` with the column values in ``updates``, including nulls.

    ``updates`` must have at most one row per key. Columns that the table lacks are added. With
    ``how="inner"`` only the updated rows are returned.
    """
    update_cols = [column for column in updates.columns if column != key]
    joined = table.join(
        project(updates, key, _new=f"struct({', '.join(update_cols)})"), key, how
    )
    select_exprs = {column: column for column in table.columns}
    for column in update_cols:
        select_exprs[column] = (
            f"IF(_new IS NULL, {select_exprs.get(column, 'NULL')}, _new.{column})"
        )
    return project(joined, **select_exprs)


def with_global_aggregates(
    df: DataFrame, source: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Add aggregates over all of ``source`` to every row of ``df``, using a scalar subquery."""
    totals = source.agg(F.struct(*to_aliased_columns(**aggregates)))
    return df.withColumn("_totals", totals.scalar()).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def row_counts(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and ``row_count``, including empty tables."""
    labelled = [
        project(df, **{name_column: literal(name)}, weight="1")
        for name, df in tables.items()
    ]
    zero_counts = ((name, 0) for name in tables)
    zero_counts_df = inline_table(
        labelled[0].sparkSession, zero_counts, **{name_column: "string"}, weight="int"
    )
    return (
        union_all([*labelled, zero_counts_df])
        .groupBy(name_column)
        .agg(*to_aliased_columns(row_count="sum(weight)"))
    )
