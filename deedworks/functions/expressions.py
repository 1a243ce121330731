"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Format a Python string, date, number, boolean or ``None`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def start_of_day(day: date) -> str:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def months_before(day: date, months: int) -> str:
    """Subtract calendar months from ``day``. The result is constant-folded, so filters on it can be pushed down."""
    return f"add_months({literal(day)}, {-months})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` equals one of the Python values in ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def bucketize(value: str, upper_bounds: Mapping[str, int], otherwise: str) -> str:
    """Return the first label whose exclusive upper bound is greater than ``value``, or ``otherwise``."""
    return first_matching_label(
        {label: f"{value} < {bound}" for label, bound in upper_bounds.items()},
        otherwise,
    )


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert expressions to columns aliased by their keyword, for use in ``agg`` and ``observe``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the expressions aliased by their keyword."""
    return rows.selectExpr(
        *kept,
        *(f"{expression} AS `{name}`" for name, expression in expressions.items()),
    )


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace the columns named by the keywords."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected column's expression at every reference, but not a generator's output.
    """
    struct_fields = ", ".join(f"_{name} AS {name}" for name in expressions)
    computed_df = project(
        rows,
        "*",
        **{f"_{name}": expression for name, expression in expressions.items()},
    )
    return computed_df.selectExpr("*", f"inline(array(struct({struct_fields})))").drop(
        *(f"_{name}" for name in expressions)
    )


def inline_table(
    spark: SparkSession, rows: Iterable[tuple], /, **column_types: str
) -> DataFrame:
    """Build an inline ``VALUES`` table from a few Python rows. The keywords map column names to SQL types."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS given({', '.join(column_types)})"
    )
