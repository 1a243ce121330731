"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedworks.schema import Field
from deedworks.sources.tables import DECLARED_TABLES

# A complete sale record. All people and addresses in the tests are fictional.
VALID_FEED_ROW = {
    "transaction_id": "TX-1",
    "transaction_type": "sale",
    "mls_listing_number": "ML1",
    "property_type": "Condo",
    "listing_office_name": "Zelvora Estates Osk",
    "listing_office_address": "1 quay Osk NY 13001",
    "listing_agent_name": "Ada Lister",
    "listing_agent_email": "ada@agents.example",
    "listing_agent_commission_rate": "4",
    "client_buyer_info": "Bo Buyer | Chef | Budget 400K-600K | Two cats",
    "client_contact_details": "Bo Buyer: bo@clients.example | (100) 555-0100",
    "client_seller_info": "Sy Seller",
    "property_address_full": "7 Elm Rd #2B Port Osk NY 13001",
    "bed_bath_info": "2BR/1.5BA",
    "list_price": "500000",
    "status_current": "ACTIVE",
    "listing_date": "2025-01-10",
    "offer_amount": "480000",
}


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case concurrently, as jobs on tiny tables mostly wait. ``result()`` re-raises a case's error."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def _to_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce_value(value, column):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(column.type)
            else value
        )

    records = [
        {
            column.name: coerce_value(value, column)
            for value, column in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow, which avoids starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def _default_value(column: Field):
    if not column.required:
        return None
    defaults_by_type = {
        "string": "x",
        "date": date(2025, 1, 1),
        "timestamp_ntz": datetime(2025, 1, 1),
    }
    return column.values[0] if column.values else defaults_by_type.get(column.type, 1)


def _fill_defaults(name: str, rows: Iterable[dict]) -> list[tuple]:
    table = DECLARED_TABLES[name]
    defaults = {column.name: _default_value(column) for column in table.fields} | (
        VALID_FEED_ROW if name == "deal_feed" else {}
    )
    return [
        tuple((defaults | {table.id: row_id} | row).values())
        for row_id, row in enumerate(rows, 1)
    ]


def table_frame(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame for a declared table. Ids start at 1, and other required columns get placeholder defaults."""
    return create_frame(spark, _fill_defaults(name, rows), DECLARED_TABLES[name].ddl)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write an export folder, filling in defaults as ``table_frame`` does. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, table in DECLARED_TABLES.items():
        pq.write_table(
            _to_arrow_table(_fill_defaults(name, tables.get(name, [])), table.ddl),
            folder / f"{name}.parquet",
        )
    return str(folder)


def overlay_tables(folder: Path, *layers: str | Path) -> str:
    """Create an export folder that symlinks each table from the last of ``layers`` that contains it."""
    folder.mkdir()
    for name, path in {
        path.name: path for layer in layers for path in Path(layer).glob("*.parquet")
    }.items():
        (folder / name).symlink_to(path)
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given expressions or, by default, all columns."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, for order-independent comparison."""

    def sort_key(value):
        if isinstance(value, list | tuple | dict):
            return True, repr(value)
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in filter(query.__contains__, DECLARED_TABLES):
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        rows = conn.execute(query).fetchall()
        return [column[0] for column in conn.description], sort_rows(rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, with a small tolerance for doubles."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in expected_row
        )
