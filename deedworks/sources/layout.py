"""Parquet folders that are bucketed by a key and partitioned by month.

Spark only gets bucketing metadata from its catalog, so a table's folders are registered there as the partitions of
one external table. The catalog entry holds no state of its own: any application can recreate it on first use.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedworks.functions.expressions import extend, literal, is_in, project
from deedworks.operators.gaps import is_outside_gaps, widest_gaps
from deedworks.operators.keyed import prepare_skew_join
from deedworks.operators.sieve import BloomFilter
from deedworks.sources import files

# Number of buckets for a table when it is created or compacted. The default is one per core.
BUCKETS_SETTING = "spark.deedworks.buckets"
# Lookup keys for a non-bucketed column are broadcast up to this size, which fits over a million ids.
MAX_BROADCAST_KEY_BYTES = 64 * 2**20
# Minimum table size for gap pruning. Scanning a smaller table is faster than sorting the lookup keys to find gaps.
GAPS_FROM_BYTES = 256 * 2**20
# Above this many lookup keys, the minimum table size for gap pruning grows in proportion to the key count.
GAPS_KEYS = 250_000
# Maximum rows per page, the smallest unit a lookup can read from a file. Parquet's default is 20,000 rows.
PAGE_ROWS = 4096

_KEY_BYTES = 32
_FOLDER, _MONTH = "in_folder", "in_month"
_FILE_BUCKET_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1))"

_registered_tables: set[tuple[str, ...]] = set()
_registration_lock = Lock()


@dataclass(frozen=True)
class Layout:
    """A table's file layout: bucketed by ``bucket_by`` and partitioned by the month of the ``month_of`` date column."""

    bucket_by: str | None = None
    month_of: str | None = None
    buckets: int = 1

    @property
    def file(self) -> str:
        """SQL expression for a scanned row's source file path, starting at its data folder."""
        return (
            f"substring_index(_metadata.file_path, '/', {-3 if self.month_of else -2})"
        )

    def _bucket_of(self, column: str) -> str:
        return f"pmod(hash({column}), {self.buckets})"

    def sized_for(self, spark: SparkSession) -> "Layout":
        """Return this layout with the session's configured bucket count."""
        num_buckets = int(
            spark.conf.get(BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        return replace(self, buckets=num_buckets) if self.bucket_by else self

    def deal(self, rows: DataFrame, by_month: bool = True) -> DataFrame:
        """Repartition rows by output file ahead of ``write``. A skewed bucket or month is split across tasks."""
        if self.month_of:
            month_expr = (
                f"coalesce(year({self.month_of}) * 100 + month({self.month_of}), 0)"
            )
            rows = extend(rows, **{_MONTH: month_expr if by_month else "0"})
        if self.bucket_by and self.month_of and by_month:
            return rows.repartition(
                self.buckets, F.expr(self._bucket_of(self.bucket_by)), _MONTH
            )
        if self.bucket_by:
            return rows.hint("rebalance", self.buckets, self.bucket_by)
        return rows.hint("rebalance", _MONTH) if self.month_of else rows

    def write(self, dealt: DataFrame, path: str) -> None:
        """Write rows already repartitioned by ``deal`` to a new folder."""
        writer = dealt.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer = writer.partitionBy(_MONTH) if self.month_of else writer
        if not self.bucket_by:
            writer.parquet(path)
            return
        spark = dealt.sparkSession
        temp_table = f"deedworks_new_{uuid4().hex}"
        writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by)
        writer.saveAsTable(temp_table, "parquet", path=files.qualify_path(spark, path))
        # The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {temp_table}")

    def read(
        self, spark: SparkSession, root: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given folders under ``root`` in one scan. The result may add partition columns to ``schema``."""
        if not (self.bucket_by or self.month_of):
            return spark.read.schema(schema).parquet(
                *(f"{root}/{folder}" for folder in folders)
            )
        table_name = self._enter(
            spark, files.qualify_path(spark, root), schema, folders
        )
        return spark.table(table_name).filter(is_in(_FOLDER, folders))

    def _enter(
        self, spark: SparkSession, root: str, schema: StructType, folders: Sequence[str]
    ) -> str:
        """Register the folders as catalog partitions if needed, and return the table name."""
        table_name = (
            "deedworks_"
            + sha256(f"{root} {self} {schema.json()}".encode()).hexdigest()[:24]
        )
        table_id = (
            spark.sparkContext.applicationId,
            spark.catalog.currentDatabase(),
            table_name,
        )
        with _registration_lock:
            if table_id not in _registered_tables:
                key = self.bucket_by
                spark.sql(f"""
                    CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    PARTITIONED BY ({_FOLDER} string {f", {_MONTH} int" if self.month_of else ""})
                    {f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS" if key else ""}
                    LOCATION {literal(root)}""")
            new_folders = [
                folder
                for folder in folders
                if (*table_id, folder) not in _registered_tables
            ]
            if partition_clauses := " ".join(
                self._partitions(spark, root, folder) for folder in new_folders
            ):
                spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
                )
            _registered_tables.update(
                [table_id, *((*table_id, folder) for folder in new_folders)]
            )
        return table_name

    def _partitions(self, spark: SparkSession, root: str, folder: str) -> str:
        folder_spec = f"{_FOLDER} = {literal(folder)}"
        path = f"{root}/{folder}"
        if not self.month_of:
            return f"PARTITION ({folder_spec}) LOCATION {literal(path)}"
        months = files.list_folders(spark, path)
        return " ".join(
            f"PARTITION ({folder_spec}, {month}) LOCATION {literal(f'{path}/{month}')}"
            for month in months
        )

    def from_month(self, scan_df: DataFrame, day: date) -> DataFrame:
        """Prune partitions earlier than the month of ``day``."""
        return (
            scan_df.filter(f"{_MONTH} >= {day.year * 100 + day.month}")
            if self.month_of
            else scan_df
        )

    def matching(
        self, scan_df: DataFrame, keys: DataFrame, table_bytes: int
    ) -> DataFrame:
        """Semi-join the scanned rows with the single-column ``keys`` DataFrame. Null keys never match.

        On the bucketing column, only the buckets that contain the keys are read and the keys are repartitioned to
        match, so stored rows are never shuffled. On other columns, broadcasting the keys also avoids the shuffle; if
        they are too large for that, a Bloom filter reduces the stored rows that are shuffled. In all cases, Parquet
        skips data outside the keys' min/max range. If ``table_bytes`` is large relative to the key count, it also
        skips the widest gaps between the keys.
        """
        (column,) = keys.columns
        keys = keys.select(F.col(column).cast(scan_df.schema[column].dataType)).dropna()
        stats = project(
            keys,
            low=f"min({column})",
            high=f"max({column})",
            size=f"coalesce(sum({_KEY_BYTES} + octet_length(string({column}))), 0)",
            keys="count(*)",
            buckets=f"collect_set({self._bucket_of(column)})",
        ).first()
        scan_df = scan_df.filter(F.col(column).between(stats.low, stats.high))
        keys = keys.distinct()
        if (
            table_bytes >= GAPS_FROM_BYTES * max(1, stats["keys"] / GAPS_KEYS)
            and stats.low != stats.high
        ):
            scan_df = scan_df.filter(is_outside_gaps(F.col(column), widest_gaps(keys)))
        if column == self.bucket_by:
            scan_df = scan_df.filter(is_in(_FILE_BUCKET_EXPR, stats.buckets))
            keys = keys.repartition(self.buckets, column)
        elif stats.size <= MAX_BROADCAST_KEY_BYTES:
            keys = F.broadcast(keys)
        elif stats.size >= table_bytes:
            # The keys are at least as large as the table, so a Bloom filter would cost more than a full shuffle.
            keys = prepare_skew_join(keys)
        else:
            scan_df = BloomFilter(keys, [column], stats["keys"]).possible(scan_df)
            keys = prepare_skew_join(keys)
        return scan_df.join(keys, column, "left_semi")


PLAIN_LAYOUT = Layout()

# The normalised tables are bucketed by the lookup key that batches use. Deals and payments are partitioned by month
# because reports filter them by date.
TABLE_LAYOUTS = {
    "employees": Layout("email"),
    "clients": Layout("email"),
    "client_roles": Layout("client_id"),
    "properties": Layout("mls_number"),
    "transactions": Layout("transaction_code", month_of="closing_date"),
    "commissions": Layout("transaction_id"),
    "leases": Layout("lease_number"),
    "payments": Layout(month_of="payment_date"),
    "leads": Layout("lead_id"),
}
