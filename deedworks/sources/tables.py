"""Access the brokerage's tables by export name, from either an export folder or a store."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import extend, months_before, to_aliased_columns
from deedworks.schema import (
    DEAL_FEED,
    EXPORT_NAMES,
    EXPORTS,
    NESTED_COMMISSION_TYPES,
    PROPERTY_FEATURES,
    REPORTING_DATE_COLUMNS,
    STATUS_UPDATES,
    TABLES,
    Table,
)
from deedworks.sources.files import (
    exists,
    get_modification_time,
    get_size_bytes,
    resolve_target,
)
from deedworks.sources.store import Snapshot, Store

DECLARED_TABLES = EXPORTS | {table.name: table for table in (DEAL_FEED, STATUS_UPDATES)}

# Child rows that loads add to listings and deals are unbounded, so they are never nested, even in an export folder.
FLAT_TABLES = (PROPERTY_FEATURES.name, "property_media", "documents")

_MODEL_NAMES = {export_name: name for name, export_name in EXPORT_NAMES.items()}


class Tables(ABC):
    """The interface through which jobs read their input tables."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its export schema."""

    @abstractmethod
    def as_stored(self) -> list[tuple[Table, DataFrame]]:
        """Return each business table's definition and its rows in the stored schema."""

    @abstractmethod
    def flat(self, name: str) -> DataFrame | None:
        """Read one of the ``FLAT_TABLES``, or return ``None`` if it does not exist."""

    @abstractmethod
    def edition(self, name: str) -> str:
        """Return a version fingerprint that changes whenever the table does."""

    def _from_month(self, name: str, month: date) -> DataFrame:
        """Read the rows with a reporting date in ``month`` or later. Earlier rows may also be included."""
        return self[name]

    def recent(self, name: str, as_of: date, months: int) -> DataFrame:
        """Read the rows dated ``months`` months before ``as_of`` or later. A store prunes earlier partitions."""
        year, month_index = divmod(12 * as_of.year + as_of.month - 1 - months, 12)
        df = self._from_month(name, date(year, month_index + 1, 1))
        return df.filter(
            f"{REPORTING_DATE_COLUMNS[_MODEL_NAMES[name]]} >= {months_before(as_of, months)}"
        )

    def listing_features(self, featureless: bool = False) -> DataFrame:
        """Return one row per listing and feature, nested or flat. ``featureless`` keeps listings with none, as nulls."""
        listings_df = self["listings"]
        flat_df = self.flat(PROPERTY_FEATURES.name)
        if flat_df is None:
            return listings_df.selectExpr(
                "* EXCEPT (features)",
                f"inline{'_outer' if featureless else ''}(features)",
            )
        exploded_df = listings_df.filter("features IS NOT NULL").selectExpr(
            "property_id", "inline(features)"
        )
        features_df = exploded_df.unionByName(flat_df.select(*exploded_df.columns))
        return listings_df.drop("features").join(
            features_df, "property_id", "left" if featureless else "inner"
        )


# Input type for steps that only look up tables by export name.
TableSource = Tables | Mapping[str, DataFrame]


class ExportFolder(Tables):
    """A folder with one ``<name>.parquet`` per table, read with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(DECLARED_TABLES[name].ddl).parquet(
            self._path(name)
        )

    def as_stored(self) -> list[tuple[Table, DataFrame]]:
        return [(table, self[name]) for name, table in EXPORTS.items()]

    def flat(self, name: str) -> DataFrame | None:
        path = self._path(name)
        if not exists(self.spark, path):
            return None
        # The folder may hold an unrelated dataset with the same name, such as a text corpus called documents.
        df = self.spark.read.parquet(path)
        return df if df.columns == TABLES[name].columns else None

    def edition(self, name: str) -> str:
        path = self._path(name)
        return f"{path} {get_modification_time(self.spark, path)} {get_size_bytes(self.spark, path)}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table that does not exist yet, and return a DataFrame that reads the written files."""
        df.write.parquet(self._path(name))
        return self.spark.read.schema(df.schema).parquet(self._path(name))

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )


class StoreTables(Tables):
    """A view of a normalised store in the export schema, except that features are always flat rather than nested.

    Spark eliminates the joins for nested columns that are not selected.
    """

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    def _stored_name(self, name: str) -> str:
        return name if name in self.snapshot else _MODEL_NAMES[name]

    def _parent(self, name: str, since: date | None) -> DataFrame:
        df = self.snapshot.read(self._stored_name(name), since)
        if name == "listings":
            types_df = self.snapshot["property_types"].selectExpr(
                "type_id AS property_type_id", "type_name"
            )
            types_df = types_df.groupBy("property_type_id").agg(
                *to_aliased_columns(type_name="min(type_name)")
            )
            null_features = f"CAST(NULL AS {EXPORTS[name]['features'].type})"
            df = extend(
                df.join(types_df, "property_type_id", "left"), features=null_features
            )
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self._from_month(name, None)

    def edition(self, name: str) -> str:
        return f"{self.snapshot.store.root} {self.snapshot.version}"

    def _from_month(self, name: str, month: date | None) -> DataFrame:
        nested_columns = {
            "client_accounts": (
                "client_roles",
                {"roles": "collect_list(struct(role_type, is_active))"},
            ),
            "deals": (
                "commissions",
                {"commission": f"min(struct({', '.join(NESTED_COMMISSION_TYPES)}))"},
            ),
        }
        table = EXPORTS[name]
        df = self._parent(name, month)
        if name in nested_columns:
            child_name, aggs = nested_columns[name]
            df = df.join(
                self.snapshot[child_name]
                .groupBy(table.id)
                .agg(*to_aliased_columns(**aggs)),
                table.id,
                "left",
            )
        return df.selectExpr(*table.columns)

    def as_stored(self) -> list[tuple[Table, DataFrame]]:
        definitions = (
            (TABLES.get(_MODEL_NAMES.get(name, name)), name)
            for name in self.snapshot.tables
        )
        return [(table, self.snapshot[name]) for table, name in definitions if table]

    def flat(self, name: str) -> DataFrame | None:
        return self.snapshot[name] if name in self.snapshot else None


def open_tables(spark: SparkSession, data_dir: str | Snapshot) -> Tables:
    """Open the tables in ``data_dir``: an export folder, a loaded or published store, or a store snapshot."""
    snapshot = (
        data_dir
        if isinstance(data_dir, Snapshot)
        else Store(spark, str(data_dir)).snapshot()
    )
    return StoreTables(snapshot) if snapshot.version else ExportFolder(spark, data_dir)


def output_folder(spark: SparkSession, target: str | None) -> ExportFolder:
    """Return the export folder that a job writes to."""
    return ExportFolder(spark, resolve_target(spark, target))
