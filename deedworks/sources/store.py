"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet supports neither MERGE nor transactions, so every write goes to a new folder, and a small JSON
commit file, written last, lists the folders that make up each table. Readers use the latest commit: they
never see a partial load, and an interrupted job leaves only unreferenced files. No file is ever
overwritten or deleted. A store supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedworks.concurrency import map_concurrently
from deedworks.functions.expressions import extend, is_in
from deedworks.operators.keyed import first_row_per_key, replace_rows
from deedworks.operators.sieve import BloomFilter
from deedworks.sources import files
from deedworks.sources.layout import PLAIN_LAYOUT, Layout
from deedworks.sources.scratch import StagingArea, observe_metrics

# Compact once there are this many small folders of similar size. A folder is small below SMALL_BYTES per bucket.
COMPACTION_THRESHOLD = 8
SMALL_BYTES = 32 * 2**20
# Spark auto-broadcasts the keys of patches up to about this size. Above it, a Bloom filter avoids a full table shuffle.
SIFTED_FROM_BYTES = 8 * 2**20
# Every read broadcasts a table's tombstoned keys. Above this count, their rows are removed from the files instead.
MAX_RETIRED_KEYS = 1_000_000

# Write sequence number stored with every row. For each key, the row with the highest value is the current one.
_WRITTEN_COLUMN = "_written"
_MIN_ROW_BYTES = 16


@dataclass(frozen=True)
class DataFolder:
    """The output of one write. A patch holds full rows that replace others by key. Reads skip ``dropped`` files."""

    name: str
    size: int
    is_patch: bool
    dropped: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class TombstoneFolder:
    """A folder of ``count`` deleted values of ``column``. Matching rows stay in the data files, but reads skip them."""

    folder: str
    column: str
    count: int


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, layout and data folders. ``key`` is the merge key for its patches."""

    schema: dict
    layout: Layout
    folders: list[DataFolder] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    retired: TombstoneFolder | None = None

    @classmethod
    def from_json(cls, table: dict) -> "TableFiles":
        """Deserialise a table's metadata from a commit."""
        folders = [DataFolder(**folder) for folder in table["folders"]]
        tombstones = table.get("retired")
        return cls(
            table["schema"],
            Layout(**table["layout"]),
            folders,
            table["key"],
            tombstones and TombstoneFolder(**tombstones),
        )

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [column["name"] for column in self.schema["fields"]]

    @property
    def size(self) -> int:
        """The total size of all data folders in bytes."""
        return sum(folder.size for folder in self.folders)

    def of_kind(self, is_patch: bool) -> list[DataFolder]:
        """Return the patch folders if ``is_patch`` is true, otherwise the base folders."""
        return [folder for folder in self.folders if folder.is_patch == is_patch]

    @property
    def is_much_patched(self) -> bool:
        """Whether the patches are too large to broadcast or exceed 10% of the table size."""
        return sum(patch.size for patch in self.of_kind(is_patch=True)) > min(
            SIFTED_FROM_BYTES, self.size / 10
        )

    def due_for_merging(self, is_patch: bool) -> list[DataFolder]:
        """Return the small folders to compact, if any, to keep the folder count low as batches accumulate.

        A folder is excluded if it is larger than the other candidates combined. Each compaction therefore at least
        doubles the size of a row's folder, so the row is rewritten only a few times before it reaches a large one.
        """
        candidates = [
            folder
            for folder in self.of_kind(is_patch)
            if folder.size < SMALL_BYTES * self.layout.buckets
        ]
        candidates.sort(key=lambda folder: folder.size)
        while candidates and candidates[-1].size > sum(
            folder.size for folder in candidates[:-1]
        ):
            candidates.pop()
        return candidates if len(candidates) >= COMPACTION_THRESHOLD else []


@dataclass
class Snapshot:
    """The store as of one commit. ``notes`` holds the state writers need to resume, such as the last assigned ids.

    A table is read from its materialised copy in ``copies`` if that copy was built from exactly the same files.
    """

    store: "Store"
    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    copies: Mapping[str, tuple[TableFiles, DataFrame]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table's current rows. If it is partitioned by month, months before ``since`` may be pruned."""
        table = self.tables[name]
        cached_table, cached_df = self.copies.get(name, (None, None))
        if cached_table == table:
            return cached_df
        base_df = self._unretired(name, self._scan(name, table.of_kind(is_patch=False)))
        base_df = (
            table.layout.from_month(base_df, since) if since else base_df
        ).selectExpr(*table.columns)
        if patches := table.of_kind(is_patch=True):
            patch_df = self._unretired(name, self._scan(name, patches))
            patch_df = self._newest(name, patch_df) if len(patches) > 1 else patch_df
            patch_df = patch_df.selectExpr(*table.columns)
            patch_bytes = sum(patch.size for patch in patches)
            if patch_bytes <= SIFTED_FROM_BYTES:
                return replace_rows(base_df, patch_df, table.key)
            bloom_filter = BloomFilter(
                self._scan(name, patches), table.key, patch_bytes // _MIN_ROW_BYTES
            )
            return replace_rows(
                bloom_filter.possible(base_df), patch_df, table.key
            ).union(bloom_filter.ruled_out(base_df))
        return base_df

    def with_copies(self, stage: StagingArea, names: Iterable[str]) -> "Snapshot":
        """Return this snapshot with the heavily patched tables in ``names`` staged, so patches are applied once."""
        to_stage = [
            name
            for name in names
            if name in self
            and name not in self.copies
            and self.tables[name].is_much_patched
        ]
        copies = map_concurrently(
            stage.spark,
            lambda name: (self.tables[name], stage.keep(self[name])),
            to_stage,
        )
        return replace(self, copies={**self.copies, **copies})

    def rows_for(self, name: str, keys: DataFrame) -> DataFrame:
        """Look up the rows that match the single-column ``keys`` DataFrame without shuffling the table.

        ``keys`` is evaluated twice. Upserts must not change the lookup column.
        """
        table = self.tables[name]
        matched_df = table.layout.matching(
            self._scan(name, table.folders), keys, table.size
        )
        return self._newest(name, self._unretired(name, matched_df)).selectExpr(
            *table.columns
        )

    def new_rows(self, name: str) -> DataFrame:
        """Return only the rows appended or upserted in this version."""
        table = self.tables[name]
        version_folders = [
            folder
            for folder in table.folders
            if folder.name.startswith(f"v{self.version}-")
        ]
        new_df = self._scan(name, version_folders).filter(
            f"{_WRITTEN_COLUMN} >= {2 * self.version}"
        )
        return self._unretired(name, new_df).selectExpr(*table.columns)

    def _retired_keys(self, name: str) -> DataFrame:
        table, store = self.tables[name], self.store
        schema = StructType([StructType.fromJson(table.schema)[table.retired.column]])
        return PLAIN_LAYOUT.read(
            store.spark, f"{store.root}/{name}", schema, [table.retired.folder]
        )

    def _unretired(self, name: str, rows: DataFrame) -> DataFrame:
        tombstones = self.tables[name].retired
        return (
            rows.join(
                F.broadcast(self._retired_keys(name)), tombstones.column, "left_anti"
            )
            if tombstones
            else rows
        )

    def _newest(self, name: str, rows: DataFrame) -> DataFrame:
        table = self.tables[name]
        return (
            first_row_per_key(rows, table.key, [f"{_WRITTEN_COLUMN} DESC"])
            if table.of_kind(is_patch=True)
            else rows
        )

    def _scan(self, name: str, folders: list[DataFolder]) -> DataFrame:
        table, store = self.tables[name], self.store
        schema = StructType.fromJson(table.schema).add(_WRITTEN_COLUMN, "long")
        df = table.layout.read(
            store.spark,
            f"{store.root}/{name}",
            schema,
            [folder.name for folder in folders],
        )
        dropped_files = [file for folder in folders for file in folder.dropped]
        return (
            df.filter(f"NOT {is_in(table.layout.file, dropped_files)}")
            if dropped_files
            else df
        )

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view for use in ``spark.sql``."""
        for name in self.tables:
            self[name].createOrReplaceTempView(prefix + name)


class DraftVersion(Snapshot):
    """The uncommitted next version. Each table may be written by one thread and read by others."""

    def declare(
        self, name: str, columns: str | StructType, layout: Layout = PLAIN_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            schema = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            self.tables[name] = TableFiles(
                schema.jsonValue(), layout.sized_for(self.store.spark)
            )

    def overwrite(
        self, name: str, rows: DataFrame, layout: Layout = PLAIN_LAYOUT
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        self.tables[name] = TableFiles(
            rows.schema.jsonValue(), layout.sized_for(self.store.spark)
        )
        return self.append(name, rows)["rows"]

    def append(self, name: str, rows: DataFrame, /, **aggregates: str) -> dict:
        """Append rows and return their metrics: the row count as ``rows``, plus the requested ``aggregates``.

        If the table also receives upserts, the appended keys must be new.
        """
        self.declare(name, rows.schema)
        return self._add(name, rows, False, aggregates)

    def upsert(
        self, name: str, rows: DataFrame, /, key: list[str], **aggregates: str
    ) -> dict:
        """Upsert rows, which must be unique by ``key``; return metrics like ``append``. Call once per table and draft."""
        self.declare(name, rows.schema)
        self.tables[name] = replace(self.tables[name], key=key)
        return self._add(name, rows, bool(self.tables[name].folders), aggregates)

    def delete(self, name: str, keys: DataFrame) -> int:
        """Delete the rows that match ``keys``, including superseded versions, by rewriting only the affected files.

        Keys are matched as in ``rows_for``. Returns the number of base rows deleted; patch rows are not counted.
        """
        table, (column,) = self.tables[name], keys.columns
        scan_df = extend(
            self._scan(name, table.folders),
            _file=table.layout.file,
            _size="_metadata.file_size",
        )
        scan_df = self._unretired(
            name, table.layout.matching(scan_df, keys, table.size)
        )
        matches = defaultdict(list)
        for match in scan_df.groupBy("_file", "_size").count().collect():
            matches[match["_file"].partition("/")[0]].append(match)

        def drop_matched_files(folder: DataFolder) -> DataFolder:
            size = folder.size - sum(match["_size"] for match in matches[folder.name])
            return replace(
                folder,
                size=size,
                dropped=[
                    *folder.dropped,
                    *(match["_file"] for match in matches[folder.name]),
                ],
            )

        folders = [
            folder for folder in map(drop_matched_files, table.folders) if folder.size
        ]
        for is_patch in (False, True):
            affected_folders = [
                folder for folder in table.of_kind(is_patch) if matches[folder.name]
            ]
            if affected_files := [
                match["_file"]
                for folder in affected_folders
                for match in matches[folder.name]
            ]:
                affected_df = self._scan(name, affected_folders).filter(
                    is_in(table.layout.file, affected_files)
                )
                folders += self._write(
                    name, affected_df.join(keys, column, "left_anti"), is_patch
                )[0]
        self.tables[name] = replace(table, folders=folders)
        return sum(
            match["count"]
            for folder in table.of_kind(is_patch=False)
            for match in matches[folder.name]
        )

    def retire(self, name: str, keys: DataFrame) -> int:
        """Like ``delete``, but write only tombstones, which readers filter on. The keys must never be reused.

        Scattered keys touch every file, so deleting them in each batch would rewrite the whole table every time. The
        rows are purged at the next compaction, or all at once when the tombstone count exceeds ``MAX_RETIRED_KEYS``.
        """
        table, (column,) = self.tables[name], keys.columns
        if table.retired and table.retired.column != column:
            return self.delete(name, keys)
        deleted = table.layout.matching(
            self._scan(name, table.of_kind(is_patch=False)), keys, table.size
        )
        deleted = self._unretired(name, deleted).count()

        keys = keys.select(
            F.col(column).cast(StructType.fromJson(table.schema)[column].dataType)
        )
        keys = keys.union(self._retired_keys(name)) if table.retired else keys
        folder = self._new_folder()
        tombstones_df, observation = observe_metrics(
            keys.hint("rebalance"), keys="count(*)"
        )
        self.store.write_folder(f"{name}/{folder}", tombstones_df, PLAIN_LAYOUT)
        self.tables[name] = replace(
            table, retired=TombstoneFolder(folder, column, observation.get["keys"])
        )
        if self.tables[name].retired.count > MAX_RETIRED_KEYS:
            self.tables[name] = replace(table, retired=None)
            self.delete(name, keys)
        return deleted

    def _new_folder(self) -> str:
        return f"v{self.version}-{uuid4().hex[:12]}"

    def _write(
        self, name: str, rows: DataFrame, is_patch: bool, /, **aggregates: str
    ) -> tuple[list[DataFolder], dict]:
        """Write a data folder. Return it in a list, which is empty if no rows were written, and the metrics."""
        table = self.tables[name]
        folder = self._new_folder()
        # Readers need all patches regardless of month, so partitioning them by month would only create more files.
        output_df = table.layout.deal(
            rows.selectExpr(*table.columns, _WRITTEN_COLUMN), by_month=not is_patch
        )
        output_df, observation = observe_metrics(
            output_df, rows="count(*)", **aggregates
        )
        self.store.write_folder(f"{name}/{folder}", output_df, table.layout)
        metrics = observation.get
        size = files.get_size_bytes(
            self.store.spark, f"{self.store.root}/{name}/{folder}"
        )
        return [DataFolder(folder, size, is_patch)] if metrics["rows"] else [], metrics

    def _add(
        self, name: str, rows: DataFrame, is_patch: bool, aggregates: dict[str, str]
    ) -> dict:
        versioned_df = extend(
            rows, **{_WRITTEN_COLUMN: f"{2 * self.version + is_patch}L"}
        )
        new_folders, metrics = self._write(name, versioned_df, is_patch, **aggregates)
        table = self.tables[name] = replace(
            self.tables[name], folders=self.tables[name].folders + new_folders
        )
        if to_compact := table.due_for_merging(is_patch):
            rows = (
                self._newest(name, self._scan(name, to_compact))
                if is_patch
                else self._scan(name, to_compact)
            )
            compacted, _ = self._write(
                name,
                rows.hint("rebalance") if table.layout == PLAIN_LAYOUT else rows,
                is_patch,
            )
            self.tables[name] = replace(
                table,
                folders=[f for f in table.folders if f not in to_compact] + compacted,
            )
        return metrics

    def commit(self, entry: dict | None = None) -> Snapshot:
        """Atomically make all writes visible to readers. ``entry`` is recorded for ``Store.history``."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        content = json.dumps(
            {
                "version": self.version,
                "entry": entry,
                "notes": self.notes,
                "tables": tables,
            }
        )
        files.create_text_file(
            self.store.spark, self.store.commit_path(self.version), content
        )
        return Snapshot(self.store, self.version, self.tables, self.notes)


class Store:
    """The versioned tables under ``root``. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_store/commits"

    def commit_path(self, version: int) -> str:
        """Return the path of a version's commit file."""
        return f"{self._commits}/{version:010d}.json"

    def write_folder(self, folder: str, rows: DataFrame, layout: Layout) -> None:
        """Write one new data folder."""
        layout.write(rows, f"{self.root}/{folder}")

    def latest_version(self) -> int:
        """Return the latest version, or 0 for an empty store. Versions are contiguous, allowing exponential search."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self.commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the store as of ``version``, which defaults to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        commit = json.loads(files.read_text(self.spark, self.commit_path(version)))
        tables = {
            name: TableFiles.from_json(table)
            for name, table in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["notes"])

    def draft(self) -> DraftVersion:
        """Start a draft of the next version from the latest snapshot."""
        current = self.snapshot()
        return DraftVersion(self, current.version + 1, current.tables, current.notes)

    def history(self, entry_schema: str) -> DataFrame:
        """Return one row per commit that has an entry, with its version and the entry's fields."""
        reader = self.spark.read.schema(f"version bigint, entry struct<{entry_schema}>")
        commits_df = reader.json(
            [self._commits] if self.latest_version() else [], pathGlobFilter="*.json"
        )
        return commits_df.filter("entry IS NOT NULL").selectExpr("version", "entry.*")

    def compact(self, sort_by: Mapping[str, str] | None = None) -> Snapshot:
        """Rewrite each table into one folder with all patches applied, using the session's current bucket count.

        Tables with the plain layout are sorted by their column in ``sort_by``, if any, and then by their first column.
        """
        draft = self.draft()
        for name, table in list(draft.tables.items()):
            df = draft[name]
            if table.layout == PLAIN_LAYOUT:
                sort_columns = dict.fromkeys(
                    [(sort_by or {}).get(name, df.columns[0]), df.columns[0]]
                )
                # The row hash acts as a salt, so a heavily skewed value can span several files.
                df = df.orderBy(*sort_columns, F.xxhash64(*df.columns))
            draft.overwrite(name, df, table.layout)
        return draft.commit()

    def unused_paths(self) -> list[str]:
        """List the data folders and files that the latest version does not reference, for retention cleanup."""
        tables = self.snapshot().tables
        referenced = {
            (name, folder.name): folder.dropped
            for name, table in tables.items()
            for folder in table.folders
        }
        referenced |= {
            (name, table.retired.folder): []
            for name, table in tables.items()
            if table.retired
        }
        return [
            f"{self.root}/{name}/{path}"
            for name in files.list_folders(self.spark, self.root)
            for folder in files.list_folders(self.spark, f"{self.root}/{name}")
            for path in referenced.get((name, folder), [folder])
        ]
