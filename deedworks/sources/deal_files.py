"""Read and write deal files: UTF-8 CSV of any size with a header and LF or CRLF endings. Fields round-trip exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import literal, project
from deedworks.schema import DEAL_FEED, FEED_FIELDS
from deedworks.sources.csv_records import read_csv

# Holds the raw record if it has the wrong number of fields, invalid quoting or an unparseable row_seq or file_date.
MALFORMED = "malformed_record"
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_deal_files(feed_df: DataFrame, folder: str, *partition_by: str) -> None:
    """Append the feed rows to ``folder`` as deal files, partitioned by the ``partition_by`` columns."""
    writer = feed_df.selectExpr(*DEAL_FEED.columns, *partition_by).write.partitionBy(
        *partition_by
    )
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, mode="append"
    )


def read_deal_files(
    spark: SparkSession, paths: str | Sequence[str], keep_malformed: bool = False
) -> DataFrame:
    """Read deal files from a folder or a list of paths. Only empty fields are read as null.

    A malformed record fails the read unless ``keep_malformed`` is set, which returns it in ``MALFORMED``.
    """
    casts = {
        name: f"try_cast({name} AS {DEAL_FEED[name].type})"
        for name in ("row_seq", "file_date")
    }
    cast_failed = " OR ".join(
        f"({name} IS NOT NULL AND {expr} IS NULL)" for name, expr in casts.items()
    )
    is_malformed = (
        f"is_broken OR field_count < {len(DEAL_FEED.columns)} OR {cast_failed}"
    )
    columns = casts | {field: field for field in FEED_FIELDS}
    if keep_malformed:
        columns[MALFORMED] = f"IF({is_malformed}, record, NULL)"
    else:
        columns["row_seq"] = (
            f"IF({is_malformed}, raise_error('MALFORMED record: ' || record), {casts['row_seq']})"
        )
    return project(read_csv(spark, paths, DEAL_FEED.columns, exact=True), **columns)


def stream_deal_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each new file in ``folder``, oldest first. Read each batch with ``read_deal_files``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .load(folder)
        .select("path")
    )


def to_feed_rows(records_df: DataFrame, file_date: date) -> DataFrame:
    """Convert ``read_csv`` records to feed rows. Only ``is_broken`` marks a record malformed; too few fields do not."""
    metadata_exprs = ("record_no AS row_seq", f"{literal(file_date)} AS file_date")
    return project(
        records_df,
        *metadata_exprs,
        *FEED_FIELDS,
        **{MALFORMED: "IF(is_broken, record, NULL)"},
    )


def read_unnumbered_files(
    spark: SparkSession, folder: str, file_date: date
) -> DataFrame:
    """Read spreadsheet exports that have the feed's text fields, in any order, but no ``row_seq``.

    Rows are numbered by file name and then by position within the file, without a shuffle.
    """
    return to_feed_rows(read_csv(spark, folder, FEED_FIELDS), file_date)
