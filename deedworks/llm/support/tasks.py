"""Helpers for running vectorised Python over texts in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import deedworks
from deedworks.llm.support.arrays import slice_by_budget
from deedworks.sources.files import create_file, new_scratch_path

# A task holds several off-heap batches at once, so Spark's default of 64 MB costs hundreds of MB per executor.
BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Temporary arrays take roughly a dozen times the text size, so Arrow batches are split into chunks of this size.
CHUNK_BYTES = 2**19
# Per-row overhead, since some temporary arrays scale with the row count.
_ROW_BYTES = 256

_prepared_app_ids: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(deedworks.__file__).parent
    with _prepare_lock:
        if sc.applicationId in _prepared_app_ids or not package_dir.is_dir():
            return
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        create_file(
            spark,
            path := f"{new_scratch_path(spark, 'library')}.zip",
            buffer.getvalue(),
        )
        sc.addPyFile(path)
        _prepared_app_ids.add(sc.applicationId)


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` that are small enough to process at once."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, CHUNK_BYTES
    )


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    columns: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``function`` to each chunk of rows. It must return a dict matching the DDL schema ``columns``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(function(batch[chunk]), arrow_schema)

    return rows.mapInArrow(process_batches, columns)


def make_text_udf(
    spark: SparkSession, function: Callable[..., dict], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per text, with the DDL ``schema``.

    ``function`` receives a chunk of texts as bytes, followed by any other columns, and returns a dict of the fields.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = (
            function(utf8(texts[chunk]), *(column[chunk] for column in extra_columns))
            for chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so Spark does not duplicate the call in every filter and projection that uses a field.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()
