"""Readers for the inputs of the text operators: tables in a data folder and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from deedworks.concurrency import repartition_to_cores
from deedworks.sources.files import read_text

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioned so that expensive work uses all cores even for a single file."""
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON from any file system Spark supports. Defaults to a local file in ``TOKENIZER_DIR``."""
    return read_text(
        spark,
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}",
    )
