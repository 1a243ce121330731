"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the input columns. An empty input produces an empty output. See the individual operators for how null texts,
null ids and duplicate rows are handled.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.llm.corpus import read_table, read_tokenizer
from deedworks.llm.decontamination import drop_contaminated
from deedworks.llm.language import HAS_LETTER, fit_language_model, filter_by_language
from deedworks.llm.near_duplicates import drop_near_duplicates
from deedworks.llm.packing import pack_documents
from deedworks.llm.secret_scan import ScanLedger, redact_secrets
from deedworks.llm.support.staging import steps
from deedworks.sources.files import new_scratch_path
from deedworks.sources.scratch import keep

# Set this to a persistent directory to make secret scanning incremental: later runs skip texts already scanned.
SECRET_LEDGER_CONF_KEY = "spark.deedworks.secretLedger"

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no learned language with probability above 0.5.

    If no usable row has a ``lang`` label, there is no training data: log a warning and keep all texts with a letter.
    """
    model = fit_language_model(docs)
    if model.within:
        return filter_by_language(docs, model)
    logger.warning(
        "No document has both a lang and a text, so none is dropped for its language."
    )
    return docs.filter(HAS_LETTER)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars`` if the column exists."""
    redacted = redact_secrets(
        docs,
        ScanLedger(
            spark,
            spark.conf.get(SECRET_LEDGER_CONF_KEY, None)
            or new_scratch_path(spark, "ledger"),
        ),
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids and a checksum, into 4096-token sequences."""
    return pack_documents(docs, read_tokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet on shared storage."""
    *initial_stages, (_, final_cleaning_stage), (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with steps(spark) as staging:
        for _, cleaning_stage in initial_stages:
            docs = staging.keep(cleaning_stage(spark, docs, sf_dir))
        cleaned = keep(final_cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, cleaned, sf_dir)
