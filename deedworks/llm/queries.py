"""Queries that run each text operator with its production settings on a full table in a data directory.

Most results are compact reports that replace long values with digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.concurrency import repartition_to_cores
from deedworks.functions.expressions import extend, is_in, project
from deedworks.llm.clustering import KMeansConfig, cluster_vectors
from deedworks.llm.corpus import read_documents, read_table, read_tokenizer
from deedworks.llm.decontamination import find_contamination
from deedworks.llm.language import fit_language_model, identify_languages
from deedworks.llm.license_scan import find_licenses
from deedworks.llm.license_templates import KEY_PHRASES, TEMPLATES
from deedworks.llm.main_text import extract_main_text
from deedworks.llm.near_duplicates import find_near_duplicates
from deedworks.llm.packing import chunk_documents, estimate_group_count, pack_chunks
from deedworks.llm.passages import remove_duplicate_passages
from deedworks.llm.periodic_runs import find_runs
from deedworks.llm.quality import fit_quality_model, score_quality
from deedworks.llm.secret_rules import GENERIC_RULES
from deedworks.llm.secret_scan import ScanLedger, find_secrets
from deedworks.llm.sharding import assign_shards, compute_shard
from deedworks.sources.files import resolve_target

# This 20% of the documents is excluded from all training and used to measure how well the models generalise.
IS_HOLDOUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, true)"
TOXIC, POOR, GOOD = range(3)
GRADE_EXPR = f"CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {POOR} WHEN toxic = 0 AND quality = 1 THEN {GOOD} END"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    return remove_duplicate_passages(read_documents(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's expected grade (toxic < poor < good) and whether to keep it."""
    ratings = project(
        read_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}"),
        "doc_id",
        grade=GRADE_EXPR,
    )
    docs = read_table(spark, data_dir, "documents")
    return extend(
        score_quality(docs, fit_quality_model(docs, ratings), GOOD), held_out=IS_HOLDOUT
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ``benchmark`` 13-grams, and report the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return project(
        contamination,
        *("doc_id", "n_words", "n_hit"),
        n_items="CAST(size(item_ids) AS BIGINT)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% similarity of five-word shingles, and flag the one to keep per group."""
    return find_near_duplicates(read_documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot by key, and report the shard it would get if one shard were added."""
    docs = project(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        content="CAST(coalesce(text, '') AS BINARY)",
    )
    doc_stats = project(
        docs,
        "doc_id",
        size="length(content) + 1L",
        text_crc32="crc32(content)",
        law="'key'",
    )
    return assign_shards(doc_stats, shards).withColumn(
        "grown_shard", compute_shard("doc_id", shards + 1)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the secrets in each document. The counts and digest cover the generic rules; ``spans`` covers all rules.

    Reuse the same ``ledger`` directory across runs to scan only new texts. Without one, every run is a full scan.
    """

    def format_spans_sql(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_secrets_expr = f"filter(secrets, s -> {is_in('s.kind', kinds)})"
    return project(
        find_secrets(docs, ScanLedger(spark, resolve_target(spark, ledger))),
        "doc_id",
        **{
            f"n_{kind}": f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT)"
            for kind in kinds
        },
        base_sha256=f"sha2({format_spans_sql(generic_secrets_expr)}, 256)",
        spans=format_spans_sql("secrets"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences in each document. The ``base`` columns cover key phrases; the others cover all templates."""

    def format_labels_sql(spans_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_expr}.label)), ',')"

    key_phrases_expr = f"filter(licenses, span -> {is_in('span.template', map(TEMPLATES.index, KEY_PHRASES))})"
    return project(
        extend(
            find_licenses(read_table(spark, data_dir, "documents")),
            base=key_phrases_expr,
        ),
        *("doc_id", "n_words"),
        n_base="CAST(size(base) AS BIGINT)",
        first_word="CAST(array_min(base.start) AS BIGINT)",
        last_word="CAST(array_max(base.start) AS BIGINT)",
        base_labels=format_labels_sql("base"),
        labels=format_labels_sql("licenses"),
        score="coalesce(array_max(licenses.similarity), 0D)",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {IS_HOLDOUT}"))
    )
    return project(
        predictions, "doc_id", held_out=IS_HOLDOUT, lang_pred="lang_pred", score="score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token id checksum."""
    docs = read_documents(spark, data_dir)
    chunks = chunk_documents(docs, read_tokenizer(spark, tokenizer))
    chunk_checksums = project(
        chunks,
        "doc_id",
        "start",
        "length",
        ids_crc32="crc32(ids)",
        doc_tokens="doc_tokens",
    )
    return pack_chunks(chunk_checksums, estimate_group_count(docs))


def embedding_clusters(
    spark: SparkSession, data_dir: str, plan: KMeansConfig = KMeansConfig(dimensions=64)
) -> DataFrame:
    """Run k-means (k=8 by default) on ``embeddings`` and return clusters, squared distances and inertia totals."""
    result = cluster_vectors(read_table(spark, data_dir, "embeddings"), plan)
    # The window and the broadcast only handle one row per cluster. Sums that overflow 64 bits become null.
    clusters = project(
        result.centroids,
        "cluster",
        cluster_inertia="try_cast(inertia AS BIGINT)",
        inertia="try_cast(sum(inertia) OVER () AS BIGINT)",
        centroid_sha256="sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256)",
    )
    return result.assignments.join(F.broadcast(clusters), "cluster").selectExpr(
        "vec_id", "* EXCEPT (vec_id)"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each row in ``pages``, removing markup and boilerplate."""
    return extract_main_text(repartition_to_cores(read_table(spark, data_dir, "pages")))


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word sequences that repeat four or more times in a row, and collapse each run to one occurrence."""
    return find_runs(read_documents(spark, data_dir))
