"""Incremental secret scanning using only built-in Spark functions.

Each file version is a blob, content-addressed by the SHA-256 of its text. A ledger records the rule versions each
blob has been scanned with and their findings. A run scans only the (blob, rule version) pairs missing from the ledger,
once per blob regardless of how many paths and revisions contain it, then joins the findings back to all of them. The
ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworks.functions.expressions import extend, literal, to_aliased_columns, project
from deedworks.llm.secret_rules import RULES, SecretRule
from deedworks.llm.support.staging import steps
from deedworks.operators.keyed import first_row_per_key
from deedworks.sources.files import exists
from deedworks.sources.scratch import keep

REDACTION = "[REDACTED]"
# Up to this many pending blobs (about 10 MB of ids), a broadcast semi-join avoids shuffling already scanned texts.
MAX_BROADCAST_BLOBS = 100_000

_BLOB_ID_EXPR = "unhex(sha2(coalesce(text, ''), 256))"
# Rule versions and all their findings are stored in one row, so an interrupted run cannot leave a partial entry.
_LEDGER_SCHEMA = "blob_id binary, versions array<string>, findings array<struct<start: int, end: int, version: string>>"


def _string_array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _let_binding_sql(value: str, name: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating it once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_sums_sql(array_expr: str) -> str:
    """Build SQL for an array's prefix sums by recursive doubling. Appending in a fold would take quadratic time."""
    add_shifted_expr = "transform(sums, (total, place) -> total + coalesce(get(sums, place - shiftleft(1, step)), 0))"
    steps_expr = "sequence(0, CAST(log2(size(terms)) AS INT))"
    return _let_binding_sql(
        array_expr,
        "terms",
        f"aggregate({steps_expr}, terms, (sums, step) -> {add_shifted_expr})",
    )


def _findings_sql(rule: SecretRule) -> str:
    """Build SQL for the rule's findings in ``text``. Offsets are derived from the lengths of the matches and gaps."""
    pattern = literal(rule.pattern)
    ends_expr = _prefix_sums_sql(
        f"zip_with(split(text, {pattern}), hits, (gap, hit) -> length(gap) + length(hit))"
    )
    finding_expr = f"named_struct('start', ends[n] - length(hits[n]), 'end', ends[n], 'version', {literal(rule.version)})"
    values_expr = f"regexp_extract_all(text, {pattern}, {rule.value_group})"
    valid_findings_expr = f"array_compact(transform({values_expr}, (value, n) -> IF(length(value) >= {rule.min_length}, {finding_expr}, NULL)))"
    result_expr = f"IF(size(hits) = 0, array(), {_let_binding_sql(ends_expr, 'ends', valid_findings_expr)})"
    return _let_binding_sql(
        f"regexp_extract_all(text, {pattern}, 0)", "hits", result_expr
    )


@dataclass(frozen=True)
class ScanLedger:
    """An append-only Parquet table of scanned blobs in ``folder``, read and updated using the current ``rules``."""

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    @property
    def _versions(self) -> str:
        return _string_array_sql([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob_id``, the applied rule ``versions`` and their ``findings``."""
        paths = [self.folder] if exists(self.spark, self.folder) else []
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def update(self, files: DataFrame) -> dict[str, int]:
        """Scan the new (blob, rule version) pairs in ``files.text`` and return the ``blobs`` and ``pairs`` counts."""
        applied_versions = (
            self.entries()
            .groupBy("blob_id")
            .agg(*to_aliased_columns(applied="flatten(collect_list(versions))"))
        )
        blobs = (
            project(files, blob_id=_BLOB_ID_EXPR)
            .distinct()
            .join(applied_versions, "blob_id", "left")
        )
        pending_mask_expr = f"transform({self._versions}, version -> array_contains(applied, version) IS NOT TRUE)"
        with steps(self.spark) as staging:
            pending, metrics = staging.keep_with(
                project(blobs, "blob_id", due=pending_mask_expr).filter(
                    "array_contains(due, true)"
                ),
                blobs="count(*)",
                pairs="coalesce(sum(size(array_remove(due, false))), 0)",
            )
            if metrics["blobs"]:
                texts = project(files, blob_id=_BLOB_ID_EXPR, text="coalesce(text, '')")
                if metrics["blobs"] <= MAX_BROADCAST_BLOBS:
                    texts = texts.join(
                        F.broadcast(pending.select("blob_id")), "blob_id", "left_semi"
                    )
                # Each task shuffles at most one copy of a blob, so heavily duplicated blobs do not cause skew.
                unique_texts = first_row_per_key(texts, ["blob_id"], ["blob_id"])
                self._scan(unique_texts.join(pending, "blob_id")).write.mode(
                    "append"
                ).parquet(self.folder)
        return metrics

    def _scan(self, blobs: DataFrame) -> DataFrame:
        rule_exprs = ", ".join(
            f"IF(due[{i}], {_findings_sql(rule)}, array())"
            for i, rule in enumerate(self.rules)
        )
        versions_expr = f"filter({self._versions}, (version, n) -> due[n])"
        return project(
            blobs,
            "blob_id",
            versions=versions_expr,
            findings=f"flatten(array({rule_exprs}))",
        )

    def findings(self) -> DataFrame:
        """Return the blobs with findings under the current rules, with ``secrets`` sorted by start and then by rule."""
        all_findings = self.entries().selectExpr("blob_id", "inline(findings)")
        current_findings = extend(
            all_findings, rule=f"CAST(array_position({self._versions}, version) AS INT)"
        ).filter("rule > 0")
        kind_expr = f"element_at({_string_array_sql([rule.kind for rule in self.rules])}, found.rule)"
        secret_expr = (
            f"named_struct('kind', {kind_expr}, 'start', found.start, 'end', found.end)"
        )
        sorted_expr = "sort_array(collect_set(struct(start, rule, `end`)))"
        return current_findings.groupBy("blob_id").agg(
            *to_aliased_columns(
                secrets=f"transform({sorted_expr}, found -> {secret_expr})"
            )
        )


def _scan_files(files: DataFrame, ledger: ScanLedger, fields: str) -> DataFrame:
    """Update the ledger and return each row's ``fields`` as a ``file`` struct, with its ``blob_id`` and ``secrets``."""
    ledger.update(files)
    keyed_files = project(files, file=f"struct({fields})", blob_id=_BLOB_ID_EXPR)
    return extend(
        keyed_files.join(keep(ledger.findings()), "blob_id", "left"),
        secrets="coalesce(secrets, array())",
    )


def find_secrets(files: DataFrame, ledger: ScanLedger) -> DataFrame:
    """Update the ledger and return every row with ``blob_id`` and ``secrets`` in place of ``text``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Texts are not truncated, and null
    is treated as an empty string. Other columns, such as path and revision, pass through and may be null or duplicated.
    Existing ``blob_id`` and ``secrets`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    file_struct = (
        F.col("file")
        .withField("blob_id", F.expr("lower(hex(blob_id))"))
        .withField("secrets", F.col("secrets"))
    )
    return (
        _scan_files(files, ledger, "* EXCEPT (text)")
        .select(file_struct.alias("file"))
        .select("file.*")
    )


def redact_secrets(
    files: DataFrame, ledger: ScanLedger, replacement: str = REDACTION
) -> DataFrame:
    """Replace every secret in ``text``, merging overlapping or adjacent secrets into a single replacement.

    Texts without secrets, including nulls, and all other columns are unchanged.
    """
    scanned = extend(
        _scan_files(files, ledger, "*"),
        ends="concat(array(0), sort_array(secrets.end))",
        starts="concat(secrets.start, array(length(file.text)))",
    )
    # With starts and ends sorted independently, there is text to keep wherever a start exceeds the previous end.
    gap_expr = "substring(file.text, ends[n] + 1, start - ends[n])"
    gaps_expr = f"transform(starts, (start, n) -> IF(start > ends[n] OR n IN (0, size(secrets)), {gap_expr}, NULL))"
    redacted_text = F.expr(
        f"IF(size(secrets) = 0, file.text, array_join({gaps_expr}, {literal(replacement)}))"
    )
    return scanned.select(
        F.col("file").withField("text", redacted_text).alias("file")
    ).select("file.*")
