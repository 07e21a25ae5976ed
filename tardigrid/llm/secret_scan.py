"""Incremental secret scanning of every version of every file, deduplicated by content.

A *blob* is a text, addressed by its SHA-256. The ledger records which rule versions have been
applied to each blob, and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger: new content with all rules, and existing content with new or changed rules.
Findings are then joined back to every location containing the blob. The ledger stores only offsets,
never the secrets themselves.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.folders import Folder
from tardigrid.llm.corpus import documents, sanitize_text
from tardigrid.llm.secret_rules import BASE_RULES, DEFAULT_RULES, SecretRule
from tardigrid.llm.tasks import Columns, derive_columns
from tardigrid.operators.lookup import BROADCAST_ROWS, salted_join
from tardigrid.scratch import materialize, resolve_output_path
from tardigrid.sinks.tables import BatchLog

_ENTRY_SCHEMA = (
    "rules array<string>, hits array<struct<rule: string, start: int, end: int>>"
)


class SecretLedger:
    """A scan ledger stored in ``folder`` (default: scratch space). Supports one writer at a time.

    A run with new results commits one folder by a single rename, so a failed run adds nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._folder = Folder(spark, resolve_output_path(spark, folder))
        self._rules = {rule.version: rule for rule in rules}
        self.entries = BatchLog(self._folder, f"blob binary, {_ENTRY_SCHEMA}")

    def scan(
        self,
        versions: DataFrame,
        location_cols: Sequence[str],
        ingest_batch: Column | None = None,
    ) -> DataFrame:
        """Return ``location_cols``, ``blob`` and ``findings`` for each row of ``versions``.

        ``location_cols`` identify where a ``text`` is stored, e.g. by path and commit. Findings have
        ``kind``, ``start`` and ``end``, and are sorted by start, then rule order. Null text is
        treated as empty and has no findings. Rows with null or duplicate locations are preserved.
        Empty input returns an empty result and leaves the ledger unchanged.

        ``ingest_batch`` identifies rows ingested together, e.g. by file or date, and may be null.
        It does not affect the result, but limits the text shuffle to batches with pending scans.
        """
        hashed = versions.select(
            F.struct(*location_cols).alias("location"),
            F.pmod(F.xxhash64(F.lit(ingest_batch)), F.lit(BROADCAST_ROWS)).alias(
                "delivery"
            ),
            F.xxhash64(*location_cols).alias("place"),
            F.unhex(F.sha2(sanitize_text(), 256)).alias("blob"),
            sanitize_text().alias("text"),
        )
        blob_locations = materialize(hashed.drop("text"))
        self._catch_up(blob_locations, hashed.drop("location"))
        joined = salted_join(blob_locations, self._findings(), ["blob"], "left")
        findings = F.coalesce("findings", F.array()).alias("findings")
        return joined.select(
            "location.*", F.lower(F.hex("blob")).alias("blob"), findings
        )

    def _catch_up(self, blob_locations: DataFrame, contents: DataFrame) -> None:
        """Scan and record pending (blob, rule version) pairs, reading one location per blob."""
        rules = self._rules
        applied_rules = (
            self.entries.read()
            .groupBy("blob")
            .agg(_collect_flattened("rules").alias("seen"))
        )
        missing_rules = F.array_except(
            F.lit(list(rules)), F.coalesce("seen", F.array())
        )
        pending = materialize(
            blob_locations.groupBy("blob")
            .agg(F.min(F.struct("delivery", "place")).alias("holder"))
            .join(applied_rules, "blob", "left")
            .select("blob", "holder.*", missing_rules.alias("rules"))
            .filter(F.size("rules") > 0)
        )
        if pending.isEmpty():
            return

        def scan_texts(texts: pa.Array, rule_versions: pa.Array) -> Columns:
            hits = [
                [
                    (version, *span)
                    for version in versions
                    for span in rules[version].spans(text)
                ]
                for text, versions in zip(texts.to_pylist(), rule_versions.to_pylist())
            ]
            return {"rules": rule_versions, "hits": hits}

        # Ingest batches are hash-bucketed to fit the broadcast limit. Batches that collide are
        # selected together.
        pending_batches = F.broadcast(pending.select("delivery").distinct())
        candidates = contents.join(pending_batches, "delivery", "left_semi")
        pending_texts = candidates.join(pending, ["blob", "delivery", "place"]).drop(
            "delivery", "place"
        )
        scanned = derive_columns(
            pending_texts, ["text", "rules"], scan_texts, _ENTRY_SCHEMA
        ).dropDuplicates(["blob"])
        batch_id = max(map(int, self._folder.partitions("batch_id")), default=-1) + 1
        self.entries.append(scanned, batch_id)

    def _findings(self) -> DataFrame:
        """Return the findings of the current rules for each blob with recorded hits."""
        versions = F.lit(list(self._rules))
        kinds = F.lit([rule.kind for rule in self._rules.values()])

        def with_rule_index(hit: Column) -> Column:
            rule_index = (
                F.array_position(versions, hit["rule"]).cast("int").alias("number")
            )
            return F.struct(
                hit["start"].alias("start"), rule_index, hit["end"].alias("end")
            )

        def to_finding(hit: Column) -> Column:
            kind = F.element_at(kinds, hit["number"]).alias("kind")
            return F.struct(kind, hit["start"].alias("start"), hit["end"].alias("end"))

        current_hits = F.filter(
            F.transform("hits", with_rule_index), lambda hit: hit["number"] > 0
        )
        return (
            self.entries.read()
            .filter(F.size("hits") > 0)
            .groupBy("blob")
            .agg(_collect_flattened("hits").alias("hits"))
            .select(
                "blob",
                F.transform(F.sort_array(current_hits), to_finding).alias("findings"),
            )
        )


def _collect_flattened(column: str) -> Column:
    """Concatenate arrays across a blob's entries. A blob has at most one entry per rule change."""
    return F.flatten(F.collect_list(column))


def secret_spans_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the secrets in every document. Reruns with the same ``output`` ledger are incremental."""

    def filter_findings(*rules: SecretRule) -> Column:
        return F.filter(
            "findings",
            lambda finding: finding["kind"].isin([rule.kind for rule in rules]),
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    file_path = F.col("_metadata.file_path")
    scanned = SecretLedger(spark, output).scan(
        documents(spark, data_dir), ["doc_id"], file_path
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(rule)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(format_spans(filter_findings(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
