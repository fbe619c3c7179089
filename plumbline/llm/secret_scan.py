"""Find secrets in every version of every file, scanning each distinct text once per rule version.

A *blob* is a text identified by its SHA-256. The *ledger* is a Parquet table that records which
rule versions each blob was scanned with and what they found. It stores offsets, never the secrets.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.columns import carried, let, text_or_empty
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime import storage
from plumbline.runtime.scratch import materialize, scratch_path
from plumbline.runtime.session import apply_default_settings

_CHUNK_CHARACTERS = 512
_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<rule_version:string,start:long,end:long>>"
)


@dataclass(frozen=True)
class Rule:
    """A Java regex that must not match the empty string. Matches are leftmost and don't overlap.

    A match is a finding when its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that editing the rule triggers a rescan of every blob."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,128}+:[^\s/@]{1,256}+@"),
)


class ScanLedger:
    """A table of completed scans in the directory ``location``, which need not exist yet.

    The table is append-only and each row is a complete result for one blob, so an interrupted run
    or concurrent runs cost at most a repeated scan.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = apply_default_settings(spark)
        self._location = location

    def entries(self) -> DataFrame:
        """Return one row per blob and run: the ``rule_versions`` applied and their ``findings``."""
        if not storage.list_names(self._spark, self._location):
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._location)

    def update(self, versions: DataFrame, rules: Sequence[Rule], path: str) -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
        hashed_df = versions.select(
            _blob_id(), F.xxhash64(path).alias("holder"), text_or_empty().alias("text")
        )
        pending_df = materialize(self._due(hashed_df, rules), "due-blobs")
        if pending_df.isEmpty():
            return
        # Read each blob from one path. Its hash in the join key avoids skew from common blobs.
        blobs = hashed_df.join(pending_df, ["blob_id", "holder"]).dropDuplicates(
            ["blob_id", "holder"]
        )
        _scan_blobs(blobs, rules).write.mode("append").parquet(self._location)

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``secrets`` of each blob flagged by ``rules``, sorted by start, then rule."""
        versions = F.lit([r.version for r in rules])
        kinds = F.lit([r.kind for r in rules])
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))

        def label_span(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"].cast("int")).alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        return (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .withColumn("rule", F.array_position(versions, F.col("rule_version")))
            .filter("rule > 0")
            .groupBy("blob_id")
            .agg(F.transform(sorted_spans, label_span).alias("secrets"))
        )

    def _due(self, hashed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        blobs = hashed_df.groupBy("blob_id").agg(F.min("holder").alias("holder"))
        applied = F.flatten(F.collect_set("rule_versions")).alias("applied")
        required = F.lit([rule.version for rule in rules])
        missing = F.coalesce(F.array_except(required, "applied"), required)
        return (
            blobs.join(
                self.entries().groupBy("blob_id").agg(applied), "blob_id", "left"
            )
            .select("blob_id", "holder", missing.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )


def scan(
    versions: DataFrame,
    ledger: str | None = None,
    rules: Sequence[Rule] = RULES,
    path: str = "doc_id",
) -> DataFrame:
    """Add a ``secrets`` column with each secret's kind, start and exclusive end, in code points.

    ``versions`` has a ``text`` for each version of each ``path``. Scans already recorded at
    ``ledger`` are skipped; if it is omitted, a new ledger is created in the checkpoint directory.

    Null text is treated as empty and has no secrets. Texts are never truncated. Paths may be null
    or duplicated, and every row gets its blob's findings. Findings of different rules may overlap;
    those with the same start follow the order of ``rules``. Empty input returns an empty result.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    spark = versions.sparkSession
    scan_ledger = ScanLedger(spark, ledger or scratch_path(spark, "secret-ledger"))
    scan_ledger.update(versions, rules, path)
    hashed_df = versions.select(_blob_id(), carried(versions, "secrets"))
    return skew_safe_join(hashed_df, scan_ledger.findings(rules), ["blob_id"]).select(
        "carried.*", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redacted(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each group of adjacent or overlapping secrets with a single ``placeholder``."""

    def extract_gaps(chunks: Column) -> Column:
        # With starts and ends sorted independently, a gap exists exactly where an end precedes the
        # next start. The gaps before the first secret and after the last count even when empty.
        return F.zip_with(
            F.array_prepend(F.sort_array(secrets["end"]).cast("array<int>"), -1),
            F.array_append(secrets["start"].cast("array<int>"), F.length(text) + 1),
            lambda end, start: F.when(
                end < start, extract_substring(chunks, end, start)
            ),
        )

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        first, last = (
            F.floor(offset / _CHUNK_CHARACTERS).cast("int") for offset in (start, end)
        )
        chunk_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return F.substr(chunk_text, start % _CHUNK_CHARACTERS + 1, end - start)

    # Spark scans from the start of a string to find an offset, so slice short chunks instead.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0)
    redacted_text = F.array_join(let(chunks, extract_gaps), placeholder)
    return F.when(F.size(secrets) > 0, redacted_text).otherwise(text)


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ledger rows. End offsets are per-rule running sums of skipped and matched lengths."""
    matches_per_rule = [
        F.when(
            F.array_contains("rule_versions", rule.version),
            _matches(F.col("text"), rule),
        )
        for rule in dict.fromkeys(rules)
    ]
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select(
            "blob_id",
            "rule_versions",
            F.flatten(F.array_compact(F.array(*matches_per_rule))).alias("all"),
        )
        .select(
            "blob_id",
            "rule_versions",
            F.posexplode_outer("all").alias("number", "match"),
        )
        .select("blob_id", "rule_versions", "number", "match.*")
        .withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(match_window))
        .groupBy("blob_id", "rule_versions")
        .agg(F.collect_list(F.when(F.col("passes"), finding)).alias("findings"))
    )


def _matches(text: Column, rule: Rule) -> Column:
    """Return each match's length and the length of the gap before it, or null if none match."""

    def build_match_structs(matches: Column) -> Column:
        parts = F.arrays_zip(
            matches.alias("match"),
            F.slice(F.split(text, rule.pattern), 1, F.size(matches)).alias("before"),
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("value"),
        )
        return F.transform(
            parts,
            lambda part: F.struct(
                F.lit(rule.version).alias("rule_version"),
                F.length(part["before"]).alias("skipped"),
                F.length(part["match"]).alias("length"),
                (F.length(part["value"]) >= rule.min_length).alias("passes"),
            ),
        )

    all_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return let(
        all_matches,
        lambda matches: F.when(F.size(matches) > 0, build_match_structs(matches)),
    )
