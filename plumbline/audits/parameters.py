"""Audit parameters for missing registry entries and duplicate names within a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.keys import (
    FILE_KEY,
    PROJECT_KEY,
    PROJECT_PARAMETER_KEY,
    SECTION_KEY,
    SNAPSHOT_FILE_KEY,
)
from plumbline.operators.elements import join_audited_files
from plumbline.operators.joins import (
    COPIES,
    BloomFilter,
    copies_if,
    join_with_copies,
    skew_safe_join,
    hint_shuffle_join,
    union_by_name,
    sum_copies,
)
from plumbline.rules import Rules

# Known origins, in order of precedence for parameter ids that have more than one.
ORIGINS = ("registered_shared", "foreign_shared", "project", "system")
NONSTANDARD_ORIGINS = ("foreign_shared", "project")
# Sentinel for a missing guid or name in the exports and the registry.
NONE = "0"
DEFINITION_COLUMNS = ["parameter_name", "from_shared", "guid"]
_ID_NAME_COLUMNS = ["parameter_id", "parameter_name"]
_MAX_BITMASK_NAMES = 32


def is_custom(rules: Rules) -> Column:
    """Return whether a row's parameter is custom rather than built-in."""
    return F.col("parameter_id") > rules.last_built_in_parameter_id


class CandidateParameterFilter:
    """Pre-filter rows to the parameters that can cause a finding, allowing false positives.

    Candidates are custom parameters and built-in ones that share a custom name in any file.
    """

    def __init__(self, definitions: DataFrame, rules: Rules) -> None:
        self._is_custom = is_custom(rules)
        name_hashes = definitions.select(
            "parameter_id", F.hash("parameter_name").alias("name_hash")
        )
        custom_hashes = (
            name_hashes.filter(self._is_custom).select("name_hash").distinct()
        )
        built_in = name_hashes.filter(~self._is_custom).distinct()
        name_collisions = built_in.join(hint_shuffle_join(custom_hashes), "name_hash")
        self._namesakes = BloomFilter(name_collisions, ["parameter_id"])

    def __call__(self, df: DataFrame) -> DataFrame:
        flagged = self._namesakes.marked(df, "is_namesake")
        return flagged.filter(self._is_custom | F.col("is_namesake")).drop(
            "is_namesake"
        )


def with_origin_rank(
    definitions: DataFrame, registry: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``origin_rank``: the definition's index in `ORIGINS`, assuming it is used, or null.

    A definition is counted once for each registry row that matches its guid.
    """
    is_named = F.coalesce(F.col("name") != NONE, F.lit(False))
    registry_counts = sum_copies(registry.select("guid", is_named.alias("registered")))
    normalized = definitions.withColumns(
        {"from_shared": F.coalesce("from_shared", F.lit(0)), COPIES: F.lit(1)}
    )
    is_registered = F.col("registered").eqNullSafe(True)
    has_no_guid = F.col("guid").eqNullSafe(NONE)
    is_shared = (F.col("from_shared") == 1) & is_custom(rules) & ~has_no_guid
    is_local = (F.col("from_shared") == 0) & has_no_guid & ~is_registered
    rank = (
        F.when(is_shared & is_registered, ORIGINS.index("registered_shared"))
        .when(is_shared, ORIGINS.index("foreign_shared"))
        .when(is_local & is_custom(rules), ORIGINS.index("project"))
        .when(is_local, ORIGINS.index("system"))
    )
    joined = join_with_copies(normalized, registry_counts, ["guid"])
    return joined.withColumn("origin_rank", rank).drop("registered")


def get_definition_variants(
    definitions: DataFrame, columns: Sequence[str] = DEFINITION_COLUMNS
) -> DataFrame:
    """Deduplicate definitions by project, parameter id and ``columns``, keeping the lowest file id.

    Files mostly agree on ``columns``, so this leaves few rows for `resolve_definitions` to sort.
    """
    return definitions.groupBy(*PROJECT_PARAMETER_KEY, *columns).agg(
        F.min("file_id").alias("file_id")
    )


def _origin(rank: Column) -> Column:
    return F.coalesce(F.get(F.lit(list(ORIGINS)), rank), F.lit("unknown"))


def usage(usage_per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Count value rows per project and parameter id, including null values."""
    return (
        join_audited_files(usage_per_file, files)
        .groupBy(*PROJECT_PARAMETER_KEY)
        .agg(F.sum("value_rows").alias("value_rows"))
    )


def origins(definitions: DataFrame, usage_counts: DataFrame) -> DataFrame:
    """Add ``value_rows`` and ``origin``, which is unknown for parameters a project never uses."""
    with_usage = skew_safe_join(
        definitions, usage_counts, PROJECT_PARAMETER_KEY
    ).fillna(0, "value_rows")
    return with_usage.withColumn(
        "origin", _origin(F.when(F.col("value_rows") > 0, F.col("origin_rank")))
    )


def resolve_definitions(
    definitions: DataFrame, columns: Sequence[str] = DEFINITION_COLUMNS
) -> DataFrame:
    """Resolve ranked definitions to one name and origin per project and parameter id.

    Each column's minimum is computed independently, so an id is attributed to the lowest file id
    that defines it but may take its name from another file.
    """
    min_exprs = (F.min(column).alias(column) for column in ("file_id", *columns))
    return (
        definitions.filter(F.col("origin_rank").isNotNull())
        .groupBy(*PROJECT_PARAMETER_KEY)
        .agg(*min_exprs, _origin(F.min("origin_rank")).alias("origin"))
    )


def dictionary(entries: DataFrame, used_parameters: DataFrame) -> DataFrame:
    """Filter the entries from `resolve_definitions` to parameters used in their project."""
    return entries.join(
        hint_shuffle_join(used_parameters), PROJECT_PARAMETER_KEY, "left_semi"
    )


def with_names(df: DataFrame, files: DataFrame, entries: DataFrame) -> DataFrame:
    """Join rows to their audited files and add the parameter's name, origin and guid.

    Project-level definitions take precedence over the row's own file. A value row implies that its
    parameter is used, so the entries from `resolve_definitions` suffice without counting usage.
    """
    names = entries.select(*PROJECT_PARAMETER_KEY, "parameter_name", "origin", "guid")
    return join_audited_files(df, files).join(
        hint_shuffle_join(names), PROJECT_PARAMETER_KEY, "left"
    )


def tally_with_names(df: DataFrame, files: DataFrame, entries: DataFrame) -> DataFrame:
    """Add parameter names to the stored rows of a few parameters and count identical rows.

    Equivalent to `sum_copies` over `with_names`, without origin and guid. Projects mostly map the
    same ids to the same names, so the most frequent (id, name) pairs are attached to each file as a
    bitmask. One shuffle then covers the file join, name lookup and aggregation. Only rows whose id
    has a rarer name in any project are shuffled again, to join their project's ``entries``.
    """
    named_entries = entries.dropna(subset=_ID_NAME_COLUMNS)
    pair_counts = (
        named_entries.groupBy(*_ID_NAME_COLUMNS)
        .count()
        .orderBy(F.desc("count"), *_ID_NAME_COLUMNS)
    )
    top_pairs = [
        (F.col("parameter_id") == parameter_id, name, 1 << index)
        for index, (parameter_id, name, _) in enumerate(
            pair_counts.take(_MAX_BITMASK_NAMES)
        )
    ]
    name_col = F.col("parameter_name")
    bitmask = F.col("namings")
    bits = (F.when(has_id & (name_col == name), bit) for has_id, name, bit in top_pairs)
    names = (
        F.when(has_id & (bitmask.bitwiseAND(bit) != 0), name)
        for has_id, name, bit in top_pairs
    )
    named_entries = named_entries.withColumn(
        "bit", F.coalesce(*bits, F.lit(0).cast("bigint"))
    )
    project_bitmasks = named_entries.groupBy(*PROJECT_KEY).agg(
        F.bit_or("bit").alias("namings")
    )
    file_bitmasks = skew_safe_join(
        files.select(*FILE_KEY), project_bitmasks, PROJECT_KEY
    )

    rare_id_filter = BloomFilter(named_entries.filter("bit = 0"), ["parameter_id"])
    flagged = rare_id_filter.marked(df, "is_rare")
    common = flagged.filter("not is_rare").join(file_bitmasks, "file_id")
    common = common.withColumn(
        "parameter_name", F.coalesce(*names, F.lit(None).cast("string"))
    )
    rare = with_names(flagged.filter("is_rare"), files, rare_id_filter.passing(entries))
    parts = (common.drop("namings"), rare.drop("origin", "guid"))
    return union_by_name(sum_copies(part.drop("is_rare")) for part in parts)


def find_nonstandard_entries(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return unregistered dictionary entries with their file's section."""
    return entries.filter(F.col("origin").isin(*NONSTANDARD_ORIGINS)).join(
        files.select(*SNAPSHOT_FILE_KEY, "section"), SNAPSHOT_FILE_KEY
    )


def find_duplicate_candidates(definitions: DataFrame) -> DataFrame:
    """Return all definitions whose name is duplicated in their file, plus some false positives.

    Uses a Bloom filter on name hashes. The result is independent of project and snapshot.
    """
    key_columns = ["file_id", "name_hash"]
    hashed = definitions.withColumn("name_hash", F.hash("parameter_name"))
    ranked = hashed.filter(F.col("origin_rank").isNotNull())
    duplicate_keys = (
        ranked.groupBy(*key_columns)
        .agg(F.sum(COPIES).alias("count"))
        .filter("count > 1")
    )
    return BloomFilter(duplicate_keys, key_columns).passing(hashed).drop("name_hash")


def find_duplicate_names(definitions: DataFrame, entries: DataFrame) -> DataFrame:
    """Find names defined more than once in a file, ``actionable`` unless all are built-in."""
    used_definitions = definitions.filter(F.col("origin_rank").isNotNull()).join(
        hint_shuffle_join(entries), PROJECT_PARAMETER_KEY, "left_semi"
    )
    origin_counts = {
        origin: F.sum(copies_if(F.col("origin_rank") == rank))
        for rank, origin in enumerate(ORIGINS)
    }
    origin_labels = (
        F.repeat(F.lit(f", {origin}"), n.cast("int"))
        for origin, n in origin_counts.items()
    )
    return (
        used_definitions.groupBy(*FILE_KEY, "parameter_name")
        .agg(
            F.sum(COPIES).alias("parameter_count"),
            F.substr(F.concat(*origin_labels), F.lit(3)).alias("origins"),
            (origin_counts["system"] < F.sum(COPIES)).alias("actionable"),
        )
        .filter(F.col("parameter_count") > 1)
    )


def counts(
    nonstandard_entries: DataFrame, duplicate_names: DataFrame
) -> list[DataFrame]:
    """Count files with an unregistered parameter or a duplicate name; a file may count for both."""
    violations = {
        "nonstandard_files": nonstandard_entries,
        "duplicate_name_files": duplicate_names.filter("actionable"),
    }
    return [
        df.select(*FILE_KEY)
        .distinct()
        .select(
            *SECTION_KEY,
            F.lit(1).alias(metric),
            F.lit(1).alias("errors_checking_parameters"),
        )
        for metric, df in violations.items()
    ]


def problems(nonstandard_entries: DataFrame, duplicate_names: DataFrame) -> DataFrame:
    """Return findings for unregistered and duplicated parameters, by name."""
    violations = {
        "parameter_origin": nonstandard_entries,
        "parameter_duplicate": duplicate_names.filter("actionable"),
    }
    return union_by_name(
        to_findings(problem, df, "parameter_name") for problem, df in violations.items()
    )
