"""Fuzzy matching of project and foreign parameters to their registered equivalents.

Unregistered parameters are grouped by name across the portfolio and scored on three metrics:

* ``name_similarity``: the Jaccard similarity of the names' character trigrams, ignoring case,
  punctuation and an organisation's ``PREFIX_``;
* ``value_overlap``: the fraction of values that are typical of the registered parameter;
* ``format_similarity``: the similarity of the value formats, such as ``99.99.999`` or ``a-999``.

Candidates are the registered parameters that share a trigram or a value with the unregistered one.
They are generated by equi-joins against the registry, which doesn't grow with the portfolio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.parameters import NONE, NONSTANDARD_ORIGINS
from plumbline.operators.joins import COPIES, skew_safe_join, union_by_name
from plumbline.runtime.scratch import materialize

WEIGHTS = {"name_similarity": 0.5, "value_overlap": 0.35, "format_similarity": 0.15}
# An identical name or identical values alone are enough to reach this threshold.
MIN_SCORE = 0.45
_FORMAT_BUCKETS = 256
_REGISTERED_COLUMNS = ["registered_name", "registered_guid"]


def suggest_matches(
    dictionary: DataFrame, registry: DataFrame, named_values: DataFrame
) -> DataFrame:
    """Return the best match per project or foreign parameter, or nulls if none reaches `MIN_SCORE`.

    ``named_values`` are the `operators.values.non_blank_custom_values` with their dictionary entries.
    An exact name match always takes precedence; otherwise the highest-scoring candidate is chosen.
    """
    unregistered = dictionary.filter(F.col("origin").isin(*NONSTANDARD_ORIGINS)).select(
        "project_id", "parameter_id", "parameter_name", "origin"
    )
    registered = (
        registry.filter(~F.col("name").isin("", NONE))
        .selectExpr("name as registered_name", "guid as registered_guid")
        .distinct()
    )
    frequencies = _compute_value_frequencies(named_values)
    name_matches = _compute_name_similarity(unregistered, registered)
    value_matches = _compute_value_overlap(frequencies).join(
        registered, "registered_guid"
    )
    candidates = (
        union_by_name([name_matches, value_matches])
        .groupBy("parameter_name", *_REGISTERED_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in ("name_similarity", "value_overlap"))
        )
    )
    score = F.round(sum(F.col(name) * weight for name, weight in WEIGHTS.items()), 4)
    match_columns = [*_REGISTERED_COLUMNS, *WEIGHTS, "score"]
    name_differs = F.col("parameter_name") != F.col("registered_name")
    best_matches = (
        _with_format_similarity(candidates, frequencies)
        .withColumns({name: F.round(F.zeroifnull(name), 4) for name in WEIGHTS})
        .withColumn("score", score)
        .filter(F.col("score") >= MIN_SCORE)
        .groupBy("parameter_name")
        .agg(
            F.min(F.struct(name_differs, -F.col("score"), *match_columns)).alias("best")
        )
    )
    return skew_safe_join(unregistered, best_matches, ["parameter_name"]).select(
        *unregistered.columns, *(f"best.{name}" for name in match_columns)
    )


def _char_trigrams(name: Column) -> Column:
    unprefixed = F.regexp_replace(F.lower(name), r"\A\s*\p{L}{1,4}_", "")
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), unprefixed, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit("(?=(...))")))


def _compute_name_similarity(
    unregistered: DataFrame, registered: DataFrame
) -> DataFrame:
    def explode_trigrams(
        df: DataFrame, name_column: str, size_column: str
    ) -> DataFrame:
        with_trigrams = df.withColumn("triples", _char_trigrams(F.col(name_column)))
        return with_trigrams.withColumns(
            {size_column: F.size("triples"), "triple": F.explode("triples")}
        )

    return (
        explode_trigrams(
            unregistered.select("parameter_name").distinct(), "parameter_name", "ours"
        )
        .join(explode_trigrams(registered, "registered_name", "theirs"), "triple")
        .groupBy("parameter_name", *_REGISTERED_COLUMNS)
        .agg(F.expr("count(*) / (max(ours + theirs) - count(*)) as name_similarity"))
    )


def _compute_value_frequencies(named_values: DataFrame) -> DataFrame:
    """Compute each value's ``share`` of rows per ``owner`` (registered GUID or unregistered name)."""
    is_registered = F.col("origin") == "registered_shared"
    owner_key = ["is_registered", "owner"]
    value_counts = (
        named_values.filter(F.col("origin").isNotNull())
        .groupBy(
            is_registered.alias("is_registered"),
            F.when(is_registered, F.col("guid"))
            .otherwise(F.col("parameter_name"))
            .alias("owner"),
            "value",
        )
        .agg(F.sum(COPIES).alias("count"))
    )
    value_counts = materialize(value_counts, "value-counts")
    totals = value_counts.groupBy(*owner_key).agg(F.sum("count").alias("total"))
    return skew_safe_join(value_counts, totals, owner_key, "inner").withColumn(
        "share", F.expr("count / total")
    )


def _compute_value_overlap(frequencies: DataFrame) -> DataFrame:
    """Score overlap by attributing each value to the registered parameter where its share is highest.

    Values used by many parameters are down-weighted, so that one like ``0.00`` can't decide a match.
    """
    value_weights = (
        frequencies.filter("is_registered")
        .groupBy("value")
        .agg(
            F.max(F.struct("share", "owner"))["owner"].alias("registered_guid"),
            (F.max("share") / F.sum("share")).alias("weight"),
        )
    )
    return (
        skew_safe_join(
            frequencies.filter("not is_registered"), value_weights, ["value"], "inner"
        )
        .groupBy(F.col("owner").alias("parameter_name"), "registered_guid")
        .agg(F.sum(F.col("share") * F.col("weight")).alias("value_overlap"))
    )


def _value_format_bucket(value: Column) -> Column:
    words_masked = F.regexp_replace(value, r"\p{L}[\p{L}\s]*", "a")
    fraction_masked = F.regexp_replace(
        words_masked, r"\A(-?[0-9]+)\.(?!00\z)[0-9]+\z", "$1.f"
    )
    return F.pmod(
        F.xxhash64(F.regexp_replace(fraction_masked, "[0-9]", "9")),
        F.lit(_FORMAT_BUCKETS),
    )


def _with_format_similarity(candidates: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add the intersection of each pair's format histograms, each of at most `_FORMAT_BUCKETS` bins."""
    histograms = (
        frequencies.groupBy(
            "is_registered",
            "owner",
            _value_format_bucket(F.col("value")).alias("format"),
        )
        .agg(F.sum("share").alias("share"))
        .groupBy("is_registered", "owner")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("format", "share"))).alias(
                "formats"
            )
        )
    )
    histograms = materialize(histograms, "value-formats")
    unregistered = histograms.filter("not is_registered").selectExpr(
        "owner as parameter_name", "formats"
    )
    registered = histograms.filter("is_registered").selectExpr(
        "owner as registered_guid", "formats as expected"
    )
    intersection = F.map_zip_with(
        "formats", "expected", lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b))
    )
    overlap = F.aggregate(
        F.map_values(intersection), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        candidates.join(unregistered, "parameter_name", "left")
        .join(registered, "registered_guid", "left")
        .select(*candidates.columns, overlap.alias("format_similarity"))
    )
