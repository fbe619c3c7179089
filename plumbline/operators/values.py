"""Element parameter values, both set on the instance and inherited from its type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numbers import is_printable, print_number
from plumbline.keys import ELEMENT_KEY, FILE_PARAMETER_KEY, TYPE_KEY
from plumbline.operators.elements import filter_typed
from plumbline.operators.joins import (
    COPIES,
    skew_safe_join,
    hint_shuffle_join,
    sum_copies,
)
from plumbline.rules import Rules
from plumbline.sources.inputs import Inputs

# The rendered value of an enabled flag.
FLAG_SET = "1.00"
TEXT_COLUMNS = ("value_str", "display_str")


def stored_text() -> Column:
    """Return a raw row's string value, falling back to its display string."""
    return F.coalesce(*TEXT_COLUMNS)


def stored_number() -> Column:
    """Return a raw row's numeric value as a double."""
    return F.coalesce("value_double", F.col("value_int").cast("double"))


def is_number(rules: Rules) -> Column:
    """Return whether a raw value is numeric. Worksets are text regardless of ``value_type``."""
    return (F.col("value_type") > 0) & (
        F.col("parameter_id") != rules.workset_parameter_id
    )


def render_value(rules: Rules) -> Column:
    """Render a raw value as the canonical string that the audits compare."""
    return F.when(is_number(rules), print_number(stored_number())).otherwise(
        stored_text()
    )


def is_non_blank(rules: Rules) -> Column:
    """Return whether `render_value` would be non-blank, without the cost of formatting numbers."""
    return F.when(is_number(rules), is_printable(stored_number())).otherwise(
        F.trim(stored_text()) != ""
    )


def element_values(inputs: Inputs) -> DataFrame:
    """Return one rendered row per instance or inherited value. Neither overrides the other."""
    value = render_value(inputs.rules).alias("value")
    instance_df = inputs.instance_values.select(*ELEMENT_KEY, "parameter_id", value)
    type_df = inputs.type_values.select(*TYPE_KEY, "parameter_id", value)
    return _union_inherited_values(instance_df, type_df, inputs.element_instances)


def selected_values(
    inputs: Inputs, predicate: Column, elements_df: DataFrame | None = None
) -> DataFrame:
    """Return the `element_values` whose raw row satisfies ``predicate``, with a ``copies`` column.

    Both value tables are filtered at the scan, before type values fan out to their elements.
    ``elements_df`` can limit that fan-out, but must include every element whose type has a
    matching value.
    """
    value = render_value(inputs.rules).alias("value")
    single_copy = F.lit(1).cast("bigint").alias(COPIES)
    instance_df = inputs.instance_values.filter(predicate).select(
        *ELEMENT_KEY, "parameter_id", value, single_copy
    )
    type_df = sum_copies(
        inputs.type_values.filter(predicate).select(*TYPE_KEY, "parameter_id", value)
    )
    return _union_inherited_values(
        instance_df,
        type_df,
        inputs.element_instances if elements_df is None else elements_df,
    )


def non_blank_custom_values(inputs: Inputs) -> DataFrame:
    """Return the non-blank `selected_values` of custom (not built-in) parameters."""
    is_custom = F.col("parameter_id") > inputs.rules.last_built_in_parameter_id
    return selected_values(inputs, is_custom & is_non_blank(inputs.rules))


def _union_inherited_values(
    instance_df: DataFrame, type_df: DataFrame, elements_df: DataFrame
) -> DataFrame:
    typed_elements_df = filter_typed(elements_df).select(*TYPE_KEY, "element_id")
    inherited_df = typed_elements_df.join(hint_shuffle_join(type_df), TYPE_KEY).drop(
        "type_id"
    )
    inherited_df = inherited_df.withColumn("inherited", F.lit(True))
    return instance_df.withColumn("inherited", F.lit(False)).unionByName(inherited_df)


def usage_per_file(inputs: Inputs) -> DataFrame:
    """Count the `element_values` rows per file and parameter, as ``value_rows``.

    Reads only the ID columns, and weights each type value by its type's element count instead of
    generating the inherited rows.
    """
    element_counts_df = (
        filter_typed(inputs.element_instances)
        .groupBy(*TYPE_KEY)
        .agg(F.count("*").alias("value_rows"))
    )
    inherited_df = skew_safe_join(
        inputs.type_values, hint_shuffle_join(element_counts_df), TYPE_KEY, "inner"
    )
    instance_df = inputs.instance_values.withColumn("value_rows", F.lit(1))
    return (
        instance_df.select(*FILE_PARAMETER_KEY, "value_rows")
        .unionByName(inherited_df.select(*FILE_PARAMETER_KEY, "value_rows"))
        .groupBy(*FILE_PARAMETER_KEY)
        .agg(F.sum("value_rows").alias("value_rows"))
    )


def ids_in_use(
    inputs: Inputs, prefilter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the keys of `usage_per_file` for the parameter IDs that pass ``prefilter`` at the scan."""
    used_types_df = filter_typed(inputs.element_instances).select(*TYPE_KEY).distinct()
    inherited_df = (
        prefilter(inputs.type_values)
        .join(hint_shuffle_join(used_types_df), TYPE_KEY)
        .select(*FILE_PARAMETER_KEY)
    )
    return (
        prefilter(inputs.instance_values)
        .select(*FILE_PARAMETER_KEY)
        .union(inherited_df)
        .distinct()
    )
