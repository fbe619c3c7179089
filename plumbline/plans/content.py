"""Extract the per-file content that the audits need, independent of any project context."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits import coordinates, families, levels, links, views
from plumbline.keys import ELEMENT_KEY, TYPE_KEY
from plumbline.operators import elements, values
from plumbline.operators.evidence import Sieve, Subject, is_marker
from plumbline.operators.joins import (
    COPIES,
    BloomFilter,
    null_safe_join,
    hint_shuffle_join,
    sum_copies,
)
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import once
from plumbline.sources.inputs import Inputs

_SUBJECTS = {
    "coordinates": coordinates.subject,
    "levels": levels.subject,
    "views": views.subject,
    "links": links.subject,
}
# The audits that read values. The parameter audit only counts them, and is always available.
CHECKS = (*_SUBJECTS, "families")


class Content:
    """The content tables of ``inputs``, reduced at scan time to the data the ``checks`` need.

    The largest table is scanned once for its id columns, and once in full with a `Sieve`.
    """

    def __init__(self, inputs: Inputs, checks: Collection[str] = CHECKS) -> None:
        if unknown := set(checks) - set(CHECKS):
            raise ValueError(f"Unknown checks {sorted(unknown)}; choose from {CHECKS}")
        self.inputs = inputs
        self.rules = inputs.rules
        self.checks = checks

    def definitions(self) -> DataFrame:
        """Return the parameter definitions."""
        return self.inputs.parameter_defs

    def attribute_definitions(self) -> DataFrame:
        """Return all definitions of each id whose name in any file is one the checks look up."""
        return self.definitions().filter(self._sieve.passes(self._subjects(*_SUBJECTS)))

    def usage(self) -> DataFrame:
        """Return value counts per file and parameter id."""
        return values.usage_per_file(self.inputs)

    def ids_in_use(
        self, parameter_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the `usage` keys for the parameter ids that pass ``parameter_filter``."""
        return values.ids_in_use(self.inputs, parameter_filter)

    def evidence(self, merged: bool = False) -> DataFrame:
        """Return the values that may mark or describe a base point, level or view.

        Many elements have a name or height, but only those with a marker are audited. If ``merged``
        is true, duplicate values are aggregated into one row.
        """
        df = self._sifted.filter(self._is_evidence())
        df = BloomFilter(
            df.filter(self.marks_an_element("value")), ELEMENT_KEY
        ).passing(df)
        return sum_copies(df) if merged else df

    def worksets(self) -> DataFrame:
        """Return candidate workset values for links."""
        return self._sifted.filter(self._sieve.passes(self._subjects("links")))

    def links(self) -> DataFrame:
        """Return the links with the name of the linked file."""
        return links.get_model_links(self.inputs)

    def element_families(self) -> DataFrame:
        """Return every typed element with its family and in-place flags."""
        return elements.with_families(self._flagged_elements, self.inputs)

    def type_families(self, flagged: bool = True) -> DataFrame:
        """Return `element_families` aggregated by type. Values are read only if ``flagged``."""
        placements = self._flagged_elements if flagged else self._placements()
        return elements.families_by_type(placements, self.inputs)

    def elements_of(self, merged: DataFrame) -> DataFrame:
        """Expand a materialized subset of `type_families` to one row per ``element_id``."""
        placements = BloomFilter(merged, TYPE_KEY).passing(
            self._flagged_elements.drop(COPIES)
        )
        join_keys = [name for name in placements.columns if name != "element_id"]
        return null_safe_join(placements, hint_shuffle_join(merged), join_keys, "inner")

    def marks_an_element(self, *text_columns: str) -> Column:
        """Return a predicate for values that mark a base point, level or candidate export view."""
        has_marker = is_marker(self._subjects("coordinates", "levels"), *text_columns)
        return has_marker | views.has_keyword(self.rules, *text_columns)

    def _subjects(self, *checks: str) -> list[Subject]:
        return [
            _SUBJECTS[check](self.rules) for check in checks if check in self.checks
        ]

    def _placements(self) -> DataFrame:
        return elements.placements(self.inputs.element_instances)

    @once
    def _flagged_elements(self) -> DataFrame:
        return families.with_flag_counts(self._placements(), self._sifted, self.rules)

    @once
    def _sieve(self) -> Sieve:
        return Sieve(self.definitions(), self._subjects(*_SUBJECTS))

    @once
    def _sifted(self) -> DataFrame:
        """Prefiltered values for the checks. Most worksets of non-link elements are dropped."""
        prefilter = self._sieve
        subjects = self._subjects(*_SUBJECTS)
        is_flag = families.is_in_place_flag(self.rules) & F.lit(
            "families" in self.checks
        )
        predicate = prefilter.passes_or(
            is_flag | is_marker(subjects, *values.TEXT_COLUMNS), subjects
        )
        filtered = self._values_where(predicate)
        if "links" in self.checks:
            link_filter = BloomFilter(links.get_link_elements(self.inputs), ELEMENT_KEY)
            is_required = F.col("is_link") | is_flag | self._is_evidence()
            filtered = (
                link_filter.marked(filtered, "is_link")
                .filter(is_required)
                .drop("is_link")
            )
        return materialize(filtered, "sifted")

    def _values_where(self, predicate: Column) -> DataFrame:
        """Return matching instance and inherited values, shuffling only elements that may inherit."""
        type_filter = BloomFilter(self.inputs.type_values.filter(predicate), TYPE_KEY)
        candidate_elements = type_filter.passing(self.inputs.element_instances)
        return values.selected_values(self.inputs, predicate, candidate_elements).drop(
            "inherited"
        )

    def _is_evidence(self) -> Column:
        return self._sieve.passes(
            self._subjects("coordinates", "levels", "views"), "value"
        )
