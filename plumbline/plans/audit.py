"""Audit pipeline for a set of file snapshots, from raw inputs to findings and scorecard."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from plumbline.audits import (
    coordinates,
    families,
    faults,
    levels,
    links,
    parameters,
    scorecard,
    views,
)
from plumbline.audits.findings import file_readiness
from plumbline.keys import (
    FILE_KEY,
    FILE_PARAMETER_KEY,
    NAMED_VERSION_KEY,
    PROJECT_PARAMETER_KEY,
    SECTION_KEY,
)
from plumbline.operators import elements, snapshots
from plumbline.operators.files import (
    audited_files,
    push_down_file_filter,
    section_totals,
    sum_per_section,
)
from plumbline.operators.joins import COPIES, union_by_name, sum_copies
from plumbline.plans.content import CHECKS, Content
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import once, run_concurrently
from plumbline.sources.inputs import Inputs

# Maps each data fault source to the checks an audit must enable to inspect it.
FAULT_CHECKS = {
    "files": (),
    "elements": (),
    "points": ("coordinates",),
    "levels": ("levels",),
}
FAMILY_COLUMNS = [*NAMED_VERSION_KEY, "is_scorable", *families.FLAG_COUNTS, COPIES]


class Audit:
    """Lazily computed audit results for a set of files.

    ``files`` is the output of `operators.files.audited_files` plus a ``snapshot`` column; a file may
    appear in several snapshots. Shared stages are materialized once in the cluster's checkpoint
    directory. Regardless of the number of results, projects and snapshots, the largest table is
    therefore scanned once for its id columns and once in full, filtered to the rows the ``checks``
    need. It is not scanned at all if another ``content``, such as stored digests, is supplied.
    Row-level results include a ``copies`` column; see `operators.joins`.
    """

    def __init__(
        self,
        inputs: Inputs,
        files: DataFrame,
        checks: Collection[str] = CHECKS,
        content: Content | None = None,
    ) -> None:
        self.content = content or Content(inputs, checks)
        self.inputs = inputs
        self.rules = inputs.rules
        self.spark = inputs.spark
        self.checks = checks
        self._files = files

    @classmethod
    def of_all_files(
        cls, inputs: Inputs, run_time: datetime, checks: Collection[str] = CHECKS
    ) -> Audit:
        """Create an audit of all files in active projects, as a single snapshot at ``run_time``."""
        files = audited_files(inputs.projects, inputs.model_files, inputs.rules)
        return cls(inputs, snapshots.with_snapshot_time(files, run_time), checks)

    @classmethod
    def of_some_files(cls, inputs: Inputs, files: DataFrame) -> Audit:
        """Create an audit of a subset of files, pushing the file filter down to the source."""
        files = cls(inputs, files).files
        audit = cls(push_down_file_filter(files, inputs), files)
        audit.files = files
        return audit

    @once
    def files(self) -> DataFrame:
        """The audited files with their snapshot, project, section and name."""
        return materialize(self._files.select(*FILE_KEY, "file_name"), "files")

    # Parameters

    @once
    def definitions(self) -> DataFrame:
        """The files' parameter definitions, ranked by origin."""
        return self._ranked(
            elements.join_audited_files(self.content.definitions(), self.files)
        )

    def _ranked(self, definitions: DataFrame) -> DataFrame:
        return parameters.with_origin_rank(
            definitions, self.inputs.parameter_registry, self.rules
        )

    @once
    def parameter_usage(self) -> DataFrame:
        """Value row counts per project and parameter id."""
        return parameters.usage(self.content.usage(), self.files)

    @once
    def parameter_names(self) -> DataFrame:
        """The resolved name and origin per project and parameter id, including unused ids."""
        return self._settled(self.content.definitions())

    @once
    def _attribute_names(self) -> DataFrame:
        """A subset of `parameter_names` covering every id the checks may look up by name."""
        return self._settled(self.content.attribute_definitions())

    def _settled(self, definitions: DataFrame) -> DataFrame:
        ranked = self._ranked(
            self._variants(definitions, parameters.DEFINITION_COLUMNS)
        )
        return materialize(parameters.resolve_definitions(ranked), "parameter-names")

    def _variants(self, definitions: DataFrame, columns: list[str]) -> DataFrame:
        return parameters.get_definition_variants(
            elements.join_audited_files(definitions, self.files), columns
        )

    def _used_parameters(self, usage: DataFrame) -> DataFrame:
        return (
            elements.join_audited_files(usage, self.files)
            .select(*PROJECT_PARAMETER_KEY)
            .distinct()
        )

    @once
    def dictionary(self) -> DataFrame:
        """`parameter_names` filtered to the parameters each project uses."""
        entries, used_ids = run_concurrently(
            self.spark,
            lambda: self.parameter_names,
            lambda: materialize(
                self._used_parameters(self.content.usage()), "parameter-usage"
            ),
        )
        return parameters.dictionary(entries, used_ids)

    def with_names(self, value_rows: DataFrame) -> DataFrame:
        """Enrich a large set of value rows with file and dictionary columns in at most one shuffle.

        Both are first joined to each file's parameter ids, so the value rows need only one join.
        """
        used_ids = self.content.usage().select(*FILE_PARAMETER_KEY)
        used_ids, entries = run_concurrently(
            self.spark,
            lambda: materialize(used_ids, "ids-in-use"),
            lambda: self.parameter_names,
        )
        names = materialize(
            parameters.with_names(used_ids, self.files, entries), "file-names"
        )
        return value_rows.join(names, FILE_PARAMETER_KEY)

    @once
    def nonstandard_parameters(self) -> DataFrame:
        """Project and foreign parameters, each with the file it is attributed to."""
        return parameters.find_nonstandard_entries(self.dictionary, self.files)

    @once
    def duplicate_parameters(self) -> DataFrame:
        """Parameter names that a file defines more than once."""
        candidates, entries = run_concurrently(
            self.spark,
            lambda: parameters.find_duplicate_candidates(
                self._ranked(self.content.definitions())
            ),
            lambda: self.dictionary,
        )
        return parameters.find_duplicate_names(
            elements.join_audited_files(candidates, self.files), entries
        )

    @once
    def _in_question(self) -> list[DataFrame]:
        """Used ids and duplicate candidates, prefiltered to parameters that could be violations."""
        definitions = self.content.definitions()
        parameter_filter = parameters.CandidateParameterFilter(definitions, self.rules)
        used_ids = self._used_parameters(self.content.ids_in_use(parameter_filter))
        return run_concurrently(
            self.spark,
            lambda: materialize(used_ids, "parameter-usage"),
            lambda: parameters.find_duplicate_candidates(
                self._ranked(parameter_filter(definitions))
            ),
        )

    def _parameter_faults(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return `nonstandard_parameters` with ``columns``, and actionable `duplicate_parameters`.

        Definitions are ranked during the scan, so only the requested text columns are shuffled.
        """
        used_ids, candidates = self._in_question
        custom = self._ranked(
            self.content.definitions().filter(parameters.is_custom(self.rules))
        )
        entries = parameters.resolve_definitions(
            self._variants(custom, [*columns, "origin_rank"]), columns
        )
        nonstandard = parameters.find_nonstandard_entries(
            parameters.dictionary(entries, used_ids), self.files
        )
        duplicates = parameters.find_duplicate_names(
            elements.join_audited_files(candidates, self.files), used_ids
        )
        return nonstandard, duplicates.filter("actionable")

    # Base points, levels, views and links

    def _require(self, check: str) -> None:
        if check not in self.checks:
            raise ValueError(f"This audit was set up without the {check} check")

    def _evidence_rows(self) -> DataFrame:
        return self.content.evidence()

    @once
    def _evidence(self) -> DataFrame:
        value_rows, names = run_concurrently(
            self.spark, self._evidence_rows, lambda: self._attribute_names
        )
        named_values = parameters.tally_with_names(value_rows, self.files, names)
        return materialize(named_values.drop("parameter_id"), "evidence")

    @once
    def counted_points(self) -> DataFrame:
        """Counts of `checked_base_points` per marked element, without enumerating the points."""
        self._require("coordinates")
        return materialize(
            coordinates.counted_points(self._evidence, self.rules), "point-counts"
        )

    @once
    def base_points(self) -> DataFrame:
        """Base points with their rounded coordinates."""
        self._require("coordinates")
        return materialize(
            coordinates.base_points(self._evidence, self.rules), "base-points"
        )

    @once
    def contending_points(self) -> DataFrame:
        """Candidate base points for determining each project's consensus."""
        self._require("coordinates")
        return materialize(
            coordinates.contending_points(self._evidence, self.rules), "contenders"
        )

    @once
    def checked_base_points(self) -> DataFrame:
        """Base points, flagged where they differ from the datum's."""
        return coordinates.findings(self.base_points, self.rules)

    @once
    def levels(self) -> DataFrame:
        """Levels with their name and elevation."""
        self._require("levels")
        return materialize(
            levels.get_model_levels(self._evidence, self.rules), "levels"
        )

    @once
    def checked_levels(self) -> DataFrame:
        """Levels with an unknown-name flag and a verdict on the height stated in the name."""
        flagged_levels = levels.flag_unknown_names(self.levels, self.rules)
        return levels.with_height_verdicts(flagged_levels, self.rules)

    @once
    def _unpaired_levels(self) -> DataFrame:
        self._require("levels")
        return materialize(
            levels.get_unpaired_levels(self._evidence, self.rules), "level-counts"
        )

    @once
    def level_heights(self) -> DataFrame:
        """Counts of `levels` per level element and elevation."""
        return self._unpaired_levels.filter("not is_name")

    @once
    def level_names(self) -> DataFrame:
        """Counts of `checked_levels` per level element and name."""
        names = self._unpaired_levels.filter("is_name")
        return levels.validate_level_names(names, self.level_heights, self.rules)

    @once
    def shared_elevations(self) -> DataFrame:
        """Elevations at which a working file has several levels."""
        return levels.duplicate_groups(self.level_heights, self.files, self.rules)

    @once
    def duplicate_levels(self) -> DataFrame:
        """The levels at the `shared_elevations`."""
        return levels.find_duplicate_levels(self.levels, self.shared_elevations)

    @once
    def export_views(self) -> DataFrame:
        """Export views with their crop flags."""
        self._require("views")
        return views.export_views(self._evidence, self.rules)

    @once
    def _counted_views(self) -> DataFrame:
        self._require("views")
        counts = self._evidence.withColumns(views.value_counts(self.rules))
        return views.count_export_views(counts, self.rules)

    @once
    def view_verdicts(self) -> DataFrame:
        """The export view verdict for each file."""
        return views.compute_file_verdicts(self._counted_views, self.files)

    @once
    def checked_views(self) -> DataFrame:
        """Export views with their file's verdict, plus a placeholder row per file without one."""
        return views.findings(self.export_views, self.view_verdicts)

    @once
    def links(self) -> DataFrame:
        """Link elements with the name of the linked file."""
        return materialize(
            elements.join_audited_files(self.content.links(), self.files), "links"
        )

    @once
    def checked_links(self) -> DataFrame:
        """Links with their worksets, flagged where a workset is not accepted."""
        self._require("links")
        model_links, worksets, names = run_concurrently(
            self.spark,
            lambda: self.links,
            self.content.worksets,
            lambda: self._attribute_names,
        )
        return links.findings(model_links, worksets, names, self.rules)

    # Elements and families

    @once
    def placements(self) -> DataFrame:
        """The typed elements of all files, before enrichment."""
        return elements.placements(self.inputs.element_instances)

    @once
    def named_types(self) -> DataFrame:
        """The audited files' elements aggregated by type and category, with their family name."""
        aggregated = elements.aggregate_by_type(self.placements.drop("local_family_id"))
        return elements.name(aggregated, self.files, self.inputs)

    @once
    def name_standings(self) -> DataFrame:
        """Each family name's classification according to the catalog and system-family list."""
        inputs = self.inputs
        name_lookup = families.name_standings(
            inputs.family_catalog, inputs.system_families, self.rules
        )
        return materialize(name_lookup, "name-standings")

    def _placed(self, family_rows: DataFrame) -> DataFrame:
        return elements.place(family_rows, self.files, self.inputs)

    @once
    def _element_families(self) -> DataFrame:
        self._require("families")
        enriched = self._placed(self.content.element_families())
        return materialize(
            enriched.select(*FILE_KEY, "element_id", *FAMILY_COLUMNS), "elements"
        )

    @once
    def _type_families(self) -> DataFrame:
        self._require("families")
        enriched = self._placed(self.content.type_families())
        return materialize(enriched.drop("category_name", "is_model"), "types")

    @once
    def file_families(self) -> DataFrame:
        """Families per file, with all inputs needed to derive their status except the standards."""
        return self._families_per(FILE_KEY)

    @once
    def _section_families(self) -> DataFrame:
        return self._families_per(SECTION_KEY)

    def _scored_families(self) -> DataFrame:
        """Return the materialized rows used for both the family counts and the findings."""
        return self._type_families

    def _families_per(self, key: list[str]) -> DataFrame:
        self._require("families")
        enriched = self._placed(self.content.type_families())
        return materialize(
            sum_copies(enriched.select(*key, *FAMILY_COLUMNS)), "families"
        )

    def _with_status(
        self, get_families: Callable[[], DataFrame], to_score: bool = False
    ) -> DataFrame:
        family_rows, name_lookup = run_concurrently(
            self.spark, get_families, lambda: self.name_standings
        )
        catalog = self.inputs.family_catalog
        return families.with_status(
            family_rows, catalog, name_lookup, self.rules, to_score
        )

    @once
    def element_statuses(self) -> DataFrame:
        """Every element that has a family name, with its family status."""
        return self._with_status(lambda: self._element_families)

    @once
    def section_statuses(self) -> DataFrame:
        """Family statuses per section. Much cheaper to compute than `element_statuses`."""
        return self._with_status(lambda: self._section_families)

    def _offending_elements(self) -> DataFrame:
        """Return elements with family violations, evaluating those that differ only by id once."""
        statuses = self._with_status(lambda: self._type_families, to_score=True)
        violations = families.filter_violations(statuses).drop(COPIES)
        return self.content.elements_of(materialize(violations, "offending-types"))

    # Results across all audits

    def _store_each(
        self, label: str, *builders: Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Materialize each audit as a separate job, since a combined plan is slow to re-optimize."""

        def materialize_result(builder: Callable[[], DataFrame]) -> DataFrame:
            return materialize(builder(), label)

        return run_concurrently(
            self.spark, *(partial(materialize_result, builder) for builder in builders)
        )

    @once
    def totals(self) -> DataFrame:
        """All scorecard input counts and data fault counts per project section."""
        per_audit = self._store_each(
            "counts",
            lambda: sum_per_section(
                *coordinates.counts(self.counted_points),
                faults.find_base_point_faults(self.counted_points),
            ),
            lambda: sum_per_section(
                *levels.counts(self.level_names, self.shared_elevations),
                faults.find_level_faults(self.level_names, self.level_heights),
            ),
            lambda: sum_per_section(*views.counts(self.view_verdicts)),
            lambda: sum_per_section(*links.counts(self.checked_links)),
            lambda: sum_per_section(*parameters.counts(*self._parameter_faults())),
            self._family_counts,
        )
        return section_totals(
            self.files, *per_audit, faults.find_file_faults(self.files)
        )

    def _family_counts(self) -> DataFrame:
        """Return family counts, or only missing-family faults if the families check is disabled."""
        if "families" not in self.checks:
            return self.fault_counts("elements")
        score_counts = families.counts(
            self._with_status(self._scored_families, to_score=True)
        )
        return sum_per_section(
            *score_counts, faults.find_element_faults(self._scored_families())
        )

    def _described_types(self) -> DataFrame:
        return self._placed(self.content.type_families(flagged=False))

    def fault_counts(self, source: str) -> DataFrame:
        """Count data faults per affected section for one of the `FAULT_CHECKS` sources."""
        fault_finders = {
            "files": lambda: faults.find_file_faults(self.files),
            "elements": lambda: faults.find_element_faults(
                self._scored_families()
                if "families" in self.checks
                else self._described_types()
            ),
            "points": lambda: faults.find_base_point_faults(self.counted_points),
            "levels": lambda: faults.find_level_faults(
                self.level_names, self.level_heights
            ),
        }
        return sum_per_section(fault_finders[source]())

    def at_all_times(self, results: DataFrame) -> DataFrame:
        """Return per-project results unchanged, as they already cover every audited snapshot."""
        return results

    @once
    def scorecard(self) -> DataFrame:
        """One row per snapshot, project and section, excluding rejected projects."""
        return scorecard.from_totals(materialize(self.totals, "totals"))

    @once
    def rejected_projects(self) -> DataFrame:
        """Unscorable projects with rejection reasons. Skips audits that cannot reject a project."""
        return self._rejections(self._described_types())

    def _rejections(self, enriched_types: DataFrame) -> DataFrame:
        fault_rows = run_concurrently(
            self.spark,
            lambda: faults.find_base_point_faults(self.counted_points),
            lambda: faults.find_level_faults(self.level_names, self.level_heights),
            lambda: materialize(
                faults.find_element_faults(enriched_types), "unnamed-elements"
            ),
        )
        totals = section_totals(
            self.files, faults.find_file_faults(self.files), *fault_rows
        )
        return faults.rejected_projects(totals)

    @once
    def findings(self) -> DataFrame:
        """All findings to fix: one row per file, ``problem``, element and ``subject``."""
        per_audit = self._store_each(
            "findings",
            lambda: coordinates.build_findings(self.counted_points),
            lambda: levels.problems(
                self.level_names,
                levels.find_duplicate_levels(
                    self.level_heights, self.shared_elevations
                ),
            ),
            lambda: views.problems(
                views.findings(self._counted_views, self.view_verdicts)
            ),
            lambda: links.problems(self.checked_links),
            lambda: parameters.problems(*self._parameter_faults("parameter_name")),
            lambda: families.problems(self._offending_elements()),
        )
        return union_by_name(per_audit).distinct()

    @once
    def file_readiness(self) -> DataFrame:
        """Each file's `findings` counted by audit, and whether the file is ready."""
        return file_readiness(
            self.files, self.findings, self._rejections(self._type_families)
        )
