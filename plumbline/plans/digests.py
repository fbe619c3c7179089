"""Digests: per-file content summaries, computed once and holding all that later audits need.

Parameter names are resolved per project, so a file loaded later can change the meaning of any
parameter id in an older file, for example to a level's elevation. Digests therefore do not depend on
parameter names. They keep all values of the few potentially relevant elements: links, and those with
a marker or the export keyword. Other elements are reduced to counts per type, and their values to
counts per parameter. Digests are also independent of the catalog, registry and project status.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.audits import families, links
from plumbline.functions.weeks import wall_clock
from plumbline.keys import ELEMENT_KEY, FILE_PARAMETER_KEY, NAMED_VERSION_KEY, TYPE_KEY
from plumbline.operators import values
from plumbline.operators.files import push_down_file_filter
from plumbline.operators.joins import COPIES, semi_join, union_by_name, sum_copies
from plumbline.plans.content import CHECKS, Content
from plumbline.plans.isolation import Failure, Scope, isolate_failures
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import once, run_concurrently
from plumbline.sinks.deltas import AggregateTable
from plumbline.sources.inputs import Inputs
from plumbline.sources.selection import filter_selected_files

# All row kinds share one table so that each file's digest is written atomically.
_COLUMNS = {
    "file": ["file_id"],
    "definition": list(schemas.COLUMNS["parameter_defs"]),
    "usage": [*FILE_PARAMETER_KEY, "value_rows"],
    "value": [*ELEMENT_KEY, "parameter_id", "value", COPIES],
    "link": [*ELEMENT_KEY, "type_name"],
    "family": [
        "file_id",
        "category_id",
        *NAMED_VERSION_KEY,
        *families.FLAG_COUNTS,
        "elements",
    ],
}
_SCHEMA = (
    f"kind string, {schemas.get_schema_ddl('parameter_defs')}, value_rows bigint, element_id bigint, "
    "value string, copies bigint, type_name string, category_id bigint, family_name string, "
    "family_id bigint, family_version_id bigint, flags bigint, set_flags bigint, "
    "elements decimal(30,0)"
)
_ORDER = ("kind", "file_id")


class Digests(Content):
    """`Content` backed by the output of `digest` instead of the content tables."""

    def __init__(
        self, digest_rows: DataFrame, inputs: Inputs, checks: Collection[str] = CHECKS
    ) -> None:
        super().__init__(inputs, checks)
        self._rows = filter_selected_files(digest_rows, inputs.selection)

    def definitions(self) -> DataFrame:
        """Return the parameter definitions."""
        return _filter_by_kind(self._rows, "definition")

    def usage(self) -> DataFrame:
        """Return value counts per file and parameter id."""
        return _filter_by_kind(self._rows, "usage")

    def ids_in_use(
        self, parameter_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the `usage` keys for the parameter ids that pass ``parameter_filter``."""
        return parameter_filter(self.usage()).select(*FILE_PARAMETER_KEY)

    def evidence(self, merged: bool = False) -> DataFrame:
        """See `Content.evidence`. Digest values are already filtered and aggregated."""
        return self._sifted.filter(self._is_evidence())

    def links(self) -> DataFrame:
        """Return the links with the name of the linked file."""
        return _filter_by_kind(self._rows, "link")

    def element_families(self) -> DataFrame:
        """Return `type_families` with null element ids, so family findings identify only the file."""
        return self.elements_of(self.type_families())

    def elements_of(self, merged: DataFrame) -> DataFrame:
        """Add a null ``element_id`` column, since digests do not list individual elements."""
        return merged.withColumn("element_id", F.lit(None).cast("bigint"))

    def type_families(self, flagged: bool = True) -> DataFrame:
        """Return element counts by category, family and in-place flags."""
        return _filter_by_kind(self._rows, "family").withColumnRenamed(
            "elements", COPIES
        )

    @once
    def _sifted(self) -> DataFrame:
        return _filter_by_kind(self._rows, "value")


class _NameAgnosticContent(Content):
    """Content that is prefiltered without relying on parameter names."""

    def notable_values(self) -> DataFrame:
        """Return all instance and inherited values of links and marked elements."""
        inputs = self.inputs
        markers = self._sifted.filter(self.marks_an_element("value"))
        element_keys = union_by_name(
            df.select(*ELEMENT_KEY) for df in (markers, links.get_link_elements(inputs))
        )
        element_keys = materialize(element_keys.distinct(), "notable-elements")
        instances = materialize(
            semi_join(inputs.element_instances, element_keys, ELEMENT_KEY),
            "notable-types",
        )
        filtered_inputs = inputs.replace(
            element_instances=instances,
            instance_values=semi_join(
                inputs.instance_values, element_keys, ELEMENT_KEY
            ),
            type_values=semi_join(inputs.type_values, instances, TYPE_KEY),
        )
        return sum_copies(
            values.selected_values(filtered_inputs, F.lit(True)).drop("inherited")
        )

    def family_counts(self) -> DataFrame:
        """Aggregate `type_families` after dropping the ids used only to look up the family."""
        counts = sum_copies(self.type_families().drop("type_id", "local_family_id"))
        return counts.withColumn("elements", F.col(COPIES).cast("decimal(30,0)"))

    @once
    def _sifted(self) -> DataFrame:
        predicate = families.is_in_place_flag(self.rules) | self.marks_an_element(
            *values.TEXT_COLUMNS
        )
        return materialize(self._values_where(predicate), "marks")


def digest(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Compute digests for ``files``, pushing the file filter down to the source."""
    files = materialize(files.select("file_id").distinct(), "files-to-digest")
    content = _NameAgnosticContent(push_down_file_filter(files, inputs))
    builders = {
        "file": lambda: files,
        "definition": content.definitions,
        "usage": content.usage,
        "value": content.notable_values,
        "link": content.links,
        "family": content.family_counts,
    }

    def materialize_kind(kind: str) -> DataFrame:
        df = builders[kind]().join(files, "file_id", "left_semi")
        return materialize(df.select(_COLUMNS[kind]), "digest").withColumn(
            "kind", F.lit(kind)
        )

    return union_by_name(
        run_concurrently(
            inputs.spark, *(partial(materialize_kind, kind) for kind in builders)
        )
    )


class DigestStore:
    """The digests of all files processed so far, persisted at ``location`` across runs.

    A file's content must be immutable once digested; a re-exported model counts as a new file.
    The store is invalidated automatically when the rules or link categories change.
    """

    def __init__(self, inputs: Inputs, location: str) -> None:
        self._inputs = inputs
        link_categories = (
            links.get_link_categories(inputs).select("category_id").distinct()
        )
        dependencies = (
            inputs.rules,
            link_categories.agg(F.bit_xor(F.xxhash64("category_id"))).first()[0],
        )
        fingerprint = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]
        self._table = AggregateTable(
            inputs.spark, f"{location}/{fingerprint}", _SCHEMA, order=_ORDER
        )

    def read(self) -> DataFrame:
        """Read the rows for `Digests`, filtered to the files selected by the inputs."""
        return filter_selected_files(self._table.read(), self._inputs.selection)

    def add_missing(self, files: DataFrame, times: Sequence[datetime]) -> list[Failure]:
        """Compute and store missing digests. Each file's first ``snapshot`` must be in ``times``.

        Files that raise an error are retried on the next call. Their projects are returned as
        failures for every snapshot that includes one of those files.
        """
        existing = _filter_by_kind(self.read(), "file")
        missing = materialize(files.join(existing, "file_id", "left_anti"), "new-files")
        if missing.isEmpty():
            return []

        def digest_scope(scope: Scope) -> DataFrame:
            in_snapshots = F.col("snapshot").isin(*map(wall_clock, scope.times))
            return digest(self._inputs, scope.of(missing).filter(in_snapshots))

        digests, failures = isolate_failures(missing, times, digest_scope)
        self._table.add(union_by_name(digests))
        return [
            f._replace(snapshot=time)
            for f in failures
            for time in times
            if time >= f.snapshot
        ]


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(F.col("kind") == kind).select(_COLUMNS[kind])
