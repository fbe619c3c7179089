"""A single access point for all audit inputs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline import schemas
from plumbline.rules import DEFAULT_RULES, Rules
from plumbline.runtime.session import once, run_concurrently, apply_default_settings
from plumbline.sources import registry, workbooks
from plumbline.sources.selection import FileSelection, filter_selected_files
from plumbline.sources.tables import FolderSource, Source

_REFERENCE_TABLES = ("parameter_registry", "system_families")
AUDIT_INPUTS = (*schemas.RELATIONAL_TABLES, *_REFERENCE_TABLES)


def _table(name: str) -> once:
    return once(lambda inputs: inputs.source.read(name, inputs._selection_in(name)))


class Inputs:
    """The model exports, reference standards and rules used by an audit.

    Each table is loaded lazily and validated against its declared schema on first access. Pass a
    DataFrame by table name to override the source table. A ``selection`` restricts the content
    tables to the selected files and is pushed down to the source.
    """

    projects = _table("projects")
    model_files = _table("model_files")
    element_instances = _table("element_instances")
    element_types = _table("element_types")
    file_families = _table("file_families")
    instance_values = _table("instance_values")
    type_values = _table("type_values")
    parameter_defs = _table("parameter_defs")
    categories = _table("categories")
    family_catalog = _table("family_catalog")
    registry_lines = _table("registry_lines")
    workbook_rows = _table("workbook_rows")

    def __init__(
        self,
        source: Source,
        rules: Rules = DEFAULT_RULES,
        selection: FileSelection | None = None,
        **overrides: DataFrame,
    ) -> None:
        self.source = source
        self.rules = rules
        self.selection = selection
        self.spark = apply_default_settings(source.spark)
        self._given = overrides
        for name, df in overrides.items():
            df = (
                df if name in _REFERENCE_TABLES else schemas.conform_to_schema(df, name)
            )
            setattr(self, name, filter_selected_files(df, self._selection_in(name)))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> Inputs:
        """Create inputs from a folder containing one ``<table>.parquet`` per table."""
        return cls(FolderSource(spark, str(folder)), rules)

    @once
    def parameter_registry(self) -> DataFrame:
        """The approved shared parameters: ``guid`` and ``name``."""
        return registry.registered_parameters(self.registry_lines)

    @once
    def system_families(self) -> DataFrame:
        """The built-in families, which need no catalogue entry."""
        return workbooks.system_families(self.workbook_rows)

    def with_standards(
        self,
        registry_file: str | None = None,
        system_workbooks: str | None = None,
        skip_damaged: bool = False,
    ) -> Inputs:
        """Return a copy that reads the standards from text and workbook files instead of tables.

        A corrupt workbook would silently lower scores, so it fails the job unless ``skip_damaged``
        is set.
        """
        overrides = {}
        if registry_file:
            overrides["parameter_registry"] = registry.read_registry(
                self.spark, registry_file
            )
        if system_workbooks:
            layout = workbooks.SYSTEM_FAMILIES
            workbook_rows = workbooks.read_workbooks(
                self.spark, system_workbooks, layout, skip_damaged
            )
            overrides["system_families"] = workbooks.system_families(workbook_rows)
        return self.replace(**overrides)

    def replace(self, **overrides: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden. Source tables are reloaded."""
        return Inputs(
            self.source, self.rules, self.selection, **{**self._given, **overrides}
        )

    def only(self, selection: FileSelection) -> Inputs:
        """Return a copy filtered to the selected files, reusing any loaded non-content tables."""
        filtered = Inputs(self.source, self.rules, selection, **self._given)
        shared_tables = {*schemas.COLUMNS, *_REFERENCE_TABLES}.difference(
            schemas.CONTENT_TABLES
        )
        vars(filtered).update(
            (name, vars(self)[name]) for name in shared_tables & vars(self).keys()
        )
        return filtered

    def open(self, tables: Iterable[str] = AUDIT_INPUTS) -> Inputs:
        """Open tables eagerly to fail fast on missing columns or type mismatches."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in tables))
        return self

    def _selection_in(self, table: str) -> FileSelection | None:
        return self.selection if table in schemas.CONTENT_TABLES else None
