"""Audit multiple weekly snapshots of projects whose file lists are append-only."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.audits import parameters
from plumbline.keys import PROJECT_KEY, SECTION_KEY
from plumbline.operators import elements, snapshots
from plumbline.operators.joins import COPIES
from plumbline.plans.audit import FAMILY_COLUMNS, Audit
from plumbline.plans.content import Content
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import once, run_concurrently


class CumulativeAudit(Audit):
    """An `Audit` that evaluates each project only at the ``times`` when it has new files.

    A file belongs to every later snapshot, so joining its content to all of them would multiply
    the row count by the number of weeks. Instead, each file is aggregated once, at its first
    snapshot. Facts that are new to a project or section are propagated to later snapshots. The only
    file-level rows propagated are base points, levels, export views, links and names with
    duplicate definitions.

    Supports `totals` and `fault_counts`. The ``copies`` column of `section_statuses` is not broken
    down by snapshot.
    """

    def __init__(
        self, content: Content, files: DataFrame, times: Sequence[datetime]
    ) -> None:
        self.calendar, self._arrivals = run_concurrently(
            content.inputs.spark,
            lambda: materialize(snapshots.revision_calendar(files, times), "calendar"),
            lambda: materialize(snapshots.arrivals(files, times), "arrivals"),
        )
        snapshot_files = self._from_then_on(self._arrivals)
        super().__init__(content.inputs, snapshot_files, content.checks, content)

    def at_all_times(self, results: DataFrame) -> DataFrame:
        """Forward-fill each project's results to the snapshots in which it was unchanged."""
        return snapshots.forward_fill(results, self.calendar)

    def _from_then_on(self, facts: DataFrame) -> DataFrame:
        """Propagate each row to the later snapshots in which its project changed."""
        changed_snapshots = self.calendar.filter("seen_at = snapshot").select(
            *PROJECT_KEY
        )
        dated_facts = facts.withColumnRenamed("snapshot", "since")
        return (
            dated_facts.join(changed_snapshots, "project_id")
            .filter("snapshot >= since")
            .drop("since")
        )

    def _variants(
        self, definitions: DataFrame, variant_columns: list[str]
    ) -> DataFrame:
        """Propagate a variant only when it first appears or reappears with a lower file id."""
        variants = parameters.get_definition_variants(
            elements.join_audited_files(definitions, self._arrivals), variant_columns
        )
        variant_window = Window.partitionBy(
            "project_id", "parameter_id", *variant_columns
        )
        min_file_id = F.min("file_id").over(variant_window.orderBy("snapshot"))
        variant_changes = (
            variants.withColumn("lowest", min_file_id)
            .filter("file_id = lowest")
            .drop("lowest")
        )
        return self._from_then_on(variant_changes)

    def _used_parameters(self, parameter_usage: DataFrame) -> DataFrame:
        audited_usage = elements.join_audited_files(parameter_usage, self._arrivals)
        first_use = F.min("snapshot").alias("snapshot")
        return self._from_then_on(
            audited_usage.groupBy("project_id", "parameter_id").agg(first_use)
        )

    def _evidence_rows(self) -> DataFrame:
        """Return the evidence rows with duplicates merged ahead of the join to snapshots."""
        return self.content.evidence(merged=True)

    def _scored_families(self) -> DataFrame:
        return self._section_families

    @once
    def _section_families(self) -> DataFrame:
        """Return each section's families, propagated from the snapshot where they first appear.

        Only elements without a family name are counted, so only they are grouped by arrival.
        """
        enriched_families = elements.place(
            self.content.type_families(), self._arrivals, self.inputs
        )
        group_columns = [
            name
            for name in (*SECTION_KEY, *FAMILY_COLUMNS)
            if name not in ("snapshot", COPIES)
        ]
        arrival = F.when(F.col("family_name").isNull(), F.col("snapshot")).alias(
            "arrival"
        )
        first_seen = enriched_families.groupBy(*group_columns, arrival).agg(
            F.min("snapshot").alias("snapshot"), F.sum(COPIES).alias(COPIES)
        )
        return materialize(self._from_then_on(first_seen.drop("arrival")), "families")
