"""Tests that digests stay equivalent to their source content as files arrive or inputs change."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from plumbline import Audit, FolderSource, History, Inputs, Rules
from plumbline.operators import snapshots
from plumbline.plans.digests import Digests, DigestStore, digest
from plumbline.queries.defaults import get_audited_files
from plumbline.streaming.exports import snapshot_refresh
from tests.support.compare import assert_table_equal, run_reference_sql
from tests.support.portfolios import MONDAY, make_arrow_table
from tests.support.sources import FaultInjectingSource

FIRST = MONDAY + timedelta(weeks=1)
SECOND = MONDAY + timedelta(weeks=2)


def land_and_refresh(
    source: FaultInjectingSource, new_files: list[dict], folder: Path
) -> History:
    """Append rows to ``model_files`` and process the backlog with a new streaming job."""
    pq.write_to_dataset(
        make_arrow_table("model_files", new_files), folder / "model_files.parquet"
    )
    stream = FolderSource(source.spark, str(folder)).stream("model_files")
    snapshot_refresh(stream, Inputs(source), f"{folder}/job").catch_up()
    return History(source.spark, f"{folder}/job")


def test_digest_totals_match_reference_without_rereading_content(spark, unruly_folder):
    inputs = Inputs.from_folder(spark, unruly_folder)
    source = FaultInjectingSource(spark, unruly_folder)
    source.allow_only([])
    content = Digests(digest(inputs, inputs.model_files), Inputs(source))
    totals = Audit(content.inputs, get_audited_files(inputs), content=content).totals
    assert_table_equal(
        totals.drop("snapshot"), run_reference_sql("scorecard_breakdown", unruly_folder)
    )


def test_digests_are_invalidated_when_rules_or_categories_change(
    spark, traced_folder, tmp_path
):
    inputs = Inputs.from_folder(spark, traced_folder)
    store = DigestStore(inputs, str(tmp_path))
    assert (
        store.add_missing(
            snapshots.with_snapshot_time(inputs.model_files, FIRST), [FIRST]
        )
        == []
    )
    assert not DigestStore(inputs.replace(), str(tmp_path)).read().isEmpty()
    inputs_with_new_marker = Inputs(
        inputs.source, replace(Rules(), level_marker="Level")
    )
    inputs_without_links = inputs.replace(
        categories=inputs.categories.filter("category_id = 1")
    )
    for changed_inputs in (inputs_with_new_marker, inputs_without_links):
        assert DigestStore(changed_inputs, str(tmp_path)).read().isEmpty()
