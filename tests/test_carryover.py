"""Tests for incremental weekly audits, which skip unchanged projects but must match a full audit."""

from __future__ import annotations

from dataclasses import replace

import pytest

from plumbline import Inputs, Rules
from plumbline.plans.carryover import standards_fingerprint
from plumbline.plans.growth import CumulativeAudit


@pytest.fixture
def audited(monkeypatch) -> set[int]:
    """Record the ids of the projects audited during the test."""
    project_ids = set()
    original_init = CumulativeAudit.__init__

    def spy_init(audit, content, files, times) -> None:
        project_ids.update(row.project_id for row in files.collect())
        original_init(audit, content, files, times)

    monkeypatch.setattr(CumulativeAudit, "__init__", spy_init)
    return project_ids


def test_fingerprint_changes_with_each_standard_and_ignores_row_order(
    spark, traced_folder
):
    inputs = Inputs.from_folder(spark, traced_folder)
    reordered = inputs.replace(family_catalog=inputs.family_catalog.repartition(3))
    assert standards_fingerprint(reordered) == standards_fingerprint(inputs)
    variants = [inputs, Inputs(inputs.source, replace(Rules(), level_marker="Level"))]
    for name in (
        "categories",
        "family_catalog",
        "parameter_registry",
        "system_families",
    ):
        df = getattr(inputs, name)
        variants.append(inputs.replace(**{name: df.union(df.limit(1))}))
    assert len(set(map(standards_fingerprint, variants))) == len(variants)
