"""Tests that the ML models detect known patterns in synthetic portfolios."""

from __future__ import annotations

import json
import random

import pytest
from plumbline.learning import groups, sections
from plumbline.queries.defaults import build_audit
from tests.support.brute_force import assert_local_optimum
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.portfolios import Portfolio

LENGTH = -20
IDS_BY_SECTION = {"АР": (1, 2), "КР": (3, 4), "ОВ": (5, 6)}
MISFILED = 1001
EXOTIC = 1002
OVERSIZED = 1003
UNNAMED = 1004


@pytest.fixture(scope="module")
def trades(tmp_path_factory) -> str:
    """Write 40 typical files per section, three АР outliers and one with no section in its name."""
    rng, p = random.Random(0), Portfolio()
    p.add("projects", 1, "Only", "active")
    for category in range(1, 7):
        p.add("categories", category, "CAT", "Parts", "Model", "Модель", None, 1)

    def add_model_file(
        file_id: int, name: str, section: str, family: str = "Stock", scale: float = 1
    ) -> None:
        p.add("model_files", file_id, 1, name)
        p.add("parameter_defs", file_id, LENGTH, "Length", 0, "0")
        for element_id in range(6):
            category = IDS_BY_SECTION[section][element_id % 2]
            family_name = f"{family} {category}/{rng.randrange(2)}"
            p.element(file_id, element_id, family_name, None, category)
            length = rng.choice([1.0, 2.0]) * (scale if element_id < 2 else 1)
            p.values(file_id, element_id, {LENGTH: length})

    for file_id in range(120):
        section = list(IDS_BY_SECTION)[file_id % 3]
        add_model_file(file_id, f"M_{section}", section)
    add_model_file(MISFILED, "M_АР", "ОВ")
    add_model_file(EXOTIC, "M_АР", "АР", family="Exotic")
    add_model_file(OVERSIZED, "M_АР", "АР", scale=304.8)
    add_model_file(UNNAMED, "M", "КР")
    return p.write(tmp_path_factory.mktemp("trades"))


@pytest.mark.parametrize(("kept", "expected"), [([0], None), ([0, 1], "КР")])
def test_section_prediction_with_zero_or_one_training_file(
    spark, trades, tmp_path, kept, expected
):
    audit = build_audit(spark, trades)
    subset_df = audit.named_types.filter(audit.named_types.file_id.isin(kept))
    predictions = sections.train_and_predict(subset_df, audit.rules, str(tmp_path))
    assert_rows_equal(
        predictions.select("predicted_section", "confidence"),
        [(expected, expected and 1.0)] * len(kept),
    )


@pytest.mark.parametrize("distinct", [1, 2, 4, 300])
def test_quality_clusters_are_deterministic_local_optima(spark, distinct):
    rng = random.Random(distinct)
    points = [
        tuple(rng.expovariate(1) for _ in groups.RATES) for _ in range(distinct - 1)
    ]
    points += [(1e6,) * 5] + points[:1] * distinct
    schema = "project_id bigint, " + ", ".join(
        f"{rate} double" for rate in groups.RATES
    )
    rates = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], schema
    )
    clustered_rows = collect_rows(groups.cluster_by_quality(rates))
    assert_local_optimum([(row[1:-1], row[-1]) for row in clustered_rows])
    assert_rows_equal(groups.cluster_by_quality(rates.repartition(7)), clustered_rows)
