"""Tests for the reports that supplement the scorecard, using hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from plumbline.queries import exports, reports
from plumbline.sources.workbooks import ASSIGNMENTS, SCOPE
from tests.support.compare import assert_rows_equal
from tests.support.portfolios import (
    APPROVED,
    DOORS,
    LINKS,
    MONDAY,
    Portfolio,
    make_baseline_portfolio,
    to_value_columns,
)

WEEK = timedelta(weeks=1)
# Query name -> (filter predicate, expected rows for `extended_folder`).
EXPECTED_RESULTS = {
    "coordinate_consensus": (
        "true",
        [
            (1, 100.0, 200.0, 0.0, 15.0, 2, 3, True),
            (4, 1.0, 2.0, 3.0, 4.0, 1, 1, False),
        ],
    ),
    "datum_coverage": (
        "true",
        [
            (1, 5, 1, 1, 3, 1, True),
            (4, 1, 0, 0, 0, 0, False),
            (5, 2, 0, 0, 0, 2, False),
        ],
    ),
    "level_datum_drift": (
        "true",
        [
            (1, "АР", 11, 4, "АР_+3.048_L2", 3353, 3048, 305),
            (1, "АР", 12, 4, "АР_+3.048_L2", 0, 3048, -3048),
            (1, "КР", 13, 4, "КР_-1,524_B1", -1829, -1524, -305),
        ],
    ),
    "level_nearest_datum": (
        "element_id = 5",
        [
            (1, 11, 5, "Roof", 3353, "АР_+3.048_L2", 305),
            (4, 40, 5, "АР_+3.048_L2", 3048, None, None),
        ],
    ),
    "link_targets": (
        "true",
        [
            (1, 11, "A_РФ.rvt", 1, 10),
            (1, 11, "gone.rvt", 0, None),
            (1, 12, "A_АР.rvt", 1, 11),
            (1, 13, "A_КЖ.rvt", 0, None),
        ],
    ),
    "link_hops_to_datum": (
        "file_id < 14",
        [(1, 10, 0, 10), (1, 11, 1, 10), (1, 12, 2, 10), (1, 13, None, None)],
    ),
    "suffix_copy_roots": ("true", [(1, "Door1", "Door", 1), (1, "Door11", "Door", 2)]),
    "family_name_suggestions": (
        "true",
        [
            ("Door1", 1, "Door", 1),
            ("Stair", 1, None, None),
            ("Gate", 1, None, None),
            ("Thing", 2, None, None),
        ],
    ),
    # 1/10 of the АР families plus 1/3 of the КР families. Rejected project 5 is excluded.
    "family_fix_priorities": ("family_key = 'Thing__'", [("Thing__", 1, 2, 0.433333)]),
    "unused_types": ("true", [(4, 40, 7, "Spare", 2)]),
    "category_tree_counts": (
        "true",
        [(DOORS, 1, 18, 20), (LINKS, 0, 4, 4), (3, 0, 2, 2)],
    ),
    "value_conflicts": ("true", [(1, 11, 20, 100, 1, 1, 2)]),
    "catalog_conflicts": ("true", [(2, 1, 2, 1, 1, 2, True)]),
    "family_upgrade_plan": (
        "true",
        [
            (1, 11, "Door", 1, 2, 1, 1, 1),
            (1, 11, "Pump", 2, 1, 1, None, None),
            (1, 11, "Fan", 3, 1, 1, None, None),
        ],
    ),
    "family_lineages": ("lineage_id = 1", [(1, 1, 2, 2), (9, 1, 2, 1)]),
    "catalog_adoption": (
        "family_id = 1",
        [(1, 1, True, 2, 4, 5, 5 / 6), (1, 2, False, 1, 1, 1, 1 / 6)],
    ),
    "parameter_fill_rates": (
        "true",
        [(1, "АР", 100, "Mark", 13, 1, 1 / 13), (1, "КР", 100, "Mark", 3, 0, 0.0)],
    ),
    "shared_parameter_adoption": (
        "true",
        [("g-1", True, "Mark", 1, 1, 0), ("g-x", False, None, 1, 1, 0)],
    ),
    "section_family_coverage": ("true", [(1, "КР", 1, 1, 2)]),
    "worst_projects": ("section = 'АР'", [("АР", 1, 1, "Alpha", 9, 0.3)]),
    "scorecard_by_region": (
        "section in ('КР', 'ОВ')",
        [("North", "КР", 1, 4, 0.67), (None, "ОВ", 1, 2, 1.0)],
    ),
    "lead_worklists": (
        "section in ('КР', 'Прочее', 'ОВ') and project_id != 5",
        [
            ("Kim", 1, "КР", "lead", 5, 1),
            ("Lee", 1, "КР", "lead", 5, 1),
            ("Sam", 1, "Прочее", "responsible", 1, 1),
            (None, 4, "ОВ", "unassigned", 2, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def extended_folder(tmp_path_factory) -> str:
    """Write the baseline portfolio with extra rows that exercise each report."""
    p = make_baseline_portfolio()
    p.add("projects", 5, "Rejected", "active")
    p.add("model_files", 50, 5, "R_АР.rvt")
    p.add("model_files", 51, 5, None)
    p.element(50, 20, "Thing")
    p.add("categories", 3, "HANDLES", "Handles", "Model", "Модель", DOORS, 1)
    p.element(12, 21, "Door11", category=3)
    p.element(12, 22, "Gate", (9, 1), category=3)
    p.add("element_types", 40, 7, "Standard", "Spare")
    for type_id, file_id in ((7, 40), (7, 40), (1020, 11)):
        p.add("type_values", type_id, 100, file_id, **to_value_columns("y"))
    p.add("family_catalog", 2, 1, "Pump", 1, APPROVED)
    scope = [list(SCOPE.headers.values()), ["Walls", "Wall"], ["Beams", "Beam"]]
    p.sheet("scope.xlsx", "scope", 1, "КР_Семейства", scope)
    alpha = {"project_name": "Alpha", "region": "North", "responsible": "Sam"}
    leads = enumerate(["Kim", "Lee", "Kim"])
    assignments = [
        alpha | {"lead_kr": lead, "building": building} for building, lead in leads
    ]
    cells = [
        [str(row.get(name, "")) for name in ASSIGNMENTS.headers] for row in assignments
    ]
    headers = list(ASSIGNMENTS.headers.values())
    p.sheet("people.xlsx", "assignments", 1, ASSIGNMENTS.sheets[0], [headers, *cells])
    return p.write(tmp_path_factory.mktemp("extended"))


def test_exports_are_compared_by_content_not_id(spark, tmp_path):
    def add_export(
        file_id: int, name: str, elements: list[tuple[int, str, str]]
    ) -> None:
        p.add("model_files", file_id, 1, name, MONDAY + file_id * WEEK)
        p.add("parameter_defs", file_id, 100 + file_id, "Colour", 0, "0")
        for element_id, family, colour in elements:
            p.element(file_id, element_id, family, (1, 1))
            p.add(
                "type_values",
                element_id + 1000,
                100 + file_id,
                file_id,
                **to_value_columns(colour),
            )

    p = Portfolio()
    before = [(1, "Door", "red"), (2, "Door", "blue")]
    p.add("projects", 1, "Alpha", "active")
    cases = {
        "renumbered": ([(7, "Door", "blue"), (2, "Door", "red")], (0, 0, 0, 2)),
        "family swapped": ([(1, "Window", "red"), before[1]], (0, 0, 1, 1)),
        "type value changed": ([(1, "Door", "green"), before[1]], (0, 0, 1, 1)),
        "one more of the same": ([*before, (3, "Door", "red")], (1, 0, 0, 2)),
        "emptied": ([], (0, 2, 0, 0)),
    }
    for index, (name, (after, _)) in enumerate(cases.items()):
        add_export(2 * index, name, before)
        add_export(2 * index + 1, name, after)
    changes = exports.export_changes(spark, p.write(tmp_path))
    assert_rows_equal(
        changes.select("file_name", "added", "removed", "changed", "unchanged"),
        [(name, *counts) for name, (_, counts) in cases.items()],
    )


def test_exporting_fixed_model_closes_its_finding(spark, tmp_path):
    p = make_baseline_portfolio()
    p.add("model_files", 15, 1, "other.rvt", MONDAY + WEEK, MONDAY + WEEK)
    p.add("model_files", 41, 4, "D_ОВ.rvt", MONDAY + 2 * WEEK, MONDAY + 2 * WEEK)
    for definition in p.find("parameter_defs", file_id=40):
        p.add("parameter_defs", **definition | {"file_id": 41})
    p.view(41, 1, "navis")
    p.level(41, 77, "L1", 0.0)
    key_prefix = (4, "ОВ", "D_ОВ.rvt", "level_name")
    assert_rows_equal(
        reports.finding_ages(spark, p.write(tmp_path)).filter("project_id = 4"),
        [
            (*key_prefix, "L1", MONDAY + WEEK, MONDAY + 3 * WEEK, 3, True),
            (*key_prefix, "АР_+3.048_L2", MONDAY + WEEK, MONDAY + 2 * WEEK, 2, False),
        ],
    )
