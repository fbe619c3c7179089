"""Test the audit against hand-computed results, including edge cases in the rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plumbline import Audit, Inputs, Rules
from plumbline.audits import faults
from plumbline.audits.scorecard import METRICS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.portfolios import (
    ANGLE,
    APPROVED,
    BASE_POINT,
    CROP,
    DOORS,
    EAST,
    ELEVATION,
    HEIGHT,
    IN_PLACE,
    KIND,
    LEVEL,
    NAME,
    NORTH,
    BASELINE_SCORES,
    BASELINE_STATUSES,
    VIEW_NAME,
    Portfolio,
    make_baseline_portfolio,
    to_value_columns,
)

RUN_TIME = datetime(2024, 4, 15)
COORDINATES, LEVELS, VIEWS, LINKS, PARAMETERS, FAMILIES = METRICS
_IDS_PER_CASE = 100


def build_audit(spark, folder: str, **options) -> Audit:
    return Audit.of_all_files(Inputs.from_folder(spark, folder, **options), RUN_TIME)


@pytest.fixture(scope="module")
def traced(spark, traced_folder) -> Audit:
    return build_audit(spark, traced_folder)


def test_scorecard_matches_baseline(traced):
    assert_rows_equal(traced.scorecard, [(RUN_TIME, *row) for row in BASELINE_SCORES])


def test_baseline_covers_all_eleven_family_statuses(traced):
    statuses_df = traced.element_statuses.filter("file_id = 11 and is_scorable")
    expected = [(element_id, status) for element_id, _, _, status in BASELINE_STATUSES]
    assert_rows_equal(statuses_df.select("element_id", "status"), expected)


def test_findings_identify_problem_element_and_subject(traced):
    assert_rows_equal(
        traced.findings.filter("file_id = 13").select(
            "problem", "element_id", "subject"
        ),
        [
            ("coordinates", 1, None),
            ("level_elevation", 4, "КР_-1,524_B1"),
            ("view", None, "missing"),
            ("parameter_origin", None, "Code"),
            ("family", 22, "Thing__"),
        ],
    )


def test_accessing_result_of_disabled_check_raises(spark, traced_folder):
    audit = Audit.of_all_files(
        Inputs.from_folder(spark, traced_folder), RUN_TIME, ["views"]
    )
    with pytest.raises(ValueError, match="without the levels check"):
        audit.checked_levels.count()


@dataclass(frozen=True)
class ScorecardCase:
    """A change to the baseline portfolio, with project 1's expected score overrides or rejections."""

    change: Callable[[Portfolio], object]
    moves: dict[tuple[str, str], float] = field(default_factory=dict)
    rejections: dict[str, int | None] = field(default_factory=dict)
    overflows: bool = False


def set_value(
    file_id: int, element_id: int, parameter_id: int, value: object
) -> Callable:
    def mutate(p: Portfolio) -> None:
        key = {
            "file_id": file_id,
            "element_id": element_id,
            "parameter_id": parameter_id,
        }
        p.remove("instance_values", **key)
        p.values(file_id, element_id, {parameter_id: value})

    return mutate


def export_file_11_again(p: Portfolio) -> None:
    p.change("model_files", {"file_name": "A_АР.rvt"}, file_id=12)
    p.remove("instance_values", file_id=12, element_id=4)
    p.level(12, 4, "АР_+3.048_L2", 11.0)
    p.level(12, 5, "Roof", 11.0)


def set_one_correct_family(total: int) -> Callable:
    def mutate(p: Portfolio) -> None:
        p.remove("element_instances", file_id=13, element_id=21)
        for i in range(total - 2):
            p.element(13, 100 + i, f"Other {i:03}")

    return mutate


def lose_the_type_of_a_twice_flagged_element(p: Portfolio) -> None:
    p.remove("element_types", file_id=11, type_id=1026)
    p.values(11, 26, {IN_PLACE: 0})


def duplicate_base_point(
    file_id: int, total_copies: int, north: object = None
) -> Callable:
    def mutate(p: Portfolio) -> None:
        if north is not None:
            set_value(file_id, 1, NORTH, north)(p)
        rows = p.find("instance_values", file_id=file_id, element_id=1)
        p.tables["instance_values"] += [dict(row) for row in rows * (total_copies - 1)]

    return mutate


def give_a_base_point_1000_values_per_axis(p: Portfolio) -> None:
    for i in range(1, 1000):
        p.values(11, 1, dict.fromkeys((NORTH, EAST, HEIGHT, ANGLE), 1000.0 + i))


def give_a_level_1000_names_and_elevations(p: Portfolio) -> None:
    for i in range(1, 1000):
        p.values(13, 4, {NAME: f"Unknown {i}", ELEVATION: float(i)})


def give_a_view_1000_names_and_flags(p: Portfolio) -> None:
    for i in range(1000):
        p.values(10, 2, {VIEW_NAME: f"navis {i}", CROP: i})


CASES = {
    "a repeated level marker doubles the level": ScorecardCase(
        lambda p: p.values(13, 4, {KIND: LEVEL}), {("КР", LEVELS): 3}
    ),
    "two datum points switch the coordinate audit off": ScorecardCase(
        lambda p: p.values(10, 1, {KIND: BASE_POINT}),
        {("АР", COORDINATES): 0, ("КР", COORDINATES): 0},
    ),
    "a datum without an angle flags every point": ScorecardCase(
        lambda p: p.remove("instance_values", file_id=10, parameter_id=ANGLE),
        {("РФ", COORDINATES): 1, ("АР", COORDINATES): 2},
    ),
    "copies are multiplied and never paired up": ScorecardCase(
        duplicate_base_point(12, 1000), {("АР", COORDINATES): 1000**5}
    ),
    "different coordinates are multiplied too": ScorecardCase(
        give_a_base_point_1000_values_per_axis, {("АР", COORDINATES): 1000**4}
    ),
    "so are the names and elevations of a level": ScorecardCase(
        give_a_level_1000_names_and_elevations,
        {("КР", LEVELS): 999 * 1000 + 1000 + 1000},
    ),
    "and the names and flags of a view": ScorecardCase(
        give_a_view_1000_names_and_flags, {("РФ", VIEWS): 1}
    ),
    "more points in place than a bigint holds are no error": ScorecardCase(
        duplicate_base_point(11, 6300)
    ),
    "more misplaced points than that leave the project out": ScorecardCase(
        duplicate_base_point(12, 6300), overflows=True
    ),
    "more malformed points than that reject it without a count": ScorecardCase(
        duplicate_base_point(11, 6300, north="x"), rejections={"bad_coordinate": None}
    ),
    "an elevation may have a decimal comma": ScorecardCase(
        set_value(13, 4, ELEVATION, "-5,0"), {("КР", LEVELS): 0}
    ),
    "a null elevation is no fault": ScorecardCase(
        set_value(13, 4, ELEVATION, None), {("КР", LEVELS): 0}
    ),
    "without datum levels every level is unknown": ScorecardCase(
        lambda p: [
            p.remove("instance_values", file_id=10, element_id=e) for e in (4, 5, 6)
        ],
        {("РФ", LEVELS): 0, ("АР", LEVELS): 4},
    ),
    "equally named files share a duplicate message": ScorecardCase(
        export_file_11_again, {("АР", LEVELS): 5}
    ),
    "a null guid makes a project parameter unknown": ScorecardCase(
        lambda p: p.change("parameter_defs", {"guid": None}, parameter_id=101),
        {("АР", PARAMETERS): 0},
    ),
    "a parameter takes its smallest name in the project": ScorecardCase(
        lambda p: p.add("parameter_defs", 14, -1002053, "Another name", 0, "0"),
        {("АР", LINKS): 0},
    ),
    "a suffix copy of a name in another file is scored": ScorecardCase(
        lambda p: p.element(13, 23, "Draf", category=None), {("АР", FAMILIES): 0.18}
    ),
    "an element under two types inherits from both": ScorecardCase(
        lambda p: p.add("element_instances", 11, 31, 1026, DOORS),
        {("АР", FAMILIES): 0.22},
    ),
    "one eighth is 0.12": ScorecardCase(
        set_one_correct_family(8), {("КР", FAMILIES): 0.12}
    ),
    "one fortieth is 0.03": ScorecardCase(
        set_one_correct_family(40), {("КР", FAMILIES): 0.03}
    ),
    "project names don't matter": ScorecardCase(
        lambda p: p.change("projects", {"project_name": None})
    ),
    "a file without a name": ScorecardCase(
        lambda p: p.change("model_files", {"file_name": None}, file_id=14),
        rejections={"null_file_name": 1},
    ),
    "a missing type": ScorecardCase(
        lose_the_type_of_a_twice_flagged_element, rejections={"null_family_name": 1}
    ),
    "a coordinate with a comma": ScorecardCase(
        set_value(11, 1, NORTH, "1,5"), rejections={"bad_coordinate": 1}
    ),
    "a null coordinate": ScorecardCase(
        set_value(11, 1, NORTH, None), rejections={"bad_coordinate": 1}
    ),
    "an empty elevation": ScorecardCase(
        set_value(11, 5, ELEVATION, ""), rejections={"bad_elevation": 1}
    ),
    "an unreadable height in a datum level's name": ScorecardCase(
        set_value(10, 5, NAME, "АР_+x"), rejections={"bad_level_name": 1}
    ),
}


@pytest.fixture(scope="module")
def all_cases(spark, tmp_path_factory) -> Audit:
    """Audit all cases as separate projects in one portfolio, which also tests project isolation."""
    combined = make_baseline_portfolio()
    for i, case in enumerate(CASES.values(), start=1):
        case_portfolio = make_baseline_portfolio()
        case.change(case_portfolio)
        combined.absorb(case_portfolio, i * _IDS_PER_CASE)
    return build_audit(spark, combined.write(tmp_path_factory.mktemp("cases")))


@pytest.fixture(scope="module")
def all_rejections(all_cases) -> list[tuple]:
    return collect_rows(all_cases.rejected_projects)


def apply_score_overrides(overrides: dict[tuple[str, str], float]) -> list[tuple]:
    return [
        (
            project,
            section,
            *map(overrides.get, [(section, metric) for metric in METRICS], scores),
        )
        for project, section, *scores in BASELINE_SCORES
    ]


@pytest.mark.parametrize("name", CASES)
def test_edge_case(all_cases, all_rejections, name):
    case = CASES[name]
    offset = (list(CASES).index(name) + 1) * _IDS_PER_CASE
    scores_df = all_cases.scorecard.withColumn(
        "project_id", F.col("project_id") - offset
    )
    is_scored = not (case.rejections or case.overflows)
    expected = [
        row for row in apply_score_overrides(case.moves) if row[0] != 1 or is_scored
    ]
    assert_rows_equal(
        scores_df.filter("project_id between 1 and 4").drop("datetime"), expected
    )
    rejection_counts = {
        reason: count
        for _, project, reason, count in all_rejections
        if project == offset + 1
    }
    assert rejection_counts == case.rejections


def test_full_run_and_validation_reject_same_projects(all_cases, all_rejections):
    assert_rows_equal(faults.rejected_projects(all_cases.totals), all_rejections)


def test_handles_duplicate_guids_and_null_ids_in_standards(spark, tmp_path):
    p = make_baseline_portfolio()
    p.remove("parameter_defs", parameter_id=101)
    p.register("PARAM\tg-1\tMark")
    p.add("family_catalog", None, None, "Thing", None, APPROVED)
    overrides = {("АР", PARAMETERS): 1, ("АР", FAMILIES): 0.27, ("КР", FAMILIES): 1.0}
    assert_rows_equal(
        build_audit(spark, p.write(tmp_path)).scorecard.drop("datetime"),
        apply_score_overrides(overrides),
    )


def test_element_duplicated_in_four_tables_does_not_overflow(spark, tmp_path):
    p = make_baseline_portfolio()
    for table in ("element_instances", "element_types", "file_families"):
        p.tables[table] += p.find(table, file_id=40) * 60_000
    p.tables["categories"] += p.find("categories", category_id=DOORS) * 60_000
    audit = build_audit(spark, p.write(tmp_path))
    assert_rows_equal(audit.scorecard.drop("datetime"), BASELINE_SCORES)
    assert_rows_equal(audit.rejected_projects, [])


def test_base_point_combinations_are_distributed_across_tasks(spark, tmp_path):
    p = make_baseline_portfolio()
    for i in range(1, 33):
        p.values(11, 1, dict.fromkeys((NORTH, EAST, HEIGHT, ANGLE), 1000.0 + i))
    points_df = build_audit(spark, p.write(tmp_path)).base_points.filter("file_id = 11")
    rows_per_task = [
        count for _, count in points_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 33**4 and max(rows_per_task) < 33**4 / 3


def test_custom_rules_are_applied(spark, tmp_path):
    p = make_baseline_portfolio()
    p.change("instance_values", to_value_columns("Storey"), value_str=LEVEL)
    rules = Rules(
        level_marker="Storey", accepted_workset_tokens=("#", "Walls", "Floors")
    )
    scores_df = build_audit(spark, p.write(tmp_path), rules=rules).scorecard
    assert_rows_equal(
        scores_df.drop("datetime"), apply_score_overrides({("АР", LINKS): 0})
    )
