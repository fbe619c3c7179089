"""Tests for how much file content the jobs broadcast through the driver and shuffle."""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace
from typing import Any

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from plumbline import Audit, Inputs
from plumbline.audits import families, levels, parameters
from plumbline.functions.text import contains_ignore_case
from plumbline.operators.files import push_down_file_filter
from plumbline.operators.joins import BloomFilter, sum_copies
from plumbline.plans.digests import Digests, digest
from plumbline.queries import exports
from plumbline.runtime.session import run_concurrently
from plumbline.sources import selection
from tests.support.compare import (
    assert_rows_equal,
    assert_table_equal,
    run_reference_sql,
)
from tests.support.plans import broadcast_content, shuffled_rows
from tests.support.portfolios import (
    DOORS,
    DRAFT,
    ELEVATION,
    IN_PLACE,
    MONDAY,
    NAME,
    WORKSET,
    make_baseline_portfolio,
)

BULK_ROW_COUNT = 5000


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory) -> str:
    """Write the baseline portfolio with many valid doors and parameters added to one file."""
    portfolio = make_baseline_portfolio()
    portfolio.add("element_types", 10, 90_000, "Standard", "Door")
    for n in range(100_000, 100_000 + BULK_ROW_COUNT):
        portfolio.add("element_instances", 10, n, 90_000, DOORS, 90_000)
        portfolio.values(10, n, {WORKSET: "Doors", NAME: f"Door {n}"})
        portfolio.add("parameter_defs", 10, -n, f"Setting {n}", 0, "0")
    portfolio.values(10, 100_000, {IN_PLACE: 1})
    return portfolio.write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture
def crowded(spark, crowded_folder) -> Audit:
    return Audit.of_all_files(Inputs.from_folder(spark, crowded_folder), MONDAY)


def traffic(rows: DataFrame) -> int:
    """Assert that no file content is broadcast and return the shuffled row count."""
    assert broadcast_content(rows) == set()
    return shuffled_rows(rows)


@pytest.fixture
def watch(monkeypatch) -> Callable[[Callable[[DataFrame], Any]], list[Any]]:
    """Return a function that starts recording a metric for each DataFrame written to Parquet."""

    def start_recording(metric_fn: Callable[[DataFrame], Any]) -> list[Any]:
        metrics = []
        original_write = DataFrameWriter.parquet

        def record_write(writer: DataFrameWriter, path: str) -> None:
            metrics.append(metric_fn(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        return metrics

    return start_recording


@pytest.fixture(scope="module")
def varied_folder(tmp_path_factory) -> str:
    """Write the baseline portfolio plus many unique parameters, families and levels in one file."""
    portfolio = make_baseline_portfolio()
    for n in range(100_000, 100_000 + BULK_ROW_COUNT):
        portfolio.add("parameter_defs", 11, -n, f"Setting {n}", 0, "0")
        portfolio.element(11, n, f"Family {n}")
        portfolio.values(11, n, {-n: "on"})
        portfolio.level(11, n + BULK_ROW_COUNT, f"Floor {n}", float(n))
    # Two custom parameters reuse built-in names; the second is only set on an unplaced type.
    portfolio.add("parameter_defs", 11, 950, "Setting 100000", 0, "0")
    portfolio.values(11, 100_000, {950: "on"})
    portfolio.add("parameter_defs", 11, 951, "Setting 100001", 0, "0")
    portfolio.add("type_values", 90_000, 951, 11, value_type=0, value_str="on")
    # One level has two elevations that match its name and one that doesn't.
    for file_id in (10, 11):
        portfolio.level(file_id, 90_000, "АР_+3.048_Roof", 10.0)
    for feet in (10.0001, 20.0):
        portfolio.values(11, 90_000, {ELEVATION: feet})
    # Two families are in the catalogue only as drafts; one of them is a suffix copy.
    for n, family in enumerate(("Hatch1", "Louvre1"), start=91_000):
        portfolio.add("family_catalog", n, n, family, 1, DRAFT)
        portfolio.element(11, n, family)
    portfolio.element(10, 91_000, "Hatch")
    return portfolio.write(tmp_path_factory.mktemp("varied"))


@pytest.fixture(scope="module")
def varied(spark, varied_folder) -> SimpleNamespace:
    """Audit `varied_folder` and return totals, findings and metrics for each materialized step."""
    steps = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        df = writer._df
        label = path.rpartition("/")[2].rpartition("-")[0]
        names = {label, *df.columns}
        input_paths = "".join(df.inputFiles())
        steps.append(SimpleNamespace(names=names, read=input_paths, moved=traffic(df)))
        original_write(writer, path)

    audit = Audit.of_all_files(Inputs.from_folder(spark, varied_folder), MONDAY)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        totals, findings = run_concurrently(
            spark, lambda: audit.totals, lambda: audit.findings
        )
    return SimpleNamespace(totals=totals, findings=findings, steps=steps)


def count_shuffled_rows(audit_result: SimpleNamespace, name: str) -> int:
    """Count the rows shuffled to materialize the tables with the given label or column name."""
    return sum(step.moved for step in audit_result.steps if name in step.names)


def test_export_changes_does_not_broadcast_content(spark, unruly_folder):
    assert broadcast_content(exports.export_changes(spark, unruly_folder)) == set()


def test_coarse_file_filter_pushdown_excludes_unselected_files(
    spark, unruly_folder, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_CELLS", 2)
    inputs = Inputs.from_folder(spark, unruly_folder)
    files_df = inputs.model_files.filter("file_id % 3 = 0")
    expected_df = inputs.instance_values.join(files_df, "file_id", "left_semi").select(
        "file_id"
    )
    assert_rows_equal(
        push_down_file_filter(files_df, inputs).instance_values.select("file_id"),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    ("limit", "most"), [("10MB", 1010), ("1k", 2500), ("-1", 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    df = session.range(10_000)
    bloom_filter = BloomFilter(session.range(0, 10_000, 10), ["id"])
    matched_ids = {n for (n,) in bloom_filter.passing(df).collect()}
    assert matched_ids >= set(range(0, 10_000, 10)) and len(matched_ids) <= most
    assert_rows_equal(
        bloom_filter.marked(df, "passes"),
        [(n, n in matched_ids) for n in range(10_000)],
    )


def test_source_integrity_does_not_broadcast_content(spark, unruly_folder, watch):
    broadcasts = watch(broadcast_content)
    counts_df = exports.source_integrity(spark, unruly_folder)
    assert_table_equal(counts_df, run_reference_sql("source_integrity", unruly_folder))
    assert broadcasts and not any(broadcasts)


def test_families_are_counted_without_shuffling_elements(crowded):
    counts_df = crowded.content.type_families()
    assert traffic(counts_df) < BULK_ROW_COUNT / 10
    doors_df = counts_df.filter("type_id = 90000").select("set_flags", "copies")
    assert_rows_equal(doors_df, [(0, BULK_ROW_COUNT - 1), (1, 1)])


def test_only_repeated_names_are_duplicate_candidates(crowded):
    candidates_df = parameters.find_duplicate_candidates(crowded.definitions)
    assert 0 < candidates_df.count() < BULK_ROW_COUNT / 100
    expected_df = parameters.find_duplicate_names(
        crowded.definitions, crowded.dictionary
    )
    assert_rows_equal(crowded.duplicate_parameters, expected_df.collect())


def test_worksets_of_ordinary_elements_are_not_shuffled(crowded, watch):
    shuffled_counts = watch(traffic)
    assert 0 < crowded.content.worksets().count() < BULK_ROW_COUNT / 10
    assert sum(shuffled_counts) < BULK_ROW_COUNT / 10


def test_per_type_family_findings_match_per_element_results(
    spark, unruly_folder, watch
):
    audit = Audit.of_all_files(Inputs.from_folder(spark, unruly_folder), MONDAY)
    has_element_columns = watch(
        lambda rows: {"element_id", "family_name"} <= set(rows.columns)
    )
    findings_df = audit.findings.filter("problem = 'family'")
    assert not any(has_element_columns) and not findings_df.isEmpty()
    assert_rows_equal(
        findings_df, families.problems(audit.element_statuses).distinct().collect()
    )


def test_names_of_unmarked_elements_are_not_materialized(crowded, watch):
    row_counts = watch(
        lambda rows: rows.count() if {"value", "section"} <= set(rows.columns) else 0
    )
    assert not crowded.level_names.isEmpty()
    assert 0 < sum(row_counts) < BULK_ROW_COUNT / 10


def test_scorecard_does_not_broadcast_content(crowded, watch):
    broadcasts = watch(broadcast_content)
    assert not crowded.scorecard.isEmpty()
    assert broadcasts and not any(broadcasts)


def test_file_selection_merges_ranges_with_small_gaps(spark):
    file_ids = (*range(0, 9000, 3), *range(50_000, 59_000, 3))
    condition = selection.FileSelection(file_ids).condition()
    assert str(condition).upper().count("BETWEEN") == 2
    assert_rows_equal(
        spark.range(60_000).toDF("file_id").filter(condition), zip(file_ids)
    )


def test_rare_violations_are_detected_in_bulk_data(varied, varied_folder):
    assert_table_equal(
        varied.totals.drop("snapshot"),
        run_reference_sql("scorecard_breakdown", varied_folder),
    )
    assert_table_equal(
        varied.findings.drop("snapshot"),
        run_reference_sql("findings_export", varied_folder),
    )


def test_values_of_valid_parameters_are_filtered_at_scan(varied):
    # Each placed type is shuffled once to determine whether its values are inherited.
    assert 0 < count_shuffled_rows(varied, "parameter-usage") < 1.1 * BULK_ROW_COUNT


def test_only_parameter_names_used_by_checks_are_resolved(varied):
    assert 0 < count_shuffled_rows(varied, "parameter-names") < BULK_ROW_COUNT / 10
    assert 0 < count_shuffled_rows(varied, "nonstandard_files") < BULK_ROW_COUNT / 10


def test_level_problems_are_detected_in_single_pass(spark):
    key_exprs = ("1 as snapshot", "1 as project_id", "'АР' as section", "1 as file_id")
    levels_df = spark.range(3).selectExpr(
        *key_exprs, "id as element_id", "'Roof' as level_name"
    )
    names_df = levels_df.selectExpr(
        "*",
        "element_id != 2 as flagged",
        "element_id = 0 as unreadable",
        "element_id - 1 as wrong_rows",
    )
    problems_df = levels.problems(names_df, levels_df.filter("element_id in (0, 2)"))
    assert problems_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert_rows_equal(
        problems_df.select("element_id", "problem"),
        [
            *((n, "level_name") for n in (0, 1)),
            *((n, "level_duplicate") for n in (0, 2)),
            *((n, "level_elevation") for n in (0, 2)),
        ],
    )


def test_level_values_are_counted_once_for_names_and_elevations(varied):
    # Each level's three values are shuffled for counting, and two of them again to join the counts.
    assert 0 < count_shuffled_rows(varied, "level-counts") < 5.1 * BULK_ROW_COUNT


def test_single_elevation_is_compared_with_level_name_without_extra_shuffle(varied):
    # Each level is shuffled by name to join with the datum, and by elevation to find duplicates.
    assert 0 < count_shuffled_rows(varied, "wrong_elevations") < 2.1 * BULK_ROW_COUNT


def test_totals_and_findings_share_one_family_lookup(varied):
    assert sum("/file_families.parquet" in step.read for step in varied.steps) == 1


def test_digests_are_built_and_read_without_shuffling_ordinary_elements(crowded, watch):
    inputs = crowded.inputs
    shuffled_counts = watch(shuffled_rows)
    digests = Digests(digest(inputs, inputs.model_files), inputs)
    assert 0 < max(shuffled_counts) < BULK_ROW_COUNT / 5
    assert shuffled_rows(digests.evidence(merged=True)) == 0


def test_contains_ignore_case_prefilters_before_regex_match(spark):
    expected = {
        "3D NAVIS": True,
        "вид nAvIs": True,
        "navİs": False,
        "Уровень": False,
        None: None,
    }
    texts_df = spark.createDataFrame(zip(expected), "text string")
    predicate = contains_ignore_case(texts_df.text, "Navis")
    assert (
        0
        <= str(predicate).lower().find("contains")
        < str(predicate).lower().find("rlike")
    )
    assert_rows_equal(texts_df.select("text", predicate), expected.items())


def test_suffix_copies_are_looked_up_only_when_they_affect_score(varied):
    assert 0 < count_shuffled_rows(varied, "offending-types") < BULK_ROW_COUNT / 10
    assert 0 < count_shuffled_rows(varied, "scored_keys") < 1.1 * BULK_ROW_COUNT


def test_link_names_are_resolved_without_shuffling_other_types(varied):
    assert 0 < count_shuffled_rows(varied, "links") < BULK_ROW_COUNT / 10


def test_bloom_filter_false_positive_rate_stays_low_as_key_count_grows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    for key_count in (0, 10_000, 1_000_000):
        bloom_filter = BloomFilter(session.range(0, 2 * key_count, 2), ["id"])
        assert (
            bloom_filter.passing(session.range(0, 2 * key_count, 2)).count()
            == key_count
        )
        assert bloom_filter.passing(session.range(1, 200_000, 2)).count() < 1000


def test_values_are_enriched_and_aggregated_in_one_shuffle(spark, varied_folder, watch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8")
    audit = Audit.of_all_files(Inputs.from_folder(session, varied_folder), MONDAY)
    shuffled_counts = watch(
        lambda rows: traffic(rows) if {"value", "section"} <= set(rows.columns) else 0
    )
    assert audit.level_heights.count() > BULK_ROW_COUNT
    # A level has three values: its marker, its name and its elevation.
    assert 0 < sum(shuffled_counts) < 3.1 * BULK_ROW_COUNT


@pytest.mark.parametrize("ids", [0, 5, 100])
def test_parameter_names_resolve_per_project_for_any_dictionary_size(spark, ids):
    key_exprs = ("id % 2 as snapshot", "id div 2 % 5 as project_id")
    files_df = spark.range(20).selectExpr(
        *key_exprs, "'АР' as section", "id div 2 as file_id"
    )
    # Names match across projects for even IDs and vary for odd IDs. Some are null or have no entry.
    name_expr = "if(id % 11 = 0, null, concat('Name ', id div 10 % 2 * (id % 3))) as parameter_name"
    dictionary_df = spark.range(10 * ids).filter("id % 7 != 0")
    dictionary_df = dictionary_df.selectExpr(
        *key_exprs,
        "id div 10 as parameter_id",
        name_expr,
        "'project' as origin",
        "'0' as guid",
    )
    values_df = spark.range(3000).selectExpr(
        "id % 11 as file_id", "nullif(id % 103, 9) as parameter_id"
    )
    expected_df = sum_copies(
        parameters.with_names(values_df, files_df, dictionary_df).drop("origin", "guid")
    )
    actual_df = parameters.tally_with_names(values_df, files_df, dictionary_df)
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df.collect())
