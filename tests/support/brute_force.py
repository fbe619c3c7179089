"""Brute-force checks for results with no single-statement SQL equivalent, and for estimates.

Each ``check_*`` function takes a query result and the folder containing its input tables.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame

from plumbline.audits.scorecard import METRICS
from plumbline.queries import sql
from tests.support.compare import (
    assert_rows_equal,
    run_reference_sql,
    connect,
    collect_rows,
)

RUN_TIME = datetime(2024, 4, 15)
WEEK = timedelta(weeks=1)


def _build_as_of_predicate(time: datetime) -> str:
    return f"loaded_at IS NULL OR loaded_at < TIMESTAMP '{time}'"


def _run_query(folder: str, template: str, **subqueries: str) -> list[tuple]:
    with connect(folder) as connection:
        query = template.format(
            **{k: f"({sql.build_statement(name)})" for k, name in subqueries.items()}
        )
        return connection.sql(query).fetchall()


def _get_snapshot_times(folder: str) -> list[datetime]:
    weeks = _run_query(
        folder, "SELECT DISTINCT date_trunc('week', loaded_at) FROM model_files"
    )
    return sorted(week + WEEK for (week,) in weeks if week)


def _build_latest_exports_predicate(folder: str, file_filter: str = "true") -> str:
    ordered_query = f"FROM model_files WHERE {file_filter} ORDER BY exported_at NULLS FIRST, file_id"
    latest = {
        (project, file_id if name is None else name): file_id
        for file_id, project, name, *_ in _run_query(folder, ordered_query)
    }
    return f"list_contains({list(latest.values())}, file_id)"


def check_findings_changes(result: DataFrame, folder: str) -> None:
    current = set(collect_rows(run_reference_sql("findings_export", folder)))
    previous = set(
        collect_rows(
            run_reference_sql(
                "findings_export", folder, _build_as_of_predicate(datetime(2024, 3, 18))
            )
        )
    )
    new = current - previous
    resolved = previous - current
    assert_rows_equal(
        result,
        [(*row, "new") for row in new] + [(*row, "resolved") for row in resolved],
    )


def check_finding_ages(result: DataFrame, folder: str) -> None:
    times = _get_snapshot_times(folder)
    times_by_finding = defaultdict(set)
    file_names = dict(_run_query(folder, "SELECT file_id, file_name FROM model_files"))
    for time in times:
        findings = run_reference_sql(
            "findings_export",
            folder,
            _build_latest_exports_predicate(folder, _build_as_of_predicate(time)),
        )
        for project, section, file_id, problem, _, subject in collect_rows(findings):
            times_by_finding[
                project, section, file_names[file_id], problem, subject
            ].add(time)
    ages = [
        (*key, min(seen_at), max(seen_at), len(seen_at), times[-1] in seen_at)
        for key, seen_at in times_by_finding.items()
    ]
    assert_rows_equal(result, ages)


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance over code points, using dynamic programming."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_closest_term(
    word: str, terms: set[str], max_distance: int
) -> tuple[str | None, int | None]:
    """Return the closest term within ``max_distance`` and its distance, or ``(None, None)``.

    Candidates are prefiltered by character set: an edit adds or removes at most two members.
    """
    chars = set(word)
    candidates = (term for term in terms if len(chars ^ set(term)) <= 2 * max_distance)
    distance, term = min(
        ((edit_distance(word, t), t) for t in candidates),
        default=(max_distance + 1, ""),
    )
    return (term, distance) if distance <= max_distance else (None, None)


def check_family_name_suggestions(result: DataFrame, folder: str) -> None:
    catalog_names = {
        name for (name,) in _run_query(folder, "SELECT family_name FROM family_catalog")
    }
    catalog_names.discard(None)
    system_names = set(
        run_reference_sql("system_families", folder)["family_name"].to_pylist()
    )
    project_counts = _run_query(
        folder,
        "SELECT family_name, count(DISTINCT project_id) FROM {e} WHERE is_scorable GROUP BY ALL",
        e="categorized_elements",
    )
    unknown = [
        (name, n)
        for name, n in project_counts
        if name and name not in catalog_names | system_names
    ]
    assert_rows_equal(
        result,
        [(name, n, *find_closest_term(name, catalog_names, 2)) for name, n in unknown],
    )


def _assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.98 * len(
        errors
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def check_approx_family_spread(result: DataFrame, folder: str) -> None:
    exact = _run_query(
        folder,
        "SELECT family_name, count(DISTINCT project_id), count(DISTINCT file_id)"
        " FROM {e} WHERE is_scorable GROUP BY ALL",
        e="categorized_elements",
    )
    pairs = list(zip(sorted(collect_rows(result)), sorted(exact), strict=True))
    assert all(actual[0] == expected[0] for actual, expected in pairs)
    for column in (1, 2):
        _assert_close_counts(
            [(actual[column], expected[column]) for actual, expected in pairs]
        )


def check_approx_parameter_cardinality(result: DataFrame, folder: str) -> None:
    exact = _run_query(
        folder,
        "SELECT parameter_name, count(*), count(*) - count(value), count(DISTINCT value)"
        " FROM {v} WHERE parameter_name IS NOT NULL GROUP BY ALL",
        v="named_values",
    )
    pairs = list(zip(sorted(collect_rows(result)), sorted(exact), strict=True))
    assert all(actual[:3] == expected[:3] for actual, expected in pairs)
    _assert_close_counts([(actual[3], expected[3]) for actual, expected in pairs])


def check_approx_value_quantiles(result: DataFrame, folder: str) -> None:
    groups = _run_query(
        folder,
        "SELECT section, parameter_name, list(value_double ORDER BY value_double)"
        " FROM instance_values JOIN {f} USING (file_id) JOIN {d} USING (project_id, parameter_id)"
        " WHERE value_type > 0 AND isfinite(value_double) AND parameter_name IS NOT NULL"
        " GROUP BY ALL",
        f="file_sections",
        d="parameter_dictionary",
    )
    for actual, (*key, values) in zip(
        sorted(collect_rows(result)), sorted(groups), strict=True
    ):
        size = len(values)
        assert actual[:3] == (*key, size) and list(actual[3:]) == sorted(actual[3:])
        for estimate, quantile in zip(actual[3:], (0.01, 0.5, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def check_approx_frequent_values(result: DataFrame, folder: str) -> None:
    exact = _run_query(
        folder,
        "SELECT parameter_name, value, count(*), sum(count(*)) OVER (PARTITION BY parameter_name)"
        " FROM {v} WHERE parameter_name IS NOT NULL AND value IS NOT NULL"
        " GROUP BY parameter_name, value",
        v="named_values",
    )
    counts = {(name, value): (count, total) for name, value, count, total in exact}
    actual_rows = collect_rows(result)
    for name, value, estimate, parameter_rows in actual_rows:
        count, total = counts[name, value]
        assert parameter_rows == total and count >= 0.04 * total
        assert abs(estimate - count) <= 0.01 * total
    key_counts = Counter(row[:2] for row in actual_rows)
    assert all(
        key_counts[key] == 1
        for key, (count, total) in counts.items()
        if count >= 0.05 * total
    )


def check_section_prediction(result: DataFrame, folder: str) -> None:
    files = _run_query(
        folder,
        "SELECT DISTINCT project_id, file_id, section, CASE WHEN section = 'Прочее'"
        " THEN 'unlabelled' WHEN file_id % 5 = 0 THEN 'test' ELSE 'train' END"
        " FROM {e} WHERE is_model",
        e="categorized_elements",
    )
    rows = result.collect()
    assert sorted(tuple(row[:4]) for row in rows) == sorted(files)
    train_counts = Counter(row.section for row in rows if row["split"] == "train")
    if not train_counts:
        assert all(
            row.predicted_section is None and row.confidence is None for row in rows
        )
        return
    assert all(
        row.predicted_section in train_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    if len(test_rows) >= 50:
        [(majority_class, _)] = train_counts.most_common(1)
        model_correct = sum(row.predicted_section == row.section for row in test_rows)
        baseline_correct = sum(majority_class == row.section for row in test_rows)
        assert model_correct - baseline_correct >= 0.15 * len(test_rows)


def assert_local_optimum(assignments: list[tuple[tuple, int]]) -> None:
    """Assert that at least 95% of points are assigned to their nearest centroid.

    There must be four clusters, or one per distinct point if there are fewer than four.
    """
    distinct_points = {point for point, _ in assignments}
    clusters = range(min(4, len(distinct_points)))
    assert {cluster for _, cluster in assignments} == set(clusters) and len(
        set(assignments)
    ) == len(distinct_points)
    centroids = np.array(
        [
            np.mean([p for p, c in assignments if c == cluster], axis=0)
            for cluster in clusters
        ]
    )
    distances = [
        (((centroids - point) ** 2).sum(axis=1), cluster)
        for point, cluster in assignments
    ]
    nearest_count = sum(
        sq_dists[cluster] <= sq_dists.min() + 1e-12 for sq_dists, cluster in distances
    )
    assert nearest_count >= 0.95 * len(assignments)


def check_unusual_files(result: DataFrame, folder: str) -> None:
    rows = result.collect()
    model_file_ids = _run_query(
        folder, "SELECT file_id FROM {e} WHERE is_model", e="categorized_elements"
    )
    rows_per_file = Counter(row.file_id for row in rows)
    assert all(rows_per_file[file_id] == 1 for (file_id,) in model_file_ids)
    for row in rows:
        higher_count = sum(
            other.section == row.section and other.score > row.score for other in rows
        )
        assert row.place == higher_count + 1 and (row.reason is None) == (
            row.score == 0
        )


def check_parameter_equivalents(result: DataFrame, folder: str) -> None:
    unregistered = _run_query(
        folder,
        "SELECT project_id, parameter_id, parameter_name, origin FROM {d}"
        " WHERE origin IN ('project', 'foreign_shared')",
        d="parameter_dictionary",
    )
    rows = result.collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(unregistered)
    registered = set(collect_rows(run_reference_sql("parameter_registry", folder)))
    names = {name for _, name in registered} - {None, "", "0"}
    for row in rows:
        assert (
            row.score is None
            or (row.registered_guid, row.registered_name) in registered
        )
        assert (
            row.parameter_name not in names or row.registered_name == row.parameter_name
        )
