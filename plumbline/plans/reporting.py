"""Refresh the reports from the stored history without rerunning any audits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from plumbline.insights import reports
from plumbline.plans.history import History
from plumbline.rules import DEFAULT_RULES, Rules
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.published import PublishedTable


def refresh_reports(
    history: History,
    projects: DataFrame,
    assignments: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Overwrite the report tables under ``location`` and return them keyed by name.

    All metrics come from the published scorecard, which is not modified. ``projects`` and
    ``assignments`` only supply the names used in the ranking and region reports.
    """
    scores = history.scores()
    latest_scores = history.latest_scores()
    results = {
        "movements": reports.movements(scores),
        "trend": reports.trend(scores),
        "forecast": reports.forecast(scores),
        "rollup": reports.rollup(latest_scores, rules),
        "ranking": reports.worst_projects(latest_scores, projects),
        "regions": reports.aggregate_by_region(latest_scores, projects, assignments),
    }
    tables = {
        name: PublishedTable(history.spark, f"{location}/{name}") for name in results
    }
    run_concurrently(
        history.spark,
        *(partial(tables[name].replace, results[name]) for name in results),
    )
    return {name: table.read() for name, table in tables.items()}
