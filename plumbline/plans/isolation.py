"""Isolate unexpected errors by project, so a job completes however many projects fail."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.runtime import errors
from plumbline.runtime.session import run_concurrently

log = logging.getLogger(__name__)

_SPLIT_FACTOR = 4
_EMPTY_PROJECT_RANGE = (1, 0)


@dataclass(frozen=True)
class Scope:
    """A subset of a job: snapshot ``times`` and an optional inclusive range of project ids."""

    times: tuple[datetime, ...]
    projects: tuple[int, int] | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the projects in this scope."""
        return (
            df.filter(F.col("project_id").between(*self.projects))
            if self.projects
            else df
        )


class Failure(NamedTuple):
    """A failure isolated to a single project and snapshot."""

    snapshot: datetime
    project_id: int
    cause: str


def isolate_failures(
    projects: DataFrame,
    times: Sequence[datetime],
    run_scope: Callable[[Scope], DataFrame],
) -> tuple[list[DataFrame], list[Failure]]:
    """Call ``run_scope`` on the full job, then repeatedly split and retry any scope that fails.

    ``run_scope`` must compute its result eagerly. Returns the successful results (at least one)
    and the failures. Scopes are split by project first, then by ``times`` within a single project,
    so a bad file fails only the snapshots of its project that include it. Isolating one failure
    reprocesses about 4/3 of the data.

    Only data errors are attributed to projects; see `runtime.errors`. Other errors are raised
    immediately, as are errors that also occur on an empty project range.
    """

    def try_run_scope(scope: Scope) -> DataFrame | Exception:
        try:
            return run_scope(scope)
        except Exception as error:
            if errors.classify_error(error) is not errors.ErrorKind.DATA:
                raise
            return error

    pending = [Scope(tuple(sorted(times)))]
    results = []
    failures = []
    while pending:
        scopes, pending = pending[:_SPLIT_FACTOR], pending[_SPLIT_FACTOR:]
        outcomes = run_concurrently(
            projects.sparkSession, *(partial(try_run_scope, s) for s in scopes)
        )
        for scope, outcome in zip(scopes, outcomes, strict=True):
            if not isinstance(outcome, Exception):
                results.append(outcome)
                continue
            results = results or [run_scope(Scope(scope.times, _EMPTY_PROJECT_RANGE))]
            subscopes = _split_scope(scope, projects)
            if not subscopes:
                raise outcome
            if len(subscopes) > 1:
                pending += subscopes
            else:
                project_id, _ = subscopes[0].projects
                failures.append(
                    Failure(*scope.times, project_id, errors.summarize_error(outcome))
                )
                log.warning("At %s, project %s failed: %s", *failures[-1])
    return results, failures


def _split_scope(scope: Scope, projects: DataFrame) -> list[Scope]:
    """Split a scope into roughly equal subscopes: one if it is indivisible, none if it is empty."""
    project_id = F.col("project_id")
    probabilities = [i / _SPLIT_FACTOR for i in range(1, _SPLIT_FACTOR)]
    aggregates = (
        F.min(project_id),
        F.percentile_approx(project_id, probabilities),
        F.max(project_id),
    )
    min_id, quantiles, max_id = (
        scope.of(projects).select(project_id).distinct().agg(*aggregates).first()
    )
    if min_id is None:
        return []
    if min_id == max_id:
        bounds = sorted(
            {len(scope.times) * i // _SPLIT_FACTOR for i in range(_SPLIT_FACTOR + 1)}
        )
        return [
            Scope(scope.times[start:end], (min_id, max_id))
            for start, end in pairwise(bounds)
        ]
    bounds = sorted(
        {min_id - 1, max_id, *(min(max(q, min_id), max_id - 1) for q in quantiles)}
    )
    return [Scope(scope.times, (lower + 1, upper)) for lower, upper in pairwise(bounds)]
