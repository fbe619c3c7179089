"""Helpers for inspecting broadcasts and shuffles in Spark physical plans."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

from plumbline import schemas


def broadcast_content(rows: DataFrame) -> set[str]:
    """Return the content tables that feed a broadcast exchange in the plan for ``rows``."""
    plan = rows._jdf.queryExecution().executedPlan()
    broadcasts = (
        node for node in _nodes(plan) if node.nodeName() == "BroadcastExchange"
    )
    scans = (
        node
        for exchange in broadcasts
        for node in _nodes(exchange)
        if "Scan parquet" in node.nodeName()
    )
    paths = "".join(scan.relation().location().rootPaths().toString() for scan in scans)
    return {table for table in schemas.CONTENT_TABLES if f"/{table}.parquet" in paths}


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the plan for ``rows`` and return the number of shuffle records written."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    shuffles = (node for node in _nodes(plan) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def _nodes(plan: Any) -> Iterator[Any]:
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _nodes(plan.plan())
    children = plan.children()
    for index in range(children.size()):
        yield from _nodes(children.apply(index))
