"""Query functions for every library result, each taking a session and a folder of Parquet inputs.

These are the high-level entry points run by ``python -m plumbline query``. Queries that write
output take a ``location``, which defaults to a new folder under ``spark.checkpoint.dir``.
`plumbline.queries.sql` provides a reference SQL implementation of each exact result for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "reports",
    "exports",
    "parameters",
    "geometry",
    "coordination",
    "families",
    "standards",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
