"""DuckDB reference queries over the input tables, with one SQL file per exact result.

The queries favour readability over performance and share no code with the Spark jobs that are
tested against them. A file declares its dependencies on the first line as ``-- uses: a, b``.
To run another query over different input, use a ``{{name}}`` placeholder. It expands to that
query's full statement, whose table names then resolve in the enclosing scope.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_DIRECTIVE = "-- uses:"
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        if query_name not in cte_bodies:
            body = (
                resources.files(__name__)
                .joinpath(f"{query_name}.sql")
                .read_text(encoding="utf-8")
            )
            for line in body.splitlines():
                if line.startswith(_USES_DIRECTIVE):
                    for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                        add_cte(dependency.strip())
            cte_bodies[query_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: build_statement(match[1]), body
            )

    add_cte(name)
    ctes = ",\n".join(
        f"{query_name} AS MATERIALIZED (\n{body})"
        for query_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
