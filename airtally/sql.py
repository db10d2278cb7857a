"""Reference SQL implementations of the queries, for validating results against a second engine.

A package's `sql/<name>.sql` implements the query `<name>` in DuckDB's dialect, as directly as possible and with no
regard for scale. It selects from the input tables and from the dependencies listed in its `-- needs:` line.
"""

from collections.abc import Iterator
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


@cache
def statements() -> dict[str, str]:
    """Return the text of every SQL statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_query(name: str) -> str:
    """Build the statement `name` with its dependencies inlined as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in statements()[name].splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                yield from _resolve_dependencies(dependency.strip())
    yield name
