"""Reference SQL, in DuckDB's dialect, that defines the expected output of the jobs.

The statements live in the `sql` directories next to the jobs and favour clarity over scalability, so
they document the business rules and give the tests an independent result to compare against. A
statement references the input tables by name, plus any statements listed in its `-- uses:` directive.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(files)}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_statements())


def build_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
