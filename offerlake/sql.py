"""Reference SQL for validating query results with DuckDB.

Each statement is stored in the `sql` folder of its query's package and reads the input tables by name. A
`-- uses: a, b` line declares dependencies on other statements.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies prepended as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
        if dependency and dependency not in ctes:
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql
