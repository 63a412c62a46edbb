"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder. They ignore scale in favour of being easy to
verify, and the tests compare the Spark jobs against them. A statement may read the extracts, and any other
statement that it declares as a dependency in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_parts(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_sql_parts(name: str, ctes: dict[str, str]) -> None:
    sql = _FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_sql_parts(dependency, ctes)
    ctes.setdefault(name, sql)
