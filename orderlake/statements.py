"""Reference SQL for the expected query results, which the tests run in DuckDB.

Each statement is stored in the `sql` folder next to its query's code and reads extracts by name.
A `-- uses: a, b` line includes other statements as CTEs with those names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    return set(_files())


def statement(name: str, *more_roots: Path) -> str:
    """Build self-contained SQL for statement `name`, found in this package or `more_roots`."""
    sql_files = _files(*more_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _files(*more_roots: Path) -> dict[str, Path]:
    roots = (Path(__file__).parent, *more_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
