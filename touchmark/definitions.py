"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a job's output
as directly as possible, with no regard for scale, and the tests compare the Spark jobs against them.
The ``-- uses: a, b`` directive lists a file's dependencies, and ``-- swaps: a for b`` replaces ``a``
with ``b`` in all of them. ``-- nests: a as b`` exposes the result of ``a`` under the alias ``b``, with
its swaps scoped to the nested query.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SWAPS_DIRECTIVE_RE = re.compile(r"^-- swaps: (\w+) for (\w+)$", re.MULTILINE)
_NESTS_DIRECTIVE_RE = re.compile(r"^-- nests: (\w+) as (\w+)$", re.MULTILINE)


def build_sql_definition(name: str, *extra_roots: Path) -> str:
    """Build a single SQL statement that computes the result ``name`` from the source tables.

    ``extra_roots`` are additional directories to search for definitions, laid out like this package.
    """
    paths = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    overrides: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        body = overrides.get(cte_name) or paths[cte_name].read_text(encoding="utf-8")
        overrides.update(
            {
                old: f"-- uses: {new}\nSELECT * FROM {new}\n"
                for old, new in _SWAPS_DIRECTIVE_RE.findall(body)
            }
        )
        ctes.update(
            {
                alias: build_sql_definition(nested, *extra_roots)
                for nested, alias in _NESTS_DIRECTIVE_RE.findall(body)
            }
        )
        for line in _USES_DIRECTIVE_RE.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = body

    add_cte(name)
    clauses = ",\n".join(f"{key} AS (\n{body})" for key, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
