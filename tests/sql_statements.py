"""Build DuckDB reference SQL that defines each query's expected result independently of the Spark implementation.

Each statement is stored in the ``sql`` directory of its query's package and named after the query function. It reads
from the input tables and from any other statements declared in a ``-- uses: a, b`` directive. The directive
``-- repeats: a with b as c`` reuses statement ``a``, substituting the rows of ``b`` for ``c``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import quotelake

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_REPEATS_PATTERN = re.compile(r"^-- repeats: (\w+) with (\w+) as (\w+)$", re.MULTILINE)


def has_statement(query: Callable) -> bool:
    return query.__name__ in _load_sql_files()


def build_statement(query: Callable | str) -> str:
    """Build executable SQL for a query function or statement name, including its dependencies as CTEs."""
    name = query if isinstance(query, str) else query.__name__
    return _compose_ctes(
        (
            (cte_name, _build_cte_body(cte_name))
            for cte_name in _resolve_dependencies(name)
        ),
        name,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in Path(quotelake.__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, given: str | None = None) -> list[str]:
    if name == given:
        return []
    sql = _load_sql_files()[name]
    deps = [dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")]
    deps += [replacement for _, replacement, _ in _REPEATS_PATTERN.findall(sql)]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in deps
                    for cte_name in _resolve_dependencies(dep, given)
                ),
                name,
            ]
        )
    )


def _build_cte_body(name: str) -> str:
    if not (repeats_match := _REPEATS_PATTERN.search(_load_sql_files()[name])):
        return _load_sql_files()[name]
    original, replacement, replaced = repeats_match.groups()
    ctes = [
        (cte_name, _build_cte_body(cte_name))
        for cte_name in _resolve_dependencies(original, given=replaced)
    ]
    return _compose_ctes(
        [(replaced, f"select * from {replacement}\n"), *ctes], original
    )


def _compose_ctes(ctes: Iterable[tuple[str, str]], final_cte: str) -> str:
    return (
        "with "
        + ",\n".join(f"{name} as (\n{body})" for name, body in ctes)
        + f"\nselect * from {final_cte}\n"
    )
