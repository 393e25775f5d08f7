"""Reference definitions of the job outputs in plain DuckDB SQL.

Each `sql/<job>.sql` file next to the jobs defines a job's expected output, favouring clarity over performance.
The library never runs these queries; the tests compare each job against its definition. A definition may reference
input tables and other definitions by name. The directive `-- Reads NEW in place of OLD.` substitutes NEW for OLD
in the definitions it depends on.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_dirs = (
        files(package) / "sql" for package in ("orgweave.plans", "orgweave.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    return sorted(_load_sql_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in re.findall(
            r"\b(?:FROM|JOIN|Reads)\s+(\w+)", _load_sql_definitions()[name]
        )
        if table in _load_sql_definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*_resolve_dependencies(table), table]
        )
    )


def _wrap_with_ctes(ctes: dict[str, str], query: str) -> str:
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{query})" if ctes else query


def _build_query_body(name: str) -> str:
    query = _load_sql_definitions()[name]
    if not (
        directive := re.search(
            r"^-- Reads (\w+) in place of (\w+)\.$", query, re.MULTILINE
        )
    ):
        return query
    new_table, old_table = directive.groups()
    source_table = re.search(r"FROM (\w+)", query).group(1)
    affected_ctes = {
        dep: _load_sql_definitions()[dep]
        for dep in [*_resolve_dependencies(source_table), source_table]
        if old_table in _resolve_dependencies(dep)
    }
    return _wrap_with_ctes(
        {old_table: f"SELECT * FROM {new_table}", **affected_ctes}, query
    )


def sql(name: str) -> str:
    """Return a single SQL statement that computes the definition using only the input tables."""
    return _wrap_with_ctes(
        {dep: _build_query_body(dep) for dep in _resolve_dependencies(name)},
        _build_query_body(name),
    )
