"""Independent DuckDB SQL reference queries that compute the jobs' expected output from the input tables.

Each file holds one query, named after its result. A `-- uses: a, b` header lists the files it depends on.
Shared CTEs read from three placeholder tables, which a job's file can override with a header such as
`-- feeds: polled_feeds`.
"""

import re
from importlib.resources import files

PLACEHOLDERS = {
    "feeds": "current_feeds",
    "usual_types": "archive_shot_types",
    "cases": "shot_inputs",
}


def get_query_sql(name: str) -> str:
    """Return the named query and its dependencies as a single SQL statement."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query: str) -> str:
    """Prepend the transitive dependencies of `query` as materialised CTEs, in dependency order."""
    sources = {
        placeholder: _parse_header_field(query, placeholder) or default
        for placeholder, default in PLACEHOLDERS.items()
    }
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for cte_name in re.findall(r"\w+", _parse_header_field(sql, "uses")):
            cte_sql = _read_sql_file(sources.get(cte_name, cte_name))
            add_dependencies(cte_sql)
            ctes.setdefault(cte_name, cte_sql)

    add_dependencies(query)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})" if ctes else query


def _parse_header_field(sql: str, field: str) -> str:
    match = re.search(rf"^-- {field}: (.*)$", sql, re.MULTILINE)
    return match[1] if match else ""


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
