"""Reference implementations of the analyses in plain DuckDB SQL over the stored tables.

The queries favour readability over scalability, so they serve as both a specification and an
independent check. Each file declares its dependencies with a ``-- uses: a, b AS c`` directive, where
``b AS c`` substitutes ``b`` for ``c`` in all subsequent statements.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build the query in ``<name>.sql``, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table in ctes:
            return
        sql = (files(__name__) / f"{table}.sql").read_text(encoding="utf-8")
        for dependency in (
            entry
            for line in _USES_DIRECTIVE_PATTERN.findall(sql)
            for entry in line.split(", ")
        ):
            source, _, alias = dependency.partition(" AS ")
            add_cte(source)
            if alias:
                ctes[alias] = f"SELECT * FROM {source}\n"
        ctes[table] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
