"""Reference implementations of the queries in DuckDB SQL, used by the tests to compute expected results.

Each file in ``sql`` defines one result and declares its dependencies in ``-- uses:`` lines.
A dependency ``a over b`` evaluates ``a`` against ``b`` instead of the raw feeds, and is named ``a_over_b``.
"""

import re
from importlib.resources import files


def build_definition_sql(name: str, records: str = "raw_records") -> str:
    """Build a self-contained SQL statement for a result, reading from views named after the input tables."""
    return with_dependency_ctes(_read_sql_file(name), records)


def with_dependency_ctes(statement: str, records: str = "raw_records") -> str:
    """Add a statement's transitive dependencies as CTEs, resolving ``feed_records`` to ``records``."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                name, _, records_override = dependency.partition(" over ")
                if records_override:
                    ctes[f"{name}_over_{records_override}"] = build_definition_sql(
                        name, records_override
                    )
                elif name not in ctes:
                    ctes[name] = resolve_dependencies(
                        _read_sql_file(records if name == "feed_records" else name)
                    )
        return sql

    ctes["result"] = resolve_dependencies(statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
