"""Independent reference implementations of the queries in DuckDB SQL.

Each ``<name>.sql`` file sits next to the query it implements and reads the archive tables; ``shared/`` holds reusable
SQL fragments. A ``-- uses: a, b`` directive on the first line declares a file's dependencies.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
