"""Assemble the jobs' reference SQL files into complete DuckDB statements."""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the named statement, which queries views named after the input tables.

    If a file's first line is ``-- uses: a, b``, those dependencies are included as CTEs.
    """
    files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text("utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
