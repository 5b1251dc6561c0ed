"""Build DuckDB reference queries from the SQL files in the query packages."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def build_duckdb_sql(name: str) -> str:
    """Build the query in `<name>.sql`, ready to run against views named after the input tables.

    A query can reference another by its file name, and such dependencies are prepended as CTEs. The directive
    `-- With <other> as <table>.` makes all of them read the query `<other>` in place of the input table `<table>`.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for override, table in re.findall(
            r"^-- With (\w+) as (\w+)\.$", sql, re.MULTILINE
        ):
            add_cte(override)
            ctes[table] = f"SELECT * FROM {override}\n"
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _SQL_FILES and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
