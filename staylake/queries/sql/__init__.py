"""DuckDB reference SQL for each exact query, defined over the raw tables.

These statements implement the business rules literally and are not optimized for scale. Tests
validate the Spark queries against them. A SQL file may select from another by name.
"""

import re
from importlib.resources import files

SQL_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for `name`, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = SQL_DEFINITIONS[cte_name]
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in SQL_DEFINITIONS and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
