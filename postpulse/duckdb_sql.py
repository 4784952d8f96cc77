"""DuckDB reference queries that the tests use to verify job output.

Each ``sql/<name>.sql`` file next to the code contains one plain SELECT over the input tables.
A query can reference another by its file name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_statement(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build the SQL for query ``name``, including its dependencies as CTEs."""
    files = {**SQL_FILES, **{path.stem: path for path in extra_files}}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in files and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
