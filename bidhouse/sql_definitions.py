"""Reference SQL definitions of the datasets and reports, used to validate the Spark jobs.

Each package stores them in its `sql` folder, one file per result, in the DuckDB dialect. They
are written for clarity rather than scalability. A definition may select from the feed tables
and from any other definition by name.
"""

from __future__ import annotations

import re
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Map each definition's name to a query that depends only on the feed tables."""
    folders = (Path(__file__).parent, *extra_folders)
    paths = [path for folder in folders for path in folder.rglob("*.sql")]
    queries = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        inputs = [
            table
            for table in TABLE_REFERENCE_PATTERN.findall(queries[name])
            if table in queries
        ]
        return [*(dep for table in inputs for dep in resolve_dependencies(table)), name]

    def build_query(name: str) -> str:
        ctes = [
            f"{cte} AS (\n{queries[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
