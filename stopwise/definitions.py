"""Reference SQL definitions of the queries, used to validate the Spark jobs against DuckDB on small datasets.

Each definition lives in a ``sql`` folder next to the code it describes and favours clarity over performance. A
``-- uses: a, b`` directive declares the other definitions that it reads as tables.
"""

from __future__ import annotations

import textwrap
from pathlib import Path

from stopwise.sources.core_tables import SOURCE_TABLES

_USES_DIRECTIVE = "-- uses:"


def list_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_definition(name: str) -> str:
    """Load a SQL definition with its dependencies inlined. It reads from views named after the export's tables."""
    return resolve_dependencies(list_definition_files()[name].read_text())


def load_post_load_definition(name: str) -> str:
    """Load a SQL definition that reads the source tables as they are after the default incremental load."""
    merged_names = {spec.name: f"merged_{spec.name}" for spec in SOURCE_TABLES}
    override_ctes = ", ".join(
        f"{table} AS (FROM {merged_name})"
        for table, merged_name in merged_names.items()
    )
    subquery = textwrap.indent(load_definition(name), "    ")
    return resolve_dependencies(
        f"{_USES_DIRECTIVE} {', '.join(merged_names.values())}\nWITH {override_ctes} FROM (\n{subquery}\n)"
    )


def resolve_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    files, dependencies = list_definition_files(), {}

    def collect_dependencies(sql: str) -> None:
        declared = " ".join(
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        for name in declared.replace(",", " ").split():
            if name not in dependencies:
                body = files[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )
