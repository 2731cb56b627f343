"""DuckDB reference queries for the jobs, used as an independent check and a precise spec.

Each statement is stored in a ``sql`` directory next to the jobs and references input tables by
name. Dependencies on other statements are declared in a ``-- uses:`` line.
"""

from importlib.resources import files

PACKAGES = ("demandcast.plans", "demandcast.streaming")
USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, for both jobs and their shared steps."""
    return sorted(_read_sql_files())


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined as CTEs."""
    sql = _read_sql_files()[name]
    dependencies = [
        dep.strip()
        for line in sql.splitlines()
        if line.startswith(USES_DIRECTIVE)
        for dep in line.removeprefix(USES_DIRECTIVE).split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (files(package) / "sql").iterdir()
    }
