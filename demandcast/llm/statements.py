"""Reference DuckDB SQL queries for independently validating the results of some corpus jobs."""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the statements in the ``sql`` directory, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (files(__package__) / "sql").iterdir()
    }
