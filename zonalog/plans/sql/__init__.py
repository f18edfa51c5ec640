"""DuckDB reference queries for selected jobs, one file per job. Tests compare job output against them."""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name. They expect a view for each table in the data directory."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(sql_files, key=str)
    }
