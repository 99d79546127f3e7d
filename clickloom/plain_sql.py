"""DuckDB reference queries that the tests use to validate job output.

Where a job's result can be expressed exactly in SQL, `<job>.sql` next to its code is the simplest
implementation, ignoring scalability. Other queries compute the ground truth for evaluating
estimates and models. All read the input tables by name and may use `shared_tables.sql`.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def list_statement_files() -> dict[str, Path]:
    """Return a mapping of statement name to SQL file path."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.glob("*/*.sql"))}


def load_statement(name: str) -> str:
    """Return the named statement as runnable SQL, with the shared table definitions prepended."""
    shared_sql = (PACKAGE_DIR / "shared_tables.sql").read_text(encoding="utf-8")
    query = list_statement_files()[name].read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
