"""Whole jobs: each reads a folder of tables (or given paths) and returns a DataFrame."""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named like the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the jobs that have expected SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
