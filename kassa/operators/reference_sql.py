"""Reference SQL for the reports, as plain DuckDB-compatible text.

Each ``sql/<report>.sql`` file states what one report returns, over the stored tables
registered as views under their table names. The test suite runs these statements and
compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
