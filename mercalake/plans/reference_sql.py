"""DuckDB SQL stating what some jobs return, over views named after the landed tables.

The SQL files live beside the jobs in ``plans/sql``; the test suite runs each one on
small tables and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
