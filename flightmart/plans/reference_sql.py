"""Reference SQL of some reports, written for DuckDB over the raw tables (registered as
views named airline, airport, passenger, flight, booking and booking_change).

A second engine computing the same answer from the same tables is how the tests check the
Spark plans; the SQL lives in ``sql/<report name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
