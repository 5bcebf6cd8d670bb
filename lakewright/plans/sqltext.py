"""SQL statements of what the queries return, one ``<query>.sql`` file each.

The SQL is written for DuckDB over the source tables registered as views under their
names; the tests run it and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def query_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
