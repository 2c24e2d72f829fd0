"""Reference SQL of the analyses, written for DuckDB over the stored tables.

Each `sql/<name>.sql` states, in plain row-level SQL with integer rounding, what the
analysis of the same name returns. The test suite runs both and compares them; the Spark
plans compute the same results from pre-aggregated rows instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
