"""Reference SQL of the analyses, for checking results with an independent engine.

``star_tables.sql`` restates the load rules as common table expressions over
the landed tables (registered under their own names); each ``<query>.sql``
is that query's result as one SELECT over those expressions.  Tests run them
in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_tables")


def reference_sql(name: str) -> str:
    star = (SQL_DIR / "star_tables.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{star}\n{query}"
