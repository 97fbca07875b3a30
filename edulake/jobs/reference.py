"""DuckDB SQL stating what a job returns, kept beside the jobs as `sql/NAME.sql`.

Each file is one SELECT over the raw tables registered as views under their
table names. The test suite runs it and compares with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None
