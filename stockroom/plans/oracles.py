"""Reference SQL for DuckDB, one file per query in ``plans/sql``.

Each file states, over the raw tables registered as views under their own
names, what a job returns.  Tests run a job and its SQL side by side.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
