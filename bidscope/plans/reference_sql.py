"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the job of that name
over the same tables, registered as views under their table names.  It is
written for DuckDB and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
