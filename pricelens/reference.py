"""Reference SQL for DuckDB: independent statements of what some jobs return.

Each ``operators/sql/<job>.sql`` file states one job's result over the landed
tables (registered as views named ``raw_listings``, ``listing_feed``,
``tracked_searches`` and ``task_runs``).  The shared cleaning rules live in
``cleaned_listings.sql`` and are put in front of every statement as common
table expressions.  The tests run both sides and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
_CLEANED = "cleaned_listings"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _CLEANED)


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for job ``name``."""
    shared = "\n".join(
        line for line in (SQL_DIR / f"{_CLEANED}.sql").read_text().splitlines() if not line.startswith("--")
    )
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return "WITH " + shared.strip() + joiner + body
