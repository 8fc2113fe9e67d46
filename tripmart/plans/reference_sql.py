"""Reference SQL for the warehouse questions, as plain text for any SQL engine.

Each ``sql/<name>.sql`` answers one question straight from the raw tables
(``trip_records``, ``late_trip_records``, ``zone_lookup``), without surrogate
keys: it is an independent statement of what the Spark job must return and is
used to test it. Files whose text does not start with ``SELECT`` continue the
shared common table expressions of ``sql/star_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_ctes"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The complete SQL text answering ``name``: the shared CTEs, then its body."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
