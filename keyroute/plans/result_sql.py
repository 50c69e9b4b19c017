"""DuckDB statements that state, in plain SQL, what some jobs return.

Each ``<job>.sql`` beside the job's module reads the tables as views named like
the tables.  They serve as an independent statement of the job's result for
tests; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_result_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
