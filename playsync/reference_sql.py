"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file sits beside the operator that computes the query.
The SQL is written from the query's definition, not from the Spark plan, and
the test suite compares both over the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
