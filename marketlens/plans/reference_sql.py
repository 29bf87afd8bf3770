"""Reference SQL kept beside the jobs, one ``<query>.sql`` file per query.

Each file states, in plain SQL over the raw tables (as views named after
them), what its query returns. The test suite runs these statements on an
independent SQL engine and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*/*.sql"))}
