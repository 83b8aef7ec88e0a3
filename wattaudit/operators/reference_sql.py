"""Independent SQL formulations of the jobs, for testing them against another engine.

Each ``<job>.sql`` beside this module states in plain SQL (DuckDB dialect,
over the five tables registered as views under their own names) what the job
of the same name returns. They share the definitions in ``billing_ctes.sql``.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent
_PREFIX = "billing_ctes.sql"


def reference_sql_names() -> list[str]:
    """Jobs that have a reference formulation."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql") if p.name != _PREFIX)


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``."""
    body = (_FOLDER / f"{name}.sql").read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    return (_FOLDER / _PREFIX).read_text() + "\n" + body
