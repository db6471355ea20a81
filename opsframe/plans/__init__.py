"""Jobs: each takes a session and the folder holding the tables.

Several jobs have a SQL statement beside them that states what they return, ``<job>.sql``,
written for DuckDB over the same tables registered as views under their
names. Tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
