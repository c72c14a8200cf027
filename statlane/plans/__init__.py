"""End-to-end jobs over the customer, review and prediction tables.

Some queries have a reference statement in ``sql/`` (DuckDB dialect, one
view per table) that states exactly what they return; the tests compare the
Spark plan with it.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()
