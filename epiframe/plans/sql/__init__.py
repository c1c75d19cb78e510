"""Reference SQL for the queries whose result SQL can state exactly.

Each ``NAME.sql`` file computes what the query of the same name returns, over
the source tables registered as views under their table names (DuckDB
dialect).  The test-suite runs them beside the Spark queries as an
independent check.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``NAME.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
