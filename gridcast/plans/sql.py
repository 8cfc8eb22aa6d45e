"""Reference SQL of the queries, for checking them on another engine.

Each ``<query>.sql`` file in this folder states, in DuckDB SQL over the raw
tables registered as views under their own names, what the query of that name
returns. The tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside the jobs."""
    return resources.files("gridcast.plans").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every query that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("gridcast.plans").iterdir() if p.name.endswith(".sql"))
