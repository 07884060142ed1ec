"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the source tables as views named ``wiki_films``,
``film_catalog``, ``ratings``, ``measurement`` and ``station``.  The tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
