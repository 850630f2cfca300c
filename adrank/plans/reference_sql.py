"""Plain-SQL statements of what the table-level queries return.

Each ``sql/<name>.sql`` file states one query's result over the tables
``impressions``, ``ad_clicks`` and ``feed_files`` in portable SQL (DuckDB
dialect).  They are specifications used to test the Spark plans, which are
built for scale and do not run this SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files("adrank.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files("adrank.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
