"""DuckDB statements of the expected result of the store-panel jobs, one file per job, named after it.

Each statement runs over views named after the tables (``store_days``, ``horizon_days``,
``store_meta``, ``feed_lines``) and states the job's result independently of Spark; the tests
compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
