"""Reference SQL (DuckDB dialect) stating what some queries return, over the source tables by name.

Each file is written independently of the Spark code, as plain joins and
aggregates, so that tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
