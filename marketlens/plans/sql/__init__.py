"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each ``NAME.sql`` file computes the result of the job ``NAME`` over views
named after the landed tables.  They are written independently of the Spark
jobs and serve as executable specifications in the test suite.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
