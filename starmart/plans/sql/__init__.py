"""DuckDB statements of what each query returns.

Each ``NAME.sql`` file computes the rows of the query of that name over the raw
sources registered as views under their own names. Tests run these statements
in DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
