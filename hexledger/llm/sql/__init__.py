"""SQL (DuckDB dialect) stating what some queries return; the tests compare against it."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
