"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file is named for the report it computes and reads the raw tables as
views named after them. Files here never feed the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
