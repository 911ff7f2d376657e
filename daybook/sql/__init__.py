"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` computes the same result as the job of that name over the
landed and stored tables registered as views under their table names. They are
written as plain joins and correlated counts rather than window plans, so they
check the Spark jobs by a different route.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
