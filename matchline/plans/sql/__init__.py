"""Reference SQL (DuckDB dialect) stating what each query returns.

Every file is an independent statement of a query's result over the raw tables,
registered as views under their own names.  The tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` shipped with the package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
