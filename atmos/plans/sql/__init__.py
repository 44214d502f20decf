"""Expected-result SQL for the batch jobs, one file per job, written for DuckDB over the
job's input tables registered as views under their table names.

Each file states independently what its job returns; the test suite runs both and
compares the results."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
