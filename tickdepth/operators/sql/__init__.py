"""Expected-result SQL for the book results, used to test the DataFrame jobs.

Each ``NAME.sql`` file states, for DuckDB over the raw tables ``book_lines``,
``capture_files`` and ``book_feed``, what the job of the same name returns,
with default parameters.  ``book_tables.sql`` holds the common steps (the
ingested book, its axes, cells, profiles and series) as named subqueries,
and :func:`expected_sql` puts the two together.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "book_tables.sql"
    )


def expected_sql(name: str) -> str:
    """A self-contained statement for job ``name``."""
    common = "\n".join(
        line for line in _read("book_tables").splitlines() if not line.startswith("--")
    )
    body = _read(name).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {common},\n{body[5:]}"
    return f"WITH {common}\n{body}"
