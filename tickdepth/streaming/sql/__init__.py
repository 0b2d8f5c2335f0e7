"""Expected-result SQL for the feed results, used to test the streaming jobs.

Each ``NAME.sql`` file states, for DuckDB over the raw table ``book_feed``,
the final table that the stream of the same name writes once all records
have been processed, with the default delay of 60 seconds.
``feed_tables.sql`` holds the shared steps.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the feed jobs that have expected-result SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "feed_tables.sql"
    )


def expected_sql(name: str) -> str:
    """A self-contained statement for feed job ``name``."""
    common = "\n".join(
        line for line in _read("feed_tables").splitlines() if not line.startswith("--")
    )
    return f"WITH {common}\n{_read(name).strip()}"
