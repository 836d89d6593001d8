"""Independent SQL for the reports that plain SQL can state directly.

Each constant is DuckDB SQL over the crawl tables registered as views under
their own names.  Tests compare the Spark jobs with these; they share no code
with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
