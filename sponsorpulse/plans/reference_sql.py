"""Plain SQL statements of what several queries return, used to test them.

Each ``sql/<query>.sql`` file states a query's result over the landed tables
(registered as views under their table names) in straightforward SQL, as an
independent check of the Spark plans.  The files use DuckDB's dialect.
"""

from __future__ import annotations

from importlib import resources

#: Queries that return what another one does, by another way.
SAME_RESULT = {
    "refresh_models": "jobs_growth",
    "stream_enrich_sponsors": "enrich_sponsors",
    "stream_jobs_daily_total": "jobs_daily_total",
    "stream_jobs_growth": "jobs_growth",
}


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted([*SAME_RESULT, *(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))])


def statement(name: str) -> str:
    """The reference statement for query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{SAME_RESULT.get(name, name)}.sql").read_text()
