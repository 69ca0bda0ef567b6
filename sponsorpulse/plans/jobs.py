"""The daily jobs, in dependency order, persisting to a ``LakeStore``.

1. ``register_sponsors``  - screen the registry, add unseen sponsors as pending rows;
2. ``enrich_sponsors``    - resolve pending sponsors from landed security searches;
3. ``collect_job_counts`` - turn landed job pages into one observation per tracked
   sponsor per run and append the ones not stored yet;
4. ``refresh_models``     - rebuild the silver table and republish the gold views.

Every step reads the current version of what the previous step wrote, and
every write is either a new version or an append that skips what is already
stored, so a restarted day repeats nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from sponsorpulse import CAP
from sponsorpulse.operators import metrics, monitoring, pages, repair, securities, sponsors
from sponsorpulse.plans.models import refresh_models
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import SPONSORS_SCHEMA, STUDIES_SCHEMA, conform_schema


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """The run stamp used when none is given: 05:00 UTC on ``as_of``."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, 5, 0, tzinfo=dt.timezone.utc)


def ingest_studies(store: LakeStore, studies: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Archive a registry snapshot and make it the current study table (a new version).

    The snapshot is fitted to the declared study schema first, so a source
    that types a column differently still lands the same table.
    """
    archived = store.archive(conform_schema(studies, STUDIES_SCHEMA), "nct", "nct_studies", run_ts)
    path = store.publish_version("nct", archived)
    return store.spark.read.parquet(path)


def current_studies(store: LakeStore) -> DataFrame | None:
    """The current study table, if one was ingested."""
    path = store.current_version_path("nct")
    return None if path is None else store.spark.read.parquet(path)


def register_sponsors(
    store: LakeStore, studies: DataFrame, as_of: dt.date, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Add cohort sponsors the dimension lacks as pending rows; return the added rows.

    The whole cohort is archived; new names get keys max+1, max+2, ... in name
    byte order, and the dimension gains them as a new version.
    """
    run_ts = run_ts or default_run_ts(as_of)
    cohort = store.archive(sponsors.sponsor_cohort(studies, as_of), "nct_source_name", "nct_source_name", run_ts)
    dim = store.sponsors()
    added = sponsors.registration_rows(sponsors.new_sponsor_names(cohort, dim), dim, as_of, store.stage)
    store.publish_sponsors(conform_schema(dim, SPONSORS_SCHEMA).unionByName(added))
    return added


def delete_pending_sponsors(store: LakeStore) -> DataFrame:
    """Publish the dimension without every row sharing a pending row's key; return it.

    The remainder is a new version, never written over the version being read.
    """
    return store.publish_sponsors(sponsors.delete_pending_sponsors(store.sponsors()))


def repair_sponsors(store: LakeStore) -> DataFrame:
    """Publish the dimension with one row per key and name; return it."""
    return store.publish_sponsors(repair.repair_sponsors(store.sponsors()))


def repair_observations(store: LakeStore) -> DataFrame:
    """Write the repaired observations, and those of no sponsor to ``quarantine``; return the former.

    Both are new versions of tables of their own; the stored observations stay as they are.
    """
    observed, dim = store.job_counts().drop("day"), store.sponsors()
    store.publish_version("quarantine", repair.foreign_observations(observed, dim))
    return store.spark.read.parquet(store.publish_version("repaired_job_counts", repair.repair_observations(observed, dim)))


def enrich_sponsors(store: LakeStore, responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Apply landed search responses to pending sponsors; return the new dimension version.

    Only the rows that changed state are archived.  The next version replaces
    every row sharing a pending row's key in one publish, so no reader ever
    sees a key twice because of this step.
    """
    dim = store.sponsors()
    choices = store.stage(securities.prefer_security(responses))
    store.archive(securities.changed_rows(dim, choices), "figi", "figi_update", run_ts)
    return store.publish_sponsors(securities.apply_choices(dim, choices))


def collect_job_counts(store: LakeStore, landed_pages: DataFrame, refresh: bool = True) -> DataFrame:
    """One observation per tracked sponsor and run of the landed pages; new ones are appended.

    Pairs (key, run stamp) already stored are skipped, so a rerun adds
    nothing.  The models are refreshed afterwards unless ``refresh`` is False.
    """
    observations = store.stage(pages.collect_job_counts(store.sponsors(), landed_pages))
    store.append_observations(observations)
    if refresh:
        refresh_models(store)
    return observations


def resume_job_collection(store: LakeStore, landed_pages: DataFrame) -> DataFrame:
    """Finish an interrupted collection; return the whole observation table afterwards."""
    collect_job_counts(store, landed_pages, refresh=True)
    return store.job_counts().drop("day")


def trailing_active_sponsors(store: LakeStore, new_observations: DataFrame) -> DataFrame:
    """Add sketches of new observations to the stored ones; return the trailing estimates from all of them.

    Earlier observations are not read again.  Sketches merge, so observations that are given twice
    or late change nothing else.
    """
    path = f"{store.root}/daily_sketches"
    monitoring.daily_sketches(new_observations).write.mode("append").parquet(path)
    return monitoring.trailing_active_sponsors(store.spark.read.parquet(path))


def daily_refresh_run(
    store: LakeStore,
    studies: DataFrame,
    responses: DataFrame,
    landed_pages: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime | None = None,
    cap: int = CAP,
) -> DataFrame:
    """Register, enrich, collect and refresh in order; return the growth rates after the run.

    Sponsors registered today are pending, so they get no observation until
    a later run has enriched them.
    """
    run_ts = run_ts or default_run_ts(as_of)
    register_sponsors(store, studies, as_of, run_ts)
    enrich_sponsors(store, responses, run_ts)
    collect_job_counts(store, landed_pages, refresh=False)
    return metrics.with_growth_rates(refresh_models(store, cap))


__all__ = [
    "collect_job_counts",
    "daily_refresh_run",
    "delete_pending_sponsors",
    "enrich_sponsors",
    "ingest_studies",
    "refresh_models",
    "register_sponsors",
    "repair_observations",
    "repair_sponsors",
    "resume_job_collection",
    "trailing_active_sponsors",
]
