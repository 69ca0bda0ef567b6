"""Query entry points: each takes a Spark session and the folder of landed tables.

The folder holds one Parquet table per name (``studies``, ``sponsors``,
``job_counts``, ``security_responses``, ``job_pages``).  Each function reads
what it needs and returns a lazy DataFrame; jobs that persist results live in
``sponsorpulse.plans.jobs``.  Each entry point is documented by the operator or
job it calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sponsorpulse import CAP
from sponsorpulse.operators import competitors, firms, forecasts, metrics, monitoring, observations, repair, securities, shifts, signals, sponsors, validation, versions
from sponsorpulse.plans import jobs
from sponsorpulse.plans.models import refresh_models as _refresh_models
from sponsorpulse.sources.store import session_store
from sponsorpulse.sources.tables import read_table

AS_OF = sponsors.DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Registry screen and sponsor dimension.


def late_stage_industry_studies(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sponsors.late_stage_industry_studies(_t(spark, data_dir, "studies"), as_of)


def sponsor_cohort(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sponsors.sponsor_cohort(_t(spark, data_dir, "studies"), as_of)


def new_sponsor_names(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    cohort = sponsors.sponsor_cohort(_t(spark, data_dir, "studies"), as_of)
    return sponsors.new_sponsor_names(cohort, _t(spark, data_dir, "sponsors"))


def max_sponsor_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.max_sponsor_key(_t(spark, data_dir, "sponsors"))


def pending_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.pending_sponsors(_t(spark, data_dir, "sponsors"))


def tracked_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.tracked_sponsors(_t(spark, data_dir, "sponsors"))


def name_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.name_lookup_keys(_t(spark, data_dir, "sponsors"))


def security_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.security_search_requests(_t(spark, data_dir, "sponsors"))


def job_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.job_search_requests(_t(spark, data_dir, "sponsors"))


def delete_pending_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension without rows sharing a pending row's key, published as a new version."""
    return jobs.delete_pending_sponsors(session_store(spark, "delete-pending", data_dir))


def sponsor_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsors.sponsor_key_conflicts(_t(spark, data_dir, "sponsors"))


# Security search responses.


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return securities.classify_responses(_t(spark, data_dir, "security_responses"))


def parse_security_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return securities.effective_responses(_t(spark, data_dir, "security_responses"))


def prefer_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return securities.prefer_security(_t(spark, data_dir, "security_responses"))


def enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return securities.enrichment_outcomes(
        _t(spark, data_dir, "sponsors"), _t(spark, data_dir, "security_responses")
    )


# Job-search pages.


# Observations and models.


def capped_sponsors(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return observations.capped_keys(_t(spark, data_dir, "job_counts"), cap)


def uncapped_observations(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return observations.uncapped_observations(_t(spark, data_dir, "job_counts"), cap)


def sponsor_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.sponsor_observations(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"))


def growth_anchor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.anchor_day_frame(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"))


def daily_job_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_job_sum(_t(spark, data_dir, "job_counts"))


def approx_daily_active_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_active_sponsors(_t(spark, data_dir, "job_counts"))


def jobs_daily_total(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return metrics.jobs_daily_total(_t(spark, data_dir, "job_counts"), cap)


def jobs_growth(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Growth metrics; the anchor day is found first so the main scan reads only its window."""
    jobs, dim = _t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors")
    return metrics.jobs_growth(jobs, dim, cap, anchor=metrics.resolve_anchor_day(jobs, dim))


def jobs_growth_rates(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Daily, weekly and monthly growth of listed sponsors."""
    jobs, dim = _t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors")
    return metrics.jobs_growth_rates(jobs, dim, cap, anchor=metrics.resolve_anchor_day(jobs, dim))


def uncapped_daily_growth(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return metrics.uncapped_growth(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"), "daily", cap)


def uncapped_weekly_growth(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return metrics.uncapped_growth(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"), "weekly", cap)


def uncapped_monthly_growth(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return metrics.uncapped_growth(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"), "monthly", cap)


def growth_history(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    return metrics.growth_history(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"), cap)


# Validation.


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.orphan_observations(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsors"))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.repeated_observations(_t(spark, data_dir, "job_counts"))


# Jobs that persist their results work in a fresh store per call (see
# ``sources.store.session_store``), with the landed tables attached by reference.


def register_sponsors(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Register unseen cohort sponsors as pending rows; returns the rows added."""
    store = session_store(spark, "register", data_dir)
    return jobs.register_sponsors(store, _t(spark, data_dir, "studies"), as_of)


def enrich_sponsors(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Apply the landed security searches; returns the published dimension version."""
    store = session_store(spark, "enrich", data_dir)
    return jobs.enrich_sponsors(store, _t(spark, data_dir, "security_responses"), jobs.default_run_ts(as_of))


def collect_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations from the landed pages, appended to the store; returns the observations."""
    store = session_store(spark, "collect", data_dir)
    return jobs.collect_job_counts(store, _t(spark, data_dir, "job_pages"))


def resume_job_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the collection of the landed runs; returns the whole observation table."""
    store = session_store(spark, "resume", data_dir)
    return jobs.resume_job_collection(store, _t(spark, data_dir, "job_pages"))


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the growth table and republish the views; returns the rebuilt table."""
    return _refresh_models(session_store(spark, "refresh", data_dir))


def daily_refresh_run(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One whole daily run; returns the growth rates after it."""
    store = session_store(spark, "daily", data_dir)
    return jobs.daily_refresh_run(
        store,
        _t(spark, data_dir, "studies"),
        _t(spark, data_dir, "security_responses"),
        _t(spark, data_dir, "job_pages"),
        as_of,
    )


def capped_share_by_day(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    """Per day, the share of observed sponsors whose count is at the cap."""
    return metrics.capped_share_by_day(_t(spark, data_dir, "job_counts"), cap)


# Signals, series and repairs.


def ingest_studies(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Archive the landed registry snapshot and make it the store's study table; returns that table."""
    return jobs.ingest_studies(session_store(spark, "studies"), _t(spark, data_dir, "studies"), jobs.default_run_ts(as_of))


def study_hiring_signals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Late-stage studies of listed sponsors with the sponsor's current hiring growth."""
    studies = sponsors.screened_studies(_t(spark, data_dir, "studies"), as_of)
    return signals.study_hiring_signals(studies, jobs_growth_rates(spark, data_dir))


def hiring_around_completion(spark: SparkSession, data_dir: str, cap: int = CAP) -> DataFrame:
    tables = (_t(spark, data_dir, name) for name in ("studies", "sponsors", "job_counts"))
    return signals.hiring_around_completion(*tables, cap)


def daily_job_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.daily_job_panel(_t(spark, data_dir, "job_counts"))


def sponsor_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.sponsor_state_history(_t(spark, data_dir, "sponsor_versions"))


def repair_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.repair_sponsors(session_store(spark, "repair-sponsors", data_dir))


def repair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.repair_observations(session_store(spark, "repair-observations", data_dir))


# Firms, the history of the dimension, and the collection itself.


def same_firm_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    return firms.same_firm_sponsors(_t(spark, data_dir, "sponsors"))


def check_security_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return firms.check_security_matches(_t(spark, data_dir, "sponsors"))


def firm_dossiers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, cap: int = CAP) -> DataFrame:
    """One row per listed firm with its names, tickers, trials and hiring."""
    dim, jobs_seen = _t(spark, data_dir, "sponsors"), _t(spark, data_dir, "job_counts")
    studies = sponsors.screened_studies(_t(spark, data_dir, "studies"), as_of)
    return firms.firm_dossiers(dim, studies, jobs_seen, metrics.resolve_anchor_day(jobs_seen, dim), as_of, cap)


def point_in_time_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.point_in_time_observations(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsor_versions"))


def sponsor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.sponsor_changes(_t(spark, data_dir, "sponsor_versions"))


def collection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.collection_sessions(_t(spark, data_dir, "job_counts"), _t(spark, data_dir, "sponsor_versions"))


def trailing_active_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing active sponsors from stored daily sketches."""
    return jobs.trailing_active_sponsors(session_store(spark, "active-sponsors"), _t(spark, data_dir, "job_counts"))


def hiring_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.hiring_shifts(daily_job_panel(spark, data_dir))


def hiring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.hiring_forecast(daily_job_panel(spark, data_dir))


def competing_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitors.competing_trials(_t(spark, data_dir, "studies"))
