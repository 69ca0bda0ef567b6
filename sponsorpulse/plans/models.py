"""The published models: the silver growth table and the two gold views.

``silver.jobs_growth`` is rebuilt from all observations on each refresh.  The
gold views are evaluated on read, over the observations and the dimension as
they are then.  Every view names the files of the store that published it;
``bronze.sponsors`` follows the dimension versions of that store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from sponsorpulse import CAP
from sponsorpulse.operators import metrics
from sponsorpulse.sources.store import BRONZE_SPONSORS, LakeStore

SILVER_GROWTH = ("silver", "jobs_growth")
GOLD_DAILY_TOTAL = ("gold", "jobs_daily_total")
GOLD_GROWTH_RATES = ("gold", "jobs_daily_weekly_monthly_growth")


def daily_total_sql(job_counts: str, cap: int) -> str:
    """The daily-total model over a query of observations.

    Observations are reduced to (sponsor, day) before the cap rule is applied.
    """
    return f"""
WITH observed AS ({job_counts}), daily AS (
  SELECT figi_primary_key, day, SUM(num_jobs) AS sum_jobs, MAX(num_jobs) AS max_jobs
  FROM observed GROUP BY figi_primary_key, day
), capped AS (
  SELECT DISTINCT figi_primary_key FROM observed WHERE num_jobs >= {int(cap)}
), kept AS (
  SELECT d.* FROM daily d LEFT ANTI JOIN capped c ON d.figi_primary_key = c.figi_primary_key
)
SELECT day, SUM(sum_jobs) AS total_num_jobs
FROM kept
WHERE (SELECT COUNT(1) FROM capped) = 0
  OR ((SELECT COUNT(1) - COUNT(figi_primary_key) FROM capped) = 0 AND figi_primary_key IS NOT NULL)
GROUP BY day
HAVING MAX(max_jobs) < {int(cap)}
ORDER BY day DESC
"""


def growth_rates_sql(job_counts: str, sponsors: str, cap: int) -> str:
    """Growth rates of listed sponsors over queries of observations and of the dimension.

    The anchor day is a subquery, and only the days of its window are read for the metrics.
    """
    in_days = lambda days: f"day BETWEEN date_sub(anchor, {days}) AND date_sub(anchor, 1)"
    return f"""
WITH observed AS ({job_counts}), dim AS (
  SELECT DISTINCT figi_primary_key, nct_source_name, ticker FROM ({sponsors}) WHERE figi_primary_key IS NOT NULL
), newest AS (
  SELECT figi_primary_key, MAX(day) AS day FROM observed GROUP BY figi_primary_key
), anchored AS (
  SELECT *, (SELECT MAX(day) FROM newest LEFT SEMI JOIN dim ON newest.figi_primary_key = dim.figi_primary_key) AS anchor FROM observed
), metrics AS (
  SELECT figi_primary_key,
    MAX(CASE WHEN day = anchor THEN num_jobs END) AS curr_day_num_jobs,
    MAX(CASE WHEN day = date_sub(anchor, 1) THEN num_jobs END) AS prev_day_num_jobs,
    AVG(CASE WHEN {in_days(metrics.WEEK_DAYS)} THEN num_jobs END) AS prev_week_num_jobs,
    AVG(CASE WHEN {in_days(metrics.MONTH_DAYS)} THEN num_jobs END) AS prev_month_num_jobs
  FROM anchored WHERE day BETWEEN date_sub(anchor, {metrics.MONTH_DAYS}) AND anchor GROUP BY figi_primary_key
)
SELECT dim.*, curr_day_num_jobs, prev_day_num_jobs, prev_week_num_jobs, prev_month_num_jobs,
  try_divide(CAST(curr_day_num_jobs AS DOUBLE) - prev_day_num_jobs, CAST(prev_day_num_jobs AS DOUBLE)) AS daily_growth,
  try_divide(CAST(curr_day_num_jobs AS DOUBLE) - prev_week_num_jobs, prev_week_num_jobs) AS weekly_growth,
  try_divide(CAST(curr_day_num_jobs AS DOUBLE) - prev_month_num_jobs, prev_month_num_jobs) AS monthly_growth
FROM metrics JOIN dim ON metrics.figi_primary_key = dim.figi_primary_key
WHERE ticker IS NOT NULL AND least(curr_day_num_jobs, prev_day_num_jobs, prev_week_num_jobs, prev_month_num_jobs) < {int(cap)}
"""


def latest_joined_day(store: LakeStore, sponsors: DataFrame) -> dt.date | None:
    """The anchor day D: the newest UTC day with an observation of a known sponsor.

    The store's day partitions are tried newest first, each read alone, so
    finding D normally costs one day of data rather than the whole history.
    With an attached history, which has no day folders, one pass over
    everything is made instead.
    """
    if store.base_job_counts is not None:
        return metrics.resolve_anchor_day(store.job_counts(), sponsors)
    for day in reversed(store.day_partitions()):
        newest = metrics.resolve_anchor_day(store.own_days([day]), sponsors)
        if newest is not None:
            return newest
    return None


def refresh_models(store: LakeStore, cap: int = CAP) -> DataFrame:
    """Rebuild ``silver.jobs_growth`` from all observations, then republish both gold views.

    The anchor day is found first (see ``latest_joined_day``), so the rebuild
    reads only the 31 day partitions of its window.  Returns the rebuilt
    table as read back.
    """
    dim = store.sponsors()
    anchor = latest_joined_day(store, dim)
    if anchor is None:
        jobs = store.job_counts()
    else:
        jobs = store.job_counts_between(anchor - dt.timedelta(days=metrics.MONTH_DAYS), anchor)
    growth = store.materialize(*SILVER_GROWTH, metrics.jobs_growth(jobs, dim, cap, anchor=anchor))
    store.publish_view(*BRONZE_SPONSORS, store.sponsors_sql())
    store.publish_view("bronze", "job_counts", store.job_counts_sql())
    store.publish_view(*GOLD_DAILY_TOTAL, daily_total_sql(store.job_counts_sql(), cap))
    dim = f"SELECT * FROM {'.'.join(BRONZE_SPONSORS)}"
    store.publish_view(*GOLD_GROWTH_RATES, growth_rates_sql(store.job_counts_sql(), dim, cap))
    return growth
