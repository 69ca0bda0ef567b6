"""Hiring metrics: trailing job counts, growth rates and daily totals.

All metrics are read relative to an anchor day D, the newest UTC day among
observations that join a sponsor.  For each sponsor:

* ``curr_day_num_jobs``  - largest count on D;
* ``prev_day_num_jobs``  - largest count on D-1;
* ``prev_week_num_jobs`` - mean count over D-7 .. D-1;
* ``prev_month_num_jobs`` - mean count over D-30 .. D-1.

Every observation counts (repeats included), NULL counts are ignored, and a
metric without values is NULL.  The models keep a sponsor only while at least
one metric is below the 1000-job cap, since a board showing "1,000+" says
nothing about growth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.functions.dates import utc_day, utc_midnight
from sponsorpulse.functions.growth import below_cap_any, growth_ratio
from sponsorpulse.operators.observations import (
    capped_keys,
    daily_job_stats,
    not_in_capped,
    observation_stats,
    sponsor_attributes,
    with_day,
)
from sponsorpulse.sources.tables import KEY

WEEK_DAYS = 7
MONTH_DAYS = 30

METRICS = ("curr_day_num_jobs", "prev_day_num_jobs", "prev_week_num_jobs", "prev_month_num_jobs")
GROWTH_COLUMNS = (KEY, "nct_source_name", "ticker", *METRICS)
RATES = (
    ("daily_growth", "prev_day_num_jobs"),
    ("weekly_growth", "prev_week_num_jobs"),
    ("monthly_growth", "prev_month_num_jobs"),
)


def _sponsor_keys(sponsors: DataFrame) -> DataFrame:
    return sponsors.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def _trailing_mean(day: Column, anchor: Column, days: int) -> Column:
    in_range = day.between(F.date_sub(anchor, days), F.date_sub(anchor, 1))
    return F.try_divide(
        F.sum(F.when(in_range, F.col("sum_jobs"))), F.sum(F.when(in_range, F.col("n_jobs")))
    )


def window_metrics(anchor: Column) -> list[Column]:
    """The four metric aggregates over daily statistics, relative to ``anchor``."""
    day = F.col("day")
    return [
        F.max(F.when(day == anchor, F.col("max_jobs"))).alias("curr_day_num_jobs"),
        F.max(F.when(day == F.date_sub(anchor, 1), F.col("max_jobs"))).alias("prev_day_num_jobs"),
        _trailing_mean(day, anchor, WEEK_DAYS).alias("prev_week_num_jobs"),
        _trailing_mean(day, anchor, MONTH_DAYS).alias("prev_month_num_jobs"),
    ]


def anchor_day_frame(job_counts: DataFrame, sponsors: DataFrame) -> DataFrame:
    """One row: the anchor day D and its look-back bounds; all NULL when nothing joins.

    The newest instant is found per key with a partial aggregate (so a hot key
    costs nothing extra) before the semi join with the dimension's keys.
    """
    latest = (
        job_counts.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("timestamp").alias("timestamp"))
        .join(_sponsor_keys(sponsors), KEY, "left_semi")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    d = utc_day(latest, "timestamp")
    return latest.select(
        d.alias("anchor_day"),
        F.date_sub(d, 1).alias("prev_day"),
        F.date_sub(d, WEEK_DAYS).alias("week_start"),
        F.date_sub(d, MONTH_DAYS).alias("month_start"),
    )


def resolve_anchor_day(job_counts: DataFrame, sponsors: DataFrame) -> dt.date | None:
    """The anchor day as a value, so later scans can prune to its 31-day window."""
    return anchor_day_frame(job_counts, sponsors).select("anchor_day").first()[0]


def growth_metrics(stats: DataFrame, sponsors: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Per (key, name, ticker), the four metrics over statistics; no cap rule.

    ``stats`` are daily statistics or observations projected as statistics
    (``observation_stats``); both aggregate to the same metrics.

    ``anchor`` fixes D; without it D is the newest day of ``stats`` among keys
    the dimension holds, computed once as a scalar subquery.  Statistics are
    reduced per key before the dimension join; a key stored on several rows
    repeats its observations uniformly, which leaves maxima and means unchanged.
    """
    stats = stats.where(F.col(KEY).isNotNull())
    if anchor is None:
        newest = stats.groupBy(KEY).agg(F.max("day").alias("day")).join(_sponsor_keys(sponsors), KEY, "left_semi")
        anchor_value = newest.agg(F.max("day")).scalar()
    else:
        anchor_value = F.lit(anchor)
    with_anchor = stats.withColumn("_anchor", anchor_value)
    anchor_col = F.col("_anchor")
    in_window = with_anchor.where(F.col("day").between(F.date_sub(anchor_col, MONTH_DAYS), anchor_col))
    per_key = in_window.groupBy(KEY).agg(*window_metrics(anchor_col))
    return per_key.join(sponsor_attributes(sponsors), KEY, "inner").select(*GROWTH_COLUMNS)


def jobs_growth(
    job_counts: DataFrame, sponsors: DataFrame, cap: int = CAP, anchor: dt.date | None = None
) -> DataFrame:
    """Current and trailing job counts per sponsor, kept while any metric is below ``cap``.

    With a known ``anchor`` the observation scan is limited to D-30 .. D by a
    filter on the raw timestamp, which Parquet uses to skip row groups.
    """
    obs = job_counts
    if anchor is not None:
        first = anchor - dt.timedelta(days=MONTH_DAYS)
        if "day" in obs.columns:
            # Stored observations are partitioned by day: prune whole partitions.
            obs = obs.where(F.col("day").between(F.lit(first), F.lit(anchor)))
        lo = utc_midnight(obs, "timestamp", first)
        hi = utc_midnight(obs, "timestamp", anchor + dt.timedelta(days=1))
        obs = obs.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    obs = obs.select(KEY, "num_jobs", "timestamp")
    metrics = growth_metrics(observation_stats(obs), sponsors, anchor)
    return metrics.where(below_cap_any(cap, *[F.col(m) for m in METRICS]))


def with_growth_rates(growth: DataFrame) -> DataFrame:
    """Growth rows of listed sponsors (ticker set) with daily, weekly and monthly growth."""
    cur = F.col("curr_day_num_jobs")
    return growth.where(F.col("ticker").isNotNull()).select(
        *growth.columns, *[growth_ratio(cur, F.col(base)).alias(name) for name, base in RATES]
    )


def jobs_growth_rates(
    job_counts: DataFrame, sponsors: DataFrame, cap: int = CAP, anchor: dt.date | None = None
) -> DataFrame:
    """Daily, weekly and monthly hiring growth for listed sponsors."""
    return with_growth_rates(jobs_growth(job_counts, sponsors, cap, anchor))


def jobs_daily_total(job_counts: DataFrame, cap: int = CAP) -> DataFrame:
    """Total open jobs per UTC day over sponsors that never reached ``cap``, newest first.

    The capped set follows SQL ``NOT IN`` rules (see ``not_in_capped``); it is
    read with ``num_jobs >= cap`` pushed into the scan.  It is applied to
    sponsor-days, so a sponsor with very many observations is never shuffled raw.
    """
    obs = job_counts.select(KEY, "num_jobs", "timestamp")
    kept = not_in_capped(daily_job_stats(obs), capped_keys(obs, cap))
    return (
        kept.groupBy("day")
        .agg(F.sum("sum_jobs").alias("total_num_jobs"), F.max("max_jobs").alias("_max_jobs"))
        .where(F.col("_max_jobs") < F.lit(cap))
        .select("day", "total_num_jobs")
        .orderBy(F.col("day").desc())
    )


def daily_job_sum(job_counts: DataFrame) -> DataFrame:
    """Raw daily totals and row counts of all observations, with no cap rule."""
    return (
        with_day(job_counts.select("num_jobs", "timestamp"))
        .groupBy("day")
        .agg(F.sum("num_jobs").alias("total_num_jobs"), F.count(F.lit(1)).alias("num_observations"))
    )


def approx_daily_active_sponsors(job_counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sponsor keys per UTC day (HyperLogLog++, relative error ``rsd``).

    Sketches are merged map-side, so the cost is one small state per day and
    task whatever the number of observations.
    """
    return (
        with_day(job_counts.select(KEY, "timestamp"))
        .groupBy("day")
        .agg(F.approx_count_distinct(KEY, rsd).cast("bigint").alias("active_sponsors"))
    )


HORIZONS = {
    "daily": ("prev_day_num_jobs", "daily_growth"),
    "weekly": ("prev_week_num_jobs", "weekly_growth"),
    "monthly": ("prev_month_num_jobs", "monthly_growth"),
}


def uncapped_growth(job_counts: DataFrame, sponsors: DataFrame, horizon: str, cap: int = CAP) -> DataFrame:
    """Growth over one horizon for listed sponsors that never reached ``cap``.

    Observations of capped sponsors are removed first (``NOT IN`` rules), then
    D and the metrics are taken over what remains.  A sponsor is kept when its
    current count or the horizon's base is known.
    """
    base, rate = HORIZONS[horizon]
    obs = job_counts.select(KEY, "num_jobs", "timestamp")
    kept = not_in_capped(daily_job_stats(obs), capped_keys(obs, cap))
    metrics = growth_metrics(kept, sponsors)
    cur = F.col("curr_day_num_jobs")
    return metrics.where(F.col("ticker").isNotNull() & (cur.isNotNull() | F.col(base).isNotNull())).select(
        KEY, "nct_source_name", "ticker", "curr_day_num_jobs", base, growth_ratio(cur, F.col(base)).alias(rate)
    )


def growth_history(job_counts: DataFrame, sponsors: DataFrame, cap: int = CAP) -> DataFrame:
    """Growth rates as they would have read on every anchor day of the history.

    For anchor day A only observations up to A count, and A's windows reach
    back 30 days.  Each daily statistic therefore feeds exactly the 31 anchors
    A = day .. day+30; it is copied to those anchors (a fixed fan-out, no
    pairing of rows) and the metrics are aggregated per (key, A).  The set of
    anchor days is bounded by the calendar and is broadcast.
    """
    stats = daily_job_stats(job_counts.select(KEY, "num_jobs", "timestamp"))
    joined = stats.join(_sponsor_keys(sponsors), KEY, "left_semi")
    anchors = joined.select(F.col("day").alias("anchor_day")).distinct()
    # Sponsor-day rows (at most one per key and day, so no key is hot) are
    # clustered by key once; the copies to anchors then aggregate per
    # (key, anchor) inside the same tasks, with no shuffle of the 31 copies.
    spread = joined.repartition(KEY).withColumn(
        "anchor_day", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), MONTH_DAYS)))
    ).join(F.broadcast(anchors), "anchor_day", "inner")
    per_anchor = spread.groupBy(KEY, "anchor_day").agg(*window_metrics(F.col("anchor_day")))
    growth = per_anchor.join(sponsor_attributes(sponsors), KEY, "inner").where(
        below_cap_any(cap, *[F.col(m) for m in METRICS])
    )
    return with_growth_rates(growth.select("anchor_day", *GROWTH_COLUMNS))


def capped_share_by_day(job_counts: DataFrame, cap: int = CAP) -> DataFrame:
    """Per UTC day: sponsors observed, sponsors at the cap, and the capped share.

    A board showing "1,000+" hides growth, so the share tells how much of a
    day's signal the cap rule removes.  NULL keys are not sponsors.
    """
    stats = daily_job_stats(job_counts.where(F.col(KEY).isNotNull()).select(KEY, "num_jobs", "timestamp"))
    per_day = stats.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_sponsors"),
        F.count(F.when(F.col("max_jobs") >= F.lit(cap), F.lit(1))).alias("capped_sponsors"),
    )
    return per_day.withColumn(
        "capped_share", F.try_divide(F.col("capped_sponsors").cast("double"), F.col("active_sponsors"))
    )
