"""Job-count observations: daily statistics, the cap rule and the sponsor join.

At scale the observation table is the only large input, and one sponsor may
hold a third of its rows.  Every model therefore first reduces observations to
one row per (sponsor key, UTC day) with a map-side partial aggregate, which
collapses a hot key before anything is shuffled; joins and cap rules then work
on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.functions.dates import utc_day
from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import KEY


def with_day(job_counts: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Observations with their UTC ``day``."""
    return job_counts.withColumn("day", utc_day(job_counts, ts_col))


def daily_job_stats(job_counts: DataFrame) -> DataFrame:
    """One row per (key, day): largest count, sum and number of non-NULL counts, rows.

    ``max_jobs`` and ``sum_jobs`` ignore NULL counts and are NULL when a day has
    only NULL counts; repeated rows count each time.
    """
    return (
        with_day(job_counts)
        .groupBy(KEY, "day")
        .agg(
            F.max("num_jobs").alias("max_jobs"),
            F.sum("num_jobs").alias("sum_jobs"),
            F.count("num_jobs").alias("n_jobs"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def observation_stats(job_counts: DataFrame) -> DataFrame:
    """Each observation as a one-row statistic (same columns as ``daily_job_stats``).

    Maxima, sums and counts merge, so models that aggregate straight to a
    coarser grain (per key, per day) use this and skip the per-(key, day)
    shuffle; map-side partial aggregation still absorbs a hot key.
    """
    n = F.col("num_jobs")
    return with_day(job_counts).select(
        KEY,
        "day",
        n.alias("max_jobs"),
        n.alias("sum_jobs"),
        F.when(n.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n_jobs"),
        F.lit(1).cast("bigint").alias("n_rows"),
    )


def capped_keys(stats_or_counts: DataFrame, cap: int = CAP) -> DataFrame:
    """Distinct keys, NULL included, that reached ``cap`` on any day.

    Accepts raw observations (``num_jobs``; the comparison reaches the
    Parquet scan) or daily statistics (``max_jobs``).  Orphan keys count; a
    NULL count never qualifies.
    """
    col = "max_jobs" if "max_jobs" in stats_or_counts.columns else "num_jobs"
    return stats_or_counts.where(F.col(col) >= F.lit(cap)).select(KEY).distinct()


def not_in_capped(df: DataFrame, capped: DataFrame) -> DataFrame:
    """Rows whose key is ``NOT IN`` the capped set, with SQL's NULL rules.

    If the set holds a NULL nothing survives; if it is empty everything
    survives, NULL keys included; otherwise rows with a non-NULL key outside the
    set survive.  Written as an anti join plus a scalar summary of the set (its
    size and its NULL count), so the set may be any size: it is broadcast only
    when the planner finds it small, never forced into memory the way a
    null-aware anti join forces it.
    """
    summary = capped.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            (F.count(F.lit(1)) - F.count(KEY)).alias("n_null"),
        ).alias("summary")
    ).scalar()
    kept = df.join(capped.where(F.col(KEY).isNotNull()), KEY, "left_anti")
    return kept.where((summary["n"] == 0) | ((summary["n_null"] == 0) & F.col(KEY).isNotNull()))


def uncapped_observations(job_counts: DataFrame, cap: int = CAP) -> DataFrame:
    """All observations of sponsors that never reached the cap, under ``NOT IN`` rules.

    The capped keys come from a table, so that adaptive execution can split a sponsor with very many
    observations.
    """
    return not_in_capped(job_counts, staged(capped_keys(job_counts, cap), "capped-sponsors"))


def sponsor_attributes(sponsors: DataFrame) -> DataFrame:
    """Distinct (key, raw name, ticker) of the dimension, the grain of the growth models."""
    return sponsors.where(F.col(KEY).isNotNull()).select(KEY, "nct_source_name", "ticker").distinct()


def sponsor_observations(job_counts: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Each observation paired with each sponsor row of equal key, with its UTC day.

    A key stored twice in the dimension doubles its observations; validity
    dates are ignored; orphans and NULL keys drop out.
    """
    dim = sponsors.where(F.col(KEY).isNotNull()).select(KEY, "nct_source_name", "ticker")
    obs = with_day(job_counts.where(F.col(KEY).isNotNull()).select(KEY, "num_jobs", "timestamp"))
    return obs.join(dim, KEY, "inner").select(KEY, "nct_source_name", "ticker", "num_jobs", "timestamp", "day")
