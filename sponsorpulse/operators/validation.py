"""Data-quality checks on stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.sources.tables import KEY


def orphan_observations(job_counts: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Observation keys (NULL as one) with no sponsor row: counts and first and last stamps.

    Observations are reduced per key first, so the anti join sees one row per key.
    """
    per_key = job_counts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    known = sponsors.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return per_key.join(known, KEY, "left_anti")


def repeated_observations(job_counts: DataFrame) -> DataFrame:
    """(key, stamp) pairs stored more than once, with the number of distinct counts.

    A NULL count is one value among the distinct counts.
    """
    return (
        job_counts.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "timestamp")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct(F.struct("num_jobs")).alias("num_distinct_counts"),
        )
        .where(F.col("num_rows") >= 2)
    )
