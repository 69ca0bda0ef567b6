"""Repairs of the stored tables, and the history of the sponsor dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import JOB_COUNT_COLUMNS, KEY, SPONSOR_COLUMNS

#: States of a sponsor row, the furthest enriched last.
STATES = ("pending", "unmatched", "matched")


def state_rank() -> Column:
    """Place of a sponsor row's state in STATES."""
    return F.when(F.col("end_date").isNotNull(), 1).when(F.col("linkedin_source_name").isNull(), 0).otherwise(2)


def _nulls_last(*columns: str) -> list[Column]:
    return [F.struct(F.col(c).isNull(), F.col(c).alias(c)).alias(c) for c in columns]


def repair_order() -> Column:
    """Orders rows of one key and name: the furthest enriched one first, then the smallest, column by column."""
    return F.struct((-state_rank()).alias("_rank"), *_nulls_last(*SPONSOR_COLUMNS))


def repair_sponsors(sponsors: DataFrame) -> DataFrame:
    """One row per key and name: the first in ``repair_order``."""
    best = sponsors.groupBy(KEY, "nct_source_name").agg(F.min(repair_order()).alias("_best"))
    return best.select(*[F.col(f"_best.{c}.{c}").alias(c) for c in SPONSOR_COLUMNS])


def repair_observations(job_counts: DataFrame, sponsors: DataFrame) -> DataFrame:
    """One row per known sponsor and run: the largest count, with the first phrase that has it."""
    keys = sponsors.select(KEY).distinct()
    order = F.struct(F.col("num_jobs").isNull(), -F.col("num_jobs"), F.struct("num_jobs", "linkedin_source_name").alias("row"))
    best = job_counts.groupBy(KEY, "timestamp").agg(F.min(order)["row"].alias("row"))
    return best.join(keys, KEY, "left_semi").select(KEY, "row.*", "timestamp").select(*JOB_COUNT_COLUMNS)


def foreign_observations(job_counts: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Observations that belong to no sponsor, repeats kept, with the ``reason``."""
    # From a table, so that adaptive execution can split a key with very many observations.
    unknown = staged(job_counts.select(KEY).distinct().join(sponsors.select(KEY).distinct(), KEY, "left_anti"), "unknown-keys")
    without_key = job_counts.where(F.col(KEY).isNull()).withColumn("reason", F.lit("no sponsor key"))
    orphans = job_counts.join(unknown, KEY, "left_semi").withColumn("reason", F.lit("unknown sponsor key"))
    return orphans.unionByName(without_key).select(*JOB_COUNT_COLUMNS, "reason")


def sponsor_state_history(versions: DataFrame) -> DataFrame:
    """The periods that each key spent in one state, over consecutive published versions.

    ``versions`` holds the rows of every version with its ``published_at``.  Only the stamps, one
    per version, are numbered in a single task.
    """
    in_order = Window.orderBy("published_at")
    stamps = versions.select("published_at").distinct().select(
        "published_at", F.row_number().over(in_order).alias("number"), F.lead("published_at").over(in_order).alias("next_at")
    )
    states = versions.groupBy(KEY, "published_at").agg(F.max(state_rank()).alias("rank")).join(stamps, "published_at")
    # Within a run of consecutive versions in one state, both numbers grow together.
    run = F.col("number") - F.row_number().over(Window.partitionBy(KEY, "rank").orderBy("number"))
    return states.withColumn("run", run).groupBy(KEY, "rank", "run").agg(
        F.min("published_at").alias("valid_from"),
        F.max_by("next_at", "number").alias("valid_to"),
        F.count("*").alias("num_versions"),
    ).select(KEY, "valid_from", "valid_to", F.element_at(F.array(*map(F.lit, STATES)), F.col("rank") + 1).alias("state"), "num_versions")
