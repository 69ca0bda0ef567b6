"""Watching the collection of job counts: its sessions, and how many sponsors it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.operators.metrics import MONTH_DAYS, WEEK_DAYS
from sponsorpulse.operators.observations import with_day
from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import KEY

#: Longest pause between two runs of a session.
SESSION_MINUTES = 60
#: log2 of the registers of a daily sketch: a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14


def collection_sessions(job_counts: DataFrame, versions: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """Per session of collection runs: its span, its runs, and the sponsors it covered and missed.

    A run is an instant with counts of two or more sponsors.  Runs at most ``minutes`` apart are one
    session.  A sponsor is missed if it had a search phrase in the newest version published before
    the session, but got no count; without such a version ``missed_sponsors`` is null.

    Only the instants of runs and versions, not their rows, are put in order in a single task.
    """
    seen = job_counts.where(F.col(KEY).isNotNull())
    runs = seen.groupBy("timestamp").agg(F.min(KEY).alias("low"), F.max(KEY).alias("high")).where("low < high").select("timestamp")
    in_order = Window.orderBy("timestamp")
    pause = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order))
    begins = F.when(pause.isNull() | (pause > minutes * 60_000_000), F.col("timestamp"))
    stamps = runs.select("timestamp", begins.alias("begins")).unionByName(
        versions.select(F.col("published_at").alias("timestamp")).distinct().withColumn("published_at", F.col("timestamp")), allowMissingColumns=True
    )
    # A version published at the start of a session counts, so versions come first.
    so_far = Window.orderBy("timestamp", F.col("published_at").isNull())
    placed = stamps.select("timestamp", "begins", F.col("published_at").isNull().alias("run"), F.last("published_at", True).over(so_far).alias("published_at"))
    started = F.last("begins", True).over(so_far)
    placed = placed.withColumn("started_at", started).where("run")
    placed = staged(placed.select("timestamp", "started_at", F.when(F.col("begins").isNotNull(), F.col("published_at")).alias("published_at")), "runs")
    sessions = placed.groupBy("started_at").agg(F.max("timestamp").alias("ended_at"), F.count("*").alias("num_runs"), F.max("published_at").alias("published_at"))
    counted = seen.where("num_jobs IS NOT NULL").join(placed.select("timestamp", "started_at"), "timestamp").select("started_at", KEY).distinct()
    tracked = staged(versions.where("linkedin_source_name IS NOT NULL").select("published_at", KEY).distinct(), "tracked")
    known = tracked.withColumn("tracked", F.lit(1))
    covered = counted.join(sessions.select("started_at", "published_at"), "started_at").join(known, ["published_at", KEY], "left")
    covered = covered.groupBy("started_at").agg(F.count("*").alias("covered"), F.count("tracked").alias("covered_tracked"))
    wanted = tracked.groupBy("published_at").agg(F.count("*").alias("wanted"))
    missed = F.when(F.col("published_at").isNotNull(), F.coalesce("wanted", F.lit(0)) - F.coalesce("covered_tracked", F.lit(0)))
    return sessions.join(covered, "started_at", "left").join(wanted, "published_at", "left").select(
        "started_at", "ended_at", "num_runs", F.coalesce("covered", F.lit(0)).cast("long").alias("covered_sponsors"), missed.cast("long").alias("missed_sponsors")
    )


def daily_sketches(job_counts: DataFrame) -> DataFrame:
    """(day, sketch): a mergeable summary of the sponsors observed on each day; null if there are none.

    Summaries of rows that arrive later are merged with those of the same day, so no observation
    is read twice.
    """
    return with_day(job_counts.select(KEY, "timestamp")).groupBy("day").agg(F.hll_sketch_agg(KEY, SKETCH_BITS).alias("sketch"))


def trailing_active_sponsors(sketches: DataFrame) -> DataFrame:
    """Estimated distinct sponsors in the week and month before each day that has a sketch.

    Each sketch is copied to the 30 days that it counts for, so the work depends on the number of
    days only.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTH_DAYS))).alias("ahead")
    spread = sketches.select("day", "sketch", ahead).select(F.date_add("day", F.col("ahead")).alias("day"), "ahead", "sketch")

    def estimate(days: int):
        within = F.when(F.col("ahead").between(1, days), F.col("sketch"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(within)), F.lit(0)).cast("long")

    merged = spread.groupBy("day").agg(
        F.min("ahead").alias("_nearest"), estimate(WEEK_DAYS).alias("week_sponsors"), estimate(MONTH_DAYS).alias("month_sponsors")
    )
    return merged.where("_nearest = 0").drop("_nearest")
