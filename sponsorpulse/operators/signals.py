"""Hiring read together with trials, and as gapless series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.operators.observations import capped_keys, with_day
from sponsorpulse.operators.sponsors import INDUSTRY_CLASS, LATE_STAGE_PHASES, REDACTED_SPONSOR
from sponsorpulse.sources.tables import KEY

STUDY_COLUMNS = ("nct_id", "brief_title", "phase", "overall_status", "primary_completion_date")
#: Weeks before and after a completion that are looked at.
WEEKS = 13


def study_hiring_signals(late_stage_studies: DataFrame, growth_rates: DataFrame) -> DataFrame:
    """Each study with the security and hiring growth of its sponsor.

    Studies of sponsors without growth are left out; a sponsor with several growth rows gives one row for each.
    """
    studies = late_stage_studies.select(*STUDY_COLUMNS, F.col("source").alias("_source"))
    return studies.join(growth_rates, F.col("_source") == F.col("nct_source_name")).drop("_source")


def daily_job_panel(job_counts: DataFrame) -> DataFrame:
    """One row per sponsor key and calendar day; a day without a count repeats the last earlier one.

    A series runs from the key's first count to the newest day of any key.  ``observed_day`` tells
    where a count comes from.  A day's count is that of its latest run.
    """
    known = with_day(job_counts.where(F.col(KEY).isNotNull() & F.col("num_jobs").isNotNull()))
    own = known.groupBy(KEY, "day").agg(F.max(F.struct("timestamp", "num_jobs"))["num_jobs"].alias("num_jobs"))
    newest = known.agg(F.max("day")).scalar()
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy(KEY).orderBy("day")), 1), newest)
    return own.withColumn("_until", until).select(
        KEY, F.explode(F.sequence("day", "_until")).alias("day"), "num_jobs", F.col("day").alias("observed_day")
    )


def hiring_around_completion(studies: DataFrame, sponsors: DataFrame, job_counts: DataFrame, cap: int = CAP) -> DataFrame:
    """Job counts in the weeks around a late-stage trial's primary completion, relative to the quarter before.

    A sponsor's daily counts of a calendar week make one row.  Each completion is copied to the calendar weeks of
    its window and meets these rows on (key, week), so the work is linear in the number of completions.  Sponsors
    that ever reached ``cap`` are left out.
    """
    done = studies.where(
        F.col("phase").isin(*LATE_STAGE_PHASES)
        & (F.col("source_class") == INDUSTRY_CLASS)
        & (F.col("source") != REDACTED_SPONSOR)
        & F.col("primary_completion_date").isNotNull()
    )
    keys = sponsors.where(F.col(KEY).isNotNull()).select(KEY, F.col("nct_source_name").alias("source")).distinct()
    events = done.select("source", F.col("primary_completion_date").alias("completed")).distinct().join(keys, "source")
    events = events.join(capped_keys(job_counts, cap).where(F.col(KEY).isNotNull()), KEY, "left_anti")
    completed, day = F.unix_date("completed"), F.unix_date("day")
    calendar_week = lambda days: F.floor(days / 7)
    weeks = F.sequence(calendar_week(completed - 7 * WEEKS), calendar_week(completed + 7 * WEEKS - 1))
    counts = with_day(job_counts.where(F.col("num_jobs").isNotNull()))
    observed = counts.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    # The registry goes back much further than the counts do.
    near = events.where(completed.between(observed["first"] - 7 * WEEKS + 1, observed["last"] + 7 * WEEKS))
    near = near.withColumn("_week", F.explode(weeks))
    levels = counts.groupBy(KEY, calendar_week(day).alias("_week")).agg(
        F.array(*[F.max(F.when(F.pmod(day, F.lit(7)) == i, F.col("num_jobs"))) for i in range(7)]).alias("levels")
    )
    days = near.join(levels, [KEY, "_week"]).select("source", "completed", KEY, "_week", F.posexplode("levels").alias("_at", "level"))
    days = days.withColumn("_offset", F.col("_week") * 7 + F.col("_at") - completed)
    days = days.where(F.col("level").isNotNull() & F.col("_offset").between(-7 * WEEKS, 7 * WEEKS - 1))
    event = ["source", "completed", KEY]
    base = F.avg(F.when(F.col("_offset") < 0, F.col("level"))).over(Window.partitionBy(*event))
    indexed = days.withColumn("base", base).where("base <> 0")
    week = F.floor(F.col("_offset") / 7).cast("int").alias("week")
    per_event = indexed.groupBy(*event, week).agg(F.sum(F.col("level") / F.col("base")).alias("total"), F.count("*").alias("n"))
    return per_event.groupBy("week").agg(F.count("*").alias("num_events"), (F.sum("total") / F.sum("n")).alias("avg_index"))
