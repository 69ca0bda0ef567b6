"""Growth metrics that follow an observation stream by change.

The stream hands on the sponsor-days that a batch changed.  They are added to a table partitioned by
month, where the newest batch of a sponsor-day counts, so a repeated batch changes nothing.  The
metrics look back 30 days from the anchor day, so two or three months are read to publish them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.functions.growth import below_cap_any
from sponsorpulse.operators import metrics
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import KEY

SPONSOR_DAYS = "stream_growth_days"
_SCHEMA = f"{KEY} long, max_jobs long, sum_jobs long, n_jobs long, day date, batch long, month date"


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def apply_changes(store: LakeStore, changed: DataFrame, batch_id: int) -> None:
    """Take in the (sponsor, day) statistics that a batch changed."""
    rows = changed.select(KEY, "max_jobs", "sum_jobs", "n_jobs", "day", F.lit(batch_id).cast("long").alias("batch"), _month(F.col("day")).alias("month"))
    rows.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{store.root}/{SPONSOR_DAYS}")


def _anchor_day(sponsor_days: DataFrame, sponsors: DataFrame) -> dt.date | None:
    """The newest day with a known sponsor: nearly always in the last month, else searched for in all."""
    known = sponsor_days.join(sponsors.select(KEY).distinct(), KEY, "left_semi")
    last_month = sponsor_days.agg(F.max("month")).first()[0]
    recent = known.where(F.col("month") == F.lit(last_month)).agg(F.max("day")).first()[0]
    return recent or known.agg(F.max("day")).first()[0]


def current_growth(store: LakeStore, cap: int = CAP) -> DataFrame:
    """``jobs_growth`` of all observations taken in so far, with the current dimension."""
    path, sponsors = f"{store.root}/{SPONSOR_DAYS}", store.sponsors()
    if store.exists(path):
        days = store.spark.read.schema(_SCHEMA).parquet(path)
    else:
        days = store.spark.createDataFrame([], _SCHEMA)
    anchor = _anchor_day(days, sponsors)
    first = F.date_sub(F.lit(anchor).cast("date"), metrics.MONTH_DAYS)
    window = days.where((F.col("month") >= _month(first)) & F.col("day").between(first, F.lit(anchor)))
    stats = window.groupBy(KEY, "day").agg(*[F.max_by(c, "batch").alias(c) for c in ("max_jobs", "sum_jobs", "n_jobs")])
    growth = metrics.growth_metrics(stats, sponsors, anchor)
    return growth.where(below_cap_any(cap, *[F.col(m) for m in metrics.METRICS]))
