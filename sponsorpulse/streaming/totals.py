"""Daily totals that follow an observation stream by change.

The stream keeps one row per (sponsor, day) as state and hands on only the rows that a batch
changed.  These are added to a table partitioned by day; then only the days that changed are added
up again.  A sponsor that reaches the cap takes all its earlier days with it, so those days count
as changed too.

All tables are only appended to and every row carries its batch, the newest of which counts.  A
batch that is repeated after a failure therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.operators.observations import not_in_capped
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import KEY

SPONSOR_DAYS = "stream_sponsor_days"  # statistics of sponsor-days as batches left them, by day
CAPPED = "stream_capped_sponsors"
TOTALS = "stream_daily_totals"  # totals of changed days; ``kept`` is false where a day has none any more

_SCHEMAS = {
    SPONSOR_DAYS: f"{KEY} long, sum_jobs long, max_jobs long, batch long, day date",
    CAPPED: f"{KEY} long, batch long",
    TOTALS: "day date, total_num_jobs long, kept boolean, batch long",
}


def _table(store: LakeStore, name: str) -> DataFrame:
    path = f"{store.root}/{name}"
    if not store.exists(path):
        return store.spark.createDataFrame([], _SCHEMAS[name])
    return store.spark.read.schema(_SCHEMAS[name]).parquet(path)


def _add(store: LakeStore, name: str, rows: DataFrame, batch_id: int, by: tuple[str, ...] = ()) -> None:
    columns = [c.split()[0] for c in _SCHEMAS[name].split(", ")]
    rows.withColumn("batch", F.lit(batch_id).cast("long")).select(*columns).write.mode("append").partitionBy(*by).parquet(f"{store.root}/{name}")


def apply_changes(store: LakeStore, changed: DataFrame, batch_id: int, cap: int = CAP) -> None:
    """Take in the changed (sponsor, day) statistics of a batch and add up the days they touch.

    Days are listed on the driver; there are as many as the calendar has.  Sponsors follow the rules
    of ``NOT IN``: those without a key count until any sponsor is capped, and nothing counts once a
    capped one has no key.
    """
    changed = store.stage(changed.select(KEY, "day", "sum_jobs", "max_jobs"))
    _add(store, SPONSOR_DAYS, changed.hint("rebalance", "day"), batch_id, ("day",))
    before = _table(store, CAPPED).where(F.col("batch") < batch_id).select(F.col(KEY).alias("known")).distinct()
    reached = changed.where(F.col("max_jobs") >= cap).select(KEY).distinct()
    newly = store.stage(reached.join(before, F.col(KEY).eqNullSafe(F.col("known")), "left_anti"))
    days = changed.select("day")
    n, named = newly.agg(F.count("*"), F.count(KEY)).first()
    if n:
        _add(store, CAPPED, newly, batch_id)
        stored = _table(store, SPONSOR_DAYS).select(KEY, "day")
        days = days.union(stored.join(newly, KEY, "left_semi").select("day"))
        days = days.union(stored.where(F.col(KEY).isNull() | F.lit(named < n)).select("day"))
    touched = [day for (day,) in days.distinct().collect()]
    if not touched:
        return
    rows = _table(store, SPONSOR_DAYS).where(F.col("day").isin(touched))
    latest = rows.groupBy(KEY, "day").agg(*[F.max_by(c, "batch").alias(c) for c in ("sum_jobs", "max_jobs")])
    totals = not_in_capped(latest, _table(store, CAPPED).select(KEY).distinct()).groupBy("day")
    totals = totals.agg(F.sum("sum_jobs").alias("total_num_jobs"), (F.max("max_jobs") < cap).alias("kept"))
    every = store.spark.createDataFrame([(day,) for day in touched], "day date").join(totals, "day", "left")
    _add(store, TOTALS, every.withColumn("kept", F.coalesce("kept", F.lit(False))), batch_id)


def current_totals(store: LakeStore) -> DataFrame:
    """(day, total_num_jobs) after all batches so far."""
    newest = F.max_by(F.struct("total_num_jobs", "kept"), "batch").alias("now")
    return _table(store, TOTALS).groupBy("day").agg(newest).where("now.kept").select("day", "now.total_num_jobs")


def publish(store: LakeStore, database: str, view: str) -> None:
    """Publish the current totals as a view, which later batches keep up to date."""
    if store.exists(f"{store.root}/{TOTALS}"):
        newest = f"SELECT day, max_by(struct(total_num_jobs, kept), batch) AS now FROM parquet.`{store.root}/{TOTALS}` GROUP BY day"
        store.publish_view(database, view, f"SELECT day, now.total_num_jobs FROM ({newest}) WHERE now.kept")
