"""Streaming jobs: keep the models current while observations, pages and responses land.

All four read landed Parquet as a file stream and do their work in
``foreachBatch``, writing only through the versioned ``LakeStore``, so a
restart from the checkpoint repeats at most the last micro-batch and every
write is idempotent:

* observation models keep one row per (sponsor, day) as streaming state
  (no watermark, because a late row may change any day) and follow the rows
  that a batch changed: the daily totals, ``gold.stream_jobs_daily_total``
  (see ``totals``), and the growth metrics, ``silver.stream_jobs_growth``
  (see ``growth``);
* security responses are reduced to the latest parsed response per (key,
  type) as streaming state; a batch decides the sponsors whose answers it
  changed (see ``enrichment``);
* pages are parsed as they land and appended to a table of landed counts;
  a run is closed once the newest fetch is ``close_after`` past its stamp,
  and its observations are appended skipping stored (key, stamp) pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sponsorpulse import CAP
from sponsorpulse.functions.dates import utc_day
from sponsorpulse.functions.html import count_to_long, job_count_text
from sponsorpulse.operators import pages, securities, sponsors
from sponsorpulse.operators.observations import daily_job_stats
from sponsorpulse.sources import files
from sponsorpulse.sources.store import LakeStore, session_store
from sponsorpulse.sources.tables import (
    JOB_COUNT_COLUMNS,
    JOB_COUNTS_SCHEMA,
    JOB_PAGES_SCHEMA,
    SECURITY_RESPONSES_SCHEMA,
    table_path,
)
from sponsorpulse.streaming import enrichment, growth, totals

#: Landed bytes that a micro-batch takes in.  What a batch costs besides its rows is then paid per amount
#: of data, however many files that came in.
BYTES_PER_TRIGGER = 128 << 20

#: Stream state lies on the executors' disks, so that it may outgrow their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Catalog tables the streaming observation models keep current.
STREAM_DAILY_TOTAL = ("gold", "stream_jobs_daily_total")
STREAM_GROWTH = ("silver", "stream_jobs_growth")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """A landed table as a file stream (a folder of Parquet files, or one file).

    A batch takes whole files, one at least, up to ``bytes_per_trigger``.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if files.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(stream: DataFrame, mode: str, handler, checkpoint: str, once: bool) -> None:
    """Start a stream.  It keeps the state store settings that the session has at its start, or its checkpoint's."""
    conf = stream.sparkSession.conf
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        query = (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    if once:
        query.awaitTermination()


# Observation models.


def run_daily_totals(store: LakeStore, observations: DataFrame, checkpoint: str, cap: int = CAP, once: bool = True) -> None:
    """Keep the capped daily totals current; each batch adds up only the days it changes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.apply_changes(store, batch, batch_id, cap)
        totals.publish(store, *STREAM_DAILY_TOTAL)

    _run(daily_job_stats(observations), "update", handle, checkpoint, once)


def run_growth(store: LakeStore, observations: DataFrame, checkpoint: str, cap: int = CAP, once: bool = True) -> None:
    """Keep the growth metrics current; each batch stores what it changes and reads the look-back days only."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        growth.apply_changes(store, batch, batch_id)
        store.materialize(*STREAM_GROWTH, growth.current_growth(store, cap))

    _run(daily_job_stats(observations), "update", handle, checkpoint, once)


# Security responses.


def run_enrichment(store: LakeStore, responses: DataFrame, checkpoint: str, once: bool = True) -> None:
    """Apply responses to sponsors as they land; each change is a new dimension version."""
    latest = securities.parsed_responses(responses).groupBy("lookup_key", "security_type").agg(
        securities.latest_response()
    )
    _run(latest, "update", lambda batch, batch_id: enrichment.apply_changes(store, batch, batch_id), checkpoint, once)


# Job pages.

LANDED_COUNTS = "landed_page_counts"  # parsed pages, partitioned by the run's UTC day
SEEN_RUNS = "seen_runs"  # per batch: each run stamp seen and its newest fetch
CLOSED_RUNS = "closed_runs"  # run stamps whose observations were appended


def _landed_counts(pages_df: DataFrame) -> DataFrame:
    usable = pages.is_usable_page()
    return pages.dealt_out(pages_df).select(
        "page_id",
        "linkedin_source_name",
        "run_ts",
        "fetched_at",
        usable.alias("usable"),
        F.when(usable, count_to_long(job_count_text(F.col("html")))).alias("num_jobs"),
    ).withColumn("run_day", utc_day(pages_df, "run_ts"))


def land_pages(store: LakeStore, batch: DataFrame) -> None:
    """Keep a batch of landed pages as parsed counts, and note the runs it touched."""
    _landed_counts(batch).hint("rebalance", "run_day").write.mode("append").partitionBy("run_day").parquet(f"{store.root}/{LANDED_COUNTS}")
    batch.groupBy("run_ts").agg(F.max("fetched_at").alias("newest_fetch")).write.mode("append").parquet(
        f"{store.root}/{SEEN_RUNS}"
    )


def close_runs(store: LakeStore, close_after: dt.timedelta, close_all: bool = False) -> None:
    """Append observations of every closed run not yet appended.

    A run is closed when the newest landed fetch is ``close_after`` past its
    stamp, or when ``close_all`` is set at the end of a collection.  Only the
    small run tables are read to decide; only the closing runs' day
    partitions of the parsed pages are read to build observations.
    """
    spark = store.spark
    seen_path, closed_path = f"{store.root}/{SEEN_RUNS}", f"{store.root}/{CLOSED_RUNS}"
    if not store.exists(seen_path):
        return
    seen = spark.read.parquet(seen_path)
    runs = seen.select("run_ts").distinct()
    if not close_all:
        newest = seen.agg(F.max("newest_fetch")).first()[0]
        runs = runs.where(F.col("run_ts") <= F.lit(newest - close_after))
    if store.exists(closed_path):
        runs = runs.join(spark.read.parquet(closed_path), "run_ts", "left_anti")
    runs = store.stage(runs)
    days = [day for (day,) in runs.select(utc_day(runs, "run_ts")).distinct().collect()]
    if not days:
        return
    landed = (
        spark.read.parquet(f"{store.root}/{LANDED_COUNTS}")
        .where(F.col("run_day").isin(days))
        .join(runs, "run_ts", "left_semi")
    )
    best = (
        landed.where(F.col("usable"))
        .groupBy("linkedin_source_name", "run_ts")
        .agg(F.max_by(F.struct("num_jobs"), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("linkedin_source_name", "run_ts", F.lit(True).alias("_landed"), F.col("_p.num_jobs").alias("num_jobs"))
    )
    observations = pages.observations_for_runs(sponsors.tracked_sponsors(store.sponsors()), runs, best)
    store.append_observations(store.stage(observations))
    runs.write.mode("append").parquet(closed_path)


def run_collection(
    store: LakeStore,
    pages_stream: DataFrame,
    checkpoint: str,
    close_after: dt.timedelta = dt.timedelta(hours=1),
    once: bool = True,
) -> None:
    """Parse all pages that have landed, then append the observations of each run that has closed.

    Runs close only after a pass over the backlog, since their pages may lie in any of its files.
    Unless ``once``, the stream then goes on and closes runs after each batch.  ``close_after`` must
    exceed the time a run's fetches and retries take.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        land_pages(store, batch)

    def land_and_close(batch: DataFrame, batch_id: int) -> None:
        land_pages(store, batch)
        close_runs(store, close_after)

    _run(pages_stream, "append", land, checkpoint, True)
    close_runs(store, close_after)
    if not once:
        _run(pages_stream, "append", land_and_close, checkpoint, False)


# Entry points over a folder of landed tables.


def stream_jobs_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations through the daily-total model; returns the published totals."""
    store = session_store(spark, "stream-totals")
    obs = read_stream(spark, data_dir, "job_counts", JOB_COUNTS_SCHEMA)
    run_daily_totals(store, obs, f"{store.root}/_checkpoints/totals")
    return totals.current_totals(store)


def stream_jobs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations through the growth model; returns the published metrics."""
    store = session_store(spark, "stream-growth", data_dir)
    obs = read_stream(spark, data_dir, "job_counts", JOB_COUNTS_SCHEMA)
    run_growth(store, obs, f"{store.root}/_checkpoints/growth")
    published = store.current_version_path("/".join(STREAM_GROWTH))
    return spark.read.parquet(published) if published else growth.current_growth(store)


def stream_enrich_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses onto the landed dimension; returns the final dimension version."""
    store = session_store(spark, "stream-enrich", data_dir)
    responses = read_stream(spark, data_dir, "security_responses", SECURITY_RESPONSES_SCHEMA)
    run_enrichment(store, responses, f"{store.root}/_checkpoints/enrich")
    return store.sponsors()


def stream_collect_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into observations, then close the remaining runs; returns the appended rows."""
    store = session_store(spark, "stream-collect", data_dir)
    landed = read_stream(spark, data_dir, "job_pages", JOB_PAGES_SCHEMA)
    run_collection(store, landed, f"{store.root}/_checkpoints/collect")
    close_runs(store, dt.timedelta(0), close_all=True)
    runs = spark.read.parquet(f"{store.root}/{CLOSED_RUNS}").withColumnRenamed("run_ts", "timestamp")
    return store.job_counts().join(runs, "timestamp", "left_semi").select(*JOB_COUNT_COLUMNS)

