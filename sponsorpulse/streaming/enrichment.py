"""Security responses applied to sponsors as they land, by change.

The stream hands on the lookup keys whose latest answer a batch changed.  Only sponsors searched
under those keys, and those still pending, are decided again; all other rows of the dimension stay
as they are, whoever wrote them.

Either side of a join here can grow with the dimension, and keys compress well, so that Spark takes
them for small.  Joins are therefore merged: a broadcast would pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.functions.names import name_lookup_key
from sponsorpulse.operators import securities, sponsors
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import KEY

ANSWERS = "stream_security_answers"  # latest answer per lookup key and type, as batches left it
UNDECIDED = "enrichment_pending"  # sponsors that streamed responses decide, in their pending form


def _undecided(store: LakeStore, dim: DataFrame) -> DataFrame:
    """The rows of the dimension that responses decide, as they were while pending.

    They are kept as a table, so that a later response can revise a decision.  Rows whose key
    has left the dimension are forgotten.  The table is written anew only when its rows change.
    """
    pending = dim.where(sponsors.is_pending() & F.col(KEY).isNotNull())
    known = store.current_version_path(UNDECIDED)
    if known is not None:
        held = store.spark.read.schema(dim.schema).parquet(known)
        present = dim.select(KEY).distinct().hint("merge")
        left = held.join(present, KEY, "left_semi").select(*dim.columns)
        new = pending.join(left.select(KEY).distinct().hint("merge"), KEY, "left_anti").select(*dim.columns)
        if new.isEmpty() and held.join(present, KEY, "left_anti").isEmpty():
            return held
        pending = left.unionByName(new)
    return store.spark.read.schema(dim.schema).parquet(store.publish_version(UNDECIDED, pending))


def apply_changes(store: LakeStore, changed: DataFrame, batch_id: int) -> None:
    """Apply the answers that a batch changed; a new dimension version is published if any row differs.

    ``changed`` holds ``securities.latest_response`` per lookup key and security type.  The order in
    which responses land doesn't matter, and a repeated batch changes nothing.  The dimension's rows
    have keys; one without stays as it is.
    """
    path = f"{store.root}/{ANSWERS}"
    changed = store.stage(changed.withColumn("batch", F.lit(batch_id).cast("long")))
    changed.write.mode("append").parquet(path)
    dim = store.sponsors()
    undecided = _undecided(store, dim).withColumn("lookup_key", name_lookup_key(F.col("nct_source_name")))
    revisited = undecided.join(changed.select("lookup_key").distinct().hint("merge"), "lookup_key", "left_semi").select(KEY)
    keys = store.stage(revisited.union(dim.where(sponsors.is_pending()).select(KEY)).where(F.col(KEY).isNotNull()).distinct()).hint("merge")
    before = undecided.join(keys, KEY, "left_semi")

    answers = store.spark.read.schema(changed.schema).parquet(path)
    answers = answers.join(before.select("lookup_key").distinct().hint("merge"), "lookup_key", "left_semi")
    latest = answers.groupBy("lookup_key", "security_type").agg(F.max_by("_r", "batch").alias("_r"))
    choices = securities.choose_security(securities.flatten_latest(latest))
    revised = store.stage(securities.apply_choices(before.select(*dim.columns), choices))

    present = dim.join(keys, KEY, "left_semi").select(*dim.columns)
    differing = revised.exceptAll(present)
    if differing.isEmpty() and present.exceptAll(revised).isEmpty():
        return
    store.archive(differing, "figi", "figi_update", dt.datetime.now(dt.timezone.utc))
    store.publish_sponsors(dim.join(keys, KEY, "left_anti").select(*dim.columns).unionByName(revised))
