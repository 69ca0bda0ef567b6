"""The published versions of the sponsor dimension: what was known when, and what each publish changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.operators.repair import STATES, repair_order, state_rank
from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import KEY, SPONSOR_COLUMNS

#: Seconds of the slots of time in which observations meet the versions: a week, so that a sponsor's
#: daily observations share a slot, and a slot holds few versions.
SLOT_SECONDS = 7 * 24 * 3600


def _slot(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (SLOT_SECONDS * 1_000_000)).alias("slot")


def point_in_time_observations(job_counts: DataFrame, versions: DataFrame) -> DataFrame:
    """Every observation with the sponsor row that was published last at its time.

    Where a version has several rows of a key, the furthest enriched one counts, then the smallest
    name and ticker.  Observations without such a row keep nulls.

    For each sponsor and week with observations, a short list is made of the row that was valid at
    its start and those published within it; an observation picks from that list.  So the join is on
    equal values, and a sponsor with very many observations is spread over its weeks.  The lists grow
    with the sponsors, so they are merged with the observations and not copied to every machine.
    """
    order = F.struct((-state_rank()).alias("_rank"), "nct_source_name", F.col("ticker").isNull().alias("_unlisted"), "ticker")
    published = versions.groupBy(KEY, "published_at").agg(F.min(order).alias("best"))
    state = F.element_at(F.array(*map(F.lit, STATES)), 1 - F.col("best._rank")).alias("state")
    published = published.select(KEY, _slot("published_at"), F.struct("published_at", "best.nct_source_name", "best.ticker", state).alias("row"))
    observed = job_counts.select(KEY, _slot("timestamp")).where(F.col(KEY).isNotNull()).distinct()
    both = published.unionByName(observed.withColumn("observed", F.lit(True)), allowMissingColumns=True)
    slots = both.groupBy(KEY, "slot").agg(F.array_sort(F.collect_list("row")).alias("rows"), F.max("observed").alias("observed"))
    earlier = Window.partitionBy(KEY).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.try_element_at("rows", F.lit(-1)), ignorenulls=True).over(earlier)
    known = slots.withColumn("before", before).where("observed").select(KEY, "slot", F.array_compact(F.concat(F.array("before"), "rows")).alias("rows"))
    matched = job_counts.withColumn("slot", _slot("timestamp")).join(staged(known, "known-sponsors").hint("merge"), [KEY, "slot"], "left")
    row = F.try_element_at(F.filter("rows", lambda r: r["published_at"] <= F.col("timestamp")), F.lit(-1))
    return matched.withColumn("row", row).select(*job_counts.columns, "row.published_at", "row.nct_source_name", "row.ticker", "row.state")


def sponsor_changes(versions: DataFrame) -> DataFrame:
    """What each version but the first added, removed or changed, by sponsor key and name.

    Each version is first reduced to one row per key and name, as repairs do.  Applied in order of
    ``published_at`` to the first reduced version, the changes give every later one.  A row is
    compared with its own neighbours in time, so the versions are shuffled once; only their stamps,
    one per version, are numbered in a single task.
    """
    in_order = Window.orderBy("published_at")
    stamps = versions.select("published_at").distinct().select(
        "published_at", F.row_number().over(in_order).alias("number"), F.lead("published_at").over(in_order).alias("next_at")
    )
    reduced = versions.groupBy("published_at", KEY, "nct_source_name").agg(F.min(repair_order()).alias("_best"))
    reduced = reduced.select("published_at", F.struct(*[F.col(f"_best.{c}.{c}").alias(c) for c in SPONSOR_COLUMNS]).alias("row"))
    own = Window.partitionBy(f"row.{KEY}", "row.nct_source_name").orderBy("number")
    rows = reduced.join(F.broadcast(stamps), "published_at").select(
        "*",
        F.lag(F.struct("number", "row")).over(own).alias("before"),
        F.lead("number").over(own).alias("next_number"),
    )
    values = [c for c in SPONSOR_COLUMNS if c not in (KEY, "nct_source_name")]
    old = F.when(F.col("before.number") == F.col("number") - 1, F.col("before.row"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.row.{c}")), F.lit(c)) for c in values]))
    nothing = F.array().cast("array<string>")

    def change(at: str, kind: str, columns: Column, row: Column) -> Column:
        return F.struct(F.col(at).alias("published_at"), F.lit(kind).alias("change"), columns.alias("changed_columns"), row.alias("new"))

    gone = F.struct(*[F.lit(None).cast(versions.schema[c].dataType).alias(c) if c in values else F.col(f"row.{c}").alias(c) for c in SPONSOR_COLUMNS])
    came = F.when(F.col("number") == 1, None).when(old.isNull(), change("published_at", "added", nothing, F.col("row"))).when(
        F.size(differing) > 0, change("published_at", "changed", differing, F.col("row"))
    )
    went = F.when(F.col("next_at").isNotNull() & ~F.col("next_number").eqNullSafe(F.col("number") + 1), change("next_at", "removed", nothing, gone))
    changes = rows.select(F.explode(F.array_compact(F.array(came, went))).alias("c"))
    return changes.select("c.published_at", f"c.new.{KEY}", "c.new.nct_source_name", "c.change", "c.changed_columns", *[f"c.new.{c}" for c in values])
