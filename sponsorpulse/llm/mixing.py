"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it.  Among all rates that
give every source its target number of words, entropy balancing picks those closest to one
(smallest Kullback-Leibler divergence, none above MAX_COPIES).  They are exponential in the
document's size, ``min(MAX_COPIES, exp(tilt * size))``; the tilt of each source solves a convex
dual problem, by Newton steps.  The steps read a histogram of sizes per source, never the
documents, and sources are solved side by side.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
NEWTON_STEPS = 60
#: Passes that move single copies to bring a source's words closer to its target.
REPAIRS = 4
#: Documents of one source and size that are ranked together.
RANKED = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source gives to the mix.

    The words of all sources are shared by weight; a share stops at max_copies times the source's
    size and the excess is shared among the others.  With sources in the order of the share at
    which they fill up, the final level is the largest level any prefix of full sources leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_copies))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        totals.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("fills_at", cap / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))
    )


def _tilt(sizes: Column, largest: Column, smallest: Column, total: Column, target: Column, max_copies: int) -> Column:
    """The tilt at which the rates of one source reach its target; Newton steps inside a shrinking bracket."""
    gain = F.log(target / total)
    reach = largest / smallest
    zero = F.lit(0.0)

    def words(tilt: Column) -> Column:
        """Words taken at a tilt, and their growth with it."""

        def add(acc: Column, b: Column) -> Column:
            share = b["size"] / largest
            rate = F.exp(tilt * share)
            mass = b["n"] * b["size"].cast("double")
            free = rate < max_copies
            return F.struct(
                (acc["taken"] + mass * F.when(free, rate).otherwise(F.lit(float(max_copies)))).alias("taken"),
                (acc["slope"] + F.when(free, mass * share * rate).otherwise(zero)).alias("slope"),
            )

        return F.aggregate(sizes, F.struct(zero.alias("taken"), zero.alias("slope")), add)

    def step(state: Column, _: Column) -> Column:
        def move(now: Column) -> Column:
            over = now["taken"] > target
            low = F.when(over, state["low"]).otherwise(state["tilt"])
            high = F.when(over, state["tilt"]).otherwise(state["high"])
            newton = state["tilt"] - F.try_divide(now["taken"] - target, now["slope"])
            inside = (newton >= low) & (newton <= high)
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"))

        return F.element_at(F.transform(F.array(words(state["tilt"])), move), 1)

    low = F.when(gain < 0, gain * reach).otherwise(zero)
    high = F.when(gain < 0, zero).otherwise(F.lit(math.log(max_copies)) * reach)
    start = F.struct(low.alias("low"), high.alias("high"), zero.alias("tilt"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]
    return F.when((total > 0) & (target > 0), solved).otherwise(zero)


def plan_copies(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, size, n, copies): copies to take of the n documents of each source and size.

    A source's list of distinct sizes is as long as its longest document at most, whatever the
    number of documents.
    """
    bins = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    per_source = bins.groupBy(F.col("source").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("size", "n"))).alias("bins"),
        F.max("size").cast("double").alias("largest"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).cast("double").alias("smallest"),
    )
    tilt = _tilt(F.col("bins"), F.col("largest"), F.col("smallest"), F.col("source_size").cast("double"), F.col("target"), max_copies)
    solved = per_source.join(targets, F.col("of").eqNullSafe(targets["source"])).select(
        "source", "source_size", "target", "largest", "bins", tilt.alias("tilt")
    )
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("largest")))).otherwise(1.0)
    source = Window.partitionBy("source")
    longest_first = source.orderBy(F.col("size").desc())
    plan = (
        solved.select("source", "source_size", "target", "largest", "tilt", F.inline("bins"))
        .withColumn("due", rate * F.col("n"))
        .withColumn("due_so_far", F.sum("due").over(longest_first))
        .withColumn("rounded", F.round("due_so_far").cast("long"))
        .withColumn("copies", F.col("rounded") - F.coalesce(F.lag("rounded").over(longest_first), F.lit(0)))
    )
    for _ in range(REPAIRS):
        lacking = F.col("lacking")
        room = F.when(lacking > 0, F.col("copies") < max_copies * F.col("n")).otherwise(F.col("copies") > 0)
        gap = F.abs(F.abs(lacking) - F.col("size"))
        plan = (
            plan.withColumn("lacking", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
            .withColumn("fit", F.when(room & (gap < F.abs(lacking)), F.struct(gap.alias("gap"), "size")))
            .withColumn("fit", F.min("fit").over(source))
            .withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("fit.size"), F.signum(lacking)).otherwise(0).cast("long"))
        )
    return plan.select("source", "source_size", "target", "size", "n", "copies")


def mix_rates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken and copies.

    Size is the number of words; a null text has none, and documents without words are taken once.
    Rows without a source form a source of their own, last in order.  Which of several documents
    of one size are taken once more is decided by a hash of their ids, so reruns agree.  Rows that
    repeat an id are separate documents.  An empty table gives an empty result.
    """
    sizes = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes"
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = staged(plan_copies(sizes, source_targets(totals, weights, max_copies), max_copies), "copies")
    same = sizes["source"].eqNullSafe(plan["source"]) & (sizes["size"] == plan["size"])
    group = Window.partitionBy("source", "size", "part")
    more = F.col("copies") % F.col("n")
    dither = F.pmod(F.xxhash64("source", "size", "part"), F.lit(1 << 20)) / (1 << 20)
    return (
        sizes.join(plan, same)
        .select("doc_id", plan["source"], plan["size"], "source_size", "target", "n", "copies")
        .withColumn("order", F.xxhash64("doc_id"))
        .withColumn("part", F.pmod(F.shiftright("order", 20), F.ceil(F.col("n") / RANKED)))
        .withColumn("rank", F.row_number().over(group.orderBy("order", "doc_id")))
        .withColumn("again", F.floor(more * F.count("*").over(group) / F.col("n") + dither))
        .withColumn("copies", F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= F.col("again")).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as many times as its rate was rounded to, with all its columns.

    Rows that repeat an id are taken equally often.
    """
    copies = mix_rates(docs, id_col, **options).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    taken = rows.join(copies, rows["row_id"].eqNullSafe(copies["id"]))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
