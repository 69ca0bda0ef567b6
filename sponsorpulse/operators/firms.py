"""Firms behind sponsors: which spellings are one company, and whether a security belongs to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse import CAP
from sponsorpulse.functions.growth import growth_ratio
from sponsorpulse.functions.names import name_lookup_key
from sponsorpulse.operators.components import components
from sponsorpulse.operators.metrics import MONTH_DAYS
from sponsorpulse.operators.observations import with_day
from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import KEY


def same_firm_sponsors(sponsors: DataFrame) -> DataFrame:
    """(figi_primary_key, firm_key, num_sponsors) of every sponsor key.

    Sponsors are one firm if they share a share class or the first two words of their names in any
    case, directly or through others.  ``firm_key`` is the smallest key of the firm.

    Each sponsor is linked to the smallest key that has the same name or share class, so a name that
    very many sponsors share makes one link for each of them.
    """
    mark = lambda of, value: F.struct(F.lit(of).alias("of"), value.alias("value"))
    marks = F.array(mark("share class", F.col("share_class")), mark("name", F.lower(name_lookup_key(F.col("nct_source_name")))))
    marked = sponsors.where(F.col(KEY).isNotNull()).select(KEY, F.explode(marks).alias("mark")).distinct()
    marked = staged(marked.where("mark.value <> ''").select(KEY, "mark.of", "mark.value"), "marks")
    first = staged(marked.groupBy("of", "value").agg(F.min(KEY).alias("b"), F.count("*").alias("n")).where("n > 1"), "first-keys")
    named = components(marked.join(first, ["of", "value"]).select(F.col(KEY).alias("a"), "b"))
    keys = sponsors.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    firms = staged(keys.join(named, F.col(KEY) == F.col("id"), "left").select(KEY, F.coalesce("component", KEY).alias("firm_key")), "firms")
    sizes = firms.groupBy("firm_key").agg(F.count("*").alias("num_sponsors"))
    return firms.join(sizes, "firm_key").select(KEY, "firm_key", "num_sponsors")


def name_words(name: Column) -> Column:
    """The distinct words of a name: runs of letters and digits, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower))


def word_weights(names: DataFrame) -> DataFrame:
    """(word, n, weight) for the words of ``name``, held by ``n`` rows; a rare word weighs more than a common one."""
    total = names.agg(F.count("*")).scalar()
    holders = names.select(F.explode(name_words(F.col("name"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return holders.select("word", "n", F.log((total + 2) / (F.col("n") + 1)).alias("weight"))


def check_security_matches(sponsors: DataFrame) -> DataFrame:
    """How well the name of each matched sponsor agrees with the name of its security, from 0 to 1.

    ``similarity`` is the weight of the words in both names, relative to that of the words in
    either; words weigh by how few of all names hold them, so "Inc" hardly counts.
    """
    names = sponsors.select(F.explode(F.array("nct_source_name", "figi_source_name")).alias("name")).where("name IS NOT NULL").distinct()
    weights = staged(word_weights(staged(names, "names")), "word-weights")
    pair = [KEY, "nct_source_name", "figi_source_name"]
    matched = sponsors.where("end_date IS NULL AND linkedin_source_name IS NOT NULL AND figi_source_name IS NOT NULL").select(*pair).distinct()
    ours, theirs = name_words(F.col("nct_source_name")), name_words(F.col("figi_source_name"))
    both = matched.withColumns({"_ours": ours, "_theirs": theirs})
    words = both.withColumn("word", F.explode_outer(F.array_union("_ours", "_theirs")))
    shared = F.array_contains("_ours", F.col("word")) & F.array_contains("_theirs", F.col("word"))
    scored = words.select(*pair, "word", shared.alias("_shared")).join(weights, "word", "left")
    similarity = F.try_divide(F.sum(F.when(F.col("_shared"), F.col("weight")).otherwise(0.0)), F.sum("weight"))
    return scored.groupBy(*pair).agg(F.coalesce(similarity, F.lit(0.0)).alias("similarity"))


def firm_dossiers(sponsors: DataFrame, late_stage_studies: DataFrame, job_counts: DataFrame, anchor: dt.date | None, as_of: dt.date, cap: int = CAP) -> DataFrame:
    """One row per listed firm: its spellings, tickers, late-stage studies, next completion and hiring.

    ``anchor`` is the newest day with an observation of a sponsor.  Spellings of a firm find the same
    jobs, so its count on a day is the largest of theirs.  Growth is relative to the mean of the
    month before; a count at ``cap`` tells nothing about it.
    """
    firms = staged(same_firm_sponsors(sponsors).select(KEY, "firm_key"), "firm-keys")
    members = sponsors.select(KEY, "nct_source_name", "ticker").distinct().join(firms, KEY)
    listed = members.groupBy("firm_key").agg(
        F.array_sort(F.collect_set("nct_source_name")).alias("names"), F.array_sort(F.collect_set("ticker")).alias("tickers")
    ).where(F.size("tickers") > 0)
    listed = staged(listed, "listed-firms")
    done = F.col("primary_completion_date")
    per_name = late_stage_studies.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("n"), F.min(F.when(done > F.lit(as_of), done)).alias("next"))
    studies = listed.select("firm_key", F.explode("names").alias("name")).join(per_name, "name").groupBy("firm_key").agg(
        F.sum("n").alias("num_studies"), F.min("next").alias("next_completion")
    )
    day, last = F.col("day"), F.lit(anchor).cast("date")
    recent = with_day(job_counts.select(KEY, "num_jobs", "timestamp")).where(day.between(F.date_sub(last, MONTH_DAYS), last))
    daily = recent.groupBy(KEY, "day").agg(F.max("num_jobs").alias("num_jobs")).join(firms, KEY).groupBy("firm_key", "day").agg(F.max("num_jobs").alias("level"))
    hiring = daily.groupBy("firm_key").agg(F.max(F.when(day == last, F.col("level"))).alias("num_jobs"), F.avg(F.when(day < last, F.col("level"))).alias("_month"))
    growth = F.when(F.col("num_jobs") < cap, growth_ratio(F.col("num_jobs"), F.col("_month")))
    return listed.join(studies, "firm_key", "left").join(hiring, "firm_key", "left").select(
        "firm_key", "names", "tickers", F.coalesce("num_studies", F.lit(0)).cast("long").alias("num_studies"), "next_completion", "num_jobs", growth.alias("monthly_growth")
    )
