"""Competing trials: for each trial the most similar ones of other firms, by the words of their titles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sponsorpulse.functions.names import name_lookup_key
from sponsorpulse.operators.firms import name_words, word_weights
from sponsorpulse.operators.sponsors import INDUSTRY_CLASS, LATE_STAGE_PHASES, REDACTED_SPONSOR
from sponsorpulse.sources.staging import staged

#: Titles per block; where more titles share a word, every two blocks of them are compared by one task.
BLOCK = 16384
#: Titles compared at once to find out how similar a title's best ones are at least; words of fewer titles are looked up together.
NEAR = 1024
#: Titles compared with a block at a time, which bounds a task's memory.
ROWS = 128
#: Words in at least this share of a block's titles are compared by matrix product, others by lookup.
COMMON = 1 / 16


def _weight(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def _first(rows: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group; Spark cuts groups down before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _titles(studies: DataFrame) -> DataFrame:
    """Late-stage industry trials with the words that their title shares with others.

    ``words`` run from the rarest to the most common.  Words of one title alone only add to its
    weight, and all weigh the same, so trials with equal ``form`` are equally similar to any other.
    """
    key = F.lower(name_lookup_key(F.col("source")))
    trials = studies.where(
        F.col("phase").isin(*LATE_STAGE_PHASES)
        & (F.col("source_class") == INDUSTRY_CLASS)
        & (F.col("source") != REDACTED_SPONSOR)
        & F.col("brief_title").isNotNull()
    ).select("nct_id", "source", F.when(key != "", key).otherwise(F.col("source")).alias("firm"), "brief_title")
    trials = staged(trials, "late-stage-trials")
    weights = staged(word_weights(trials.select(F.col("brief_title").alias("name"))), "title-words")
    held = trials.select("nct_id", "source", "firm", F.explode(name_words(F.col("brief_title"))).alias("word")).join(weights, "word")
    alone = F.col("n") == 1
    titles = held.groupBy("nct_id", "source", "firm").agg(
        F.array_sort(F.collect_list(F.when(~alone, F.struct("n", "word", "weight")))).alias("words"),
        F.count_if(alone).alias("_alone"),
        F.coalesce(F.max(F.when(alone, F.col("weight"))), F.lit(0.0)).alias("_each"),
    )
    return titles.where(F.size("words") > 0).select(
        "nct_id", "source", "firm", "words",
        (_weight(F.col("words")) + F.col("_alone") * F.col("_each")).alias("total"),
        F.concat_ws(" ", F.col("_alone").cast("string"), F.col("words.word")).alias("form"),
    )


def _flat_words(rows: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For every word of every title: the title's row, the word and its weight."""
    lists = rows["words"].combine_chunks()
    words = lists.flatten()
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return owner, words.field("word"), words.field("weight").to_numpy(zero_copy_only=False)


def closest(ours: pa.Table, theirs: pa.Table, n: int) -> pa.Table:
    """(title, other, similarity): for each of our titles the ``n`` most similar ones of theirs, of other firms.

    Ties go to the smaller title id; what is less similar than our title's ``least`` is left out.
    Sums of shared weights are built for some of our titles and all of theirs at once; a title's best
    lie in the stretches of theirs with the highest maxima.
    """
    theirs = theirs.sort_by("title")
    (owner, word, weight), (holder, held, _) = _flat_words(ours), _flat_words(theirs)
    codes = pa.concat_arrays([word, held]).dictionary_encode().indices.to_numpy()
    word, held = codes[: len(word)], codes[len(word) :]
    count = np.bincount(held, minlength=codes.max(initial=-1) + 1)
    common = np.cumsum(dense := count >= max(1, COMMON * len(theirs))) - 1
    has = np.zeros((common.max(initial=-1) + 1, len(theirs)))
    has[common[held[dense[held]]], holder[dense[held]]] = 1
    postings, start = holder[np.argsort(held, kind="stable")], np.cumsum(count) - count
    firms = pa.concat_arrays([x["firm"].combine_chunks() for x in (ours, theirs)]).dictionary_encode().indices.to_numpy()
    our_firm, their_firm = firms[: len(ours)], firms[len(ours) :]
    our_total, their_total = (x["total"].to_numpy() for x in (ours, theirs))
    floor = np.maximum(ours["least"].to_numpy() * 1e6 - 1, 1e-9)
    stretches = np.unique(np.linspace(0, len(theirs), 129).astype(int)[:-1])
    later = np.arange(len(theirs)) / (len(theirs) + 1)
    found = []
    for at in range(0, len(ours) if len(theirs) else 0, ROWS):
        to = min(at + ROWS, len(ours))
        a, b = np.searchsorted(owner, [at, to])
        row, code, heavy = owner[a:b] - at, word[a:b], weight[a:b]
        mine = np.zeros((to - at, len(has)))
        mine[row[dense[code]], common[code[dense[code]]]] = heavy[dense[code]]
        shared = mine @ has
        row, heavy, code = (x[~dense[code]] for x in (row, heavy, code))
        times = count[code]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        np.add.at(shared.reshape(-1), np.repeat(row * len(theirs), times) + postings[np.repeat(start[code], times) + within], np.repeat(heavy, times))
        # In millionths, less a fraction that grows with the id, so that no two are equal.
        score = shared / (our_total[at:to, None] + their_total - shared)
        score *= 1e6
        score += 0.5
        np.floor(score, out=score)
        score -= later
        score[our_firm[at:to, None] == their_firm] = 0
        best = np.maximum.reduceat(score, stretches, axis=1)
        least = np.partition(best, -n, axis=1)[:, -n] if len(stretches) > n else np.zeros(to - at)
        i, j = np.nonzero(score >= np.maximum(least, floor[at:to])[:, None])
        value = score[i, j]
        order = np.lexsort((-value, i))
        i, j, value = i[order], j[order], value[order]
        top = np.arange(len(i)) - np.searchsorted(i, i) < n
        found.append((i[top] + at, j[top], np.ceil(value[top]) / 1e6))
    i, j, similarity = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.table({"title": ours["title"].take(pa.array(i)), "other": theirs["title"].take(pa.array(j)), "similarity": similarity})


def _with_least(titles: DataFrame, n: int, blocks: int) -> DataFrame:
    """Titles with ``least``: so similar is the ``n``-th best of some other titles, or 0 if there are fewer.

    Each title is compared with those next to it when titles are sorted by their words, common ones first.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema)
        ends = np.linspace(0, len(rows), -(-len(rows) // NEAR) + 1).astype(int)
        for at, to in zip(ends[:-1], ends[1:]):
            some = rows.slice(at, to - at)
            best = closest(some, some, n).group_by("title").aggregate([("similarity", "min"), ("similarity", "count")])
            best = best.filter(pc.equal(best["similarity_count"], n))
            least = best["similarity_min"].take(pc.index_in(some["title"], best["title"])).fill_null(0.0)
            yield from some.set_column(some.schema.get_field_index("least"), "least", least).to_batches()

    titles = titles.withColumn("least", F.lit(0.0))
    schema = to_arrow_schema(titles.schema)
    ordered = titles.withColumn("_text", F.concat_ws(" ", F.reverse("words.word")))
    ordered = ordered.repartitionByRange(blocks, "_text", "title").sortWithinPartitions("_text", "title")
    return ordered.select(*titles.columns).mapInArrow(compare, titles.schema)


def _meetings(titles: DataFrame, groups: int, tasks: int) -> DataFrame:
    """(title, group, asks, blocks): the groups in which titles meet all others that can be among their best.

    Of the words that two titles share, the rarest decides: what they share weighs no more than that
    word and the more common ones of either title.  So a title asks for others only under words that,
    with the more common ones, weigh enough for a similarity of ``least``.  ``reach`` is the total
    weight up to which another title can be that similar.
    """
    rest = F.aggregate(F.slice("words", F.col("_at") + 1, F.size("words")), F.lit(0.0), lambda total, w: total + w["weight"])
    least = F.col("least") - 1e-6  # similarities are rounded
    reach = F.when(least > 0, rest * (1 + least) / least - F.col("total")).otherwise(float("inf"))
    held = titles.select("title", "total", "least", "words", F.posexplode("words").alias("_at", "_word"))
    held = held.select("title", "total", F.xxhash64("_word.word").alias("word"), F.col("_word.n").alias("n"), reach.alias("reach"))
    spans = held.groupBy("word").agg(F.min("total").alias("lightest"), F.max("reach").alias("furthest"))
    asks = F.col("reach") >= F.col("lightest")
    rare = F.col("n") <= NEAR
    # Rows of words are short and compress well: merged by their size in a shuffle, too many would be sorted at once.
    met = held.repartition(tasks, "word").join(spans, "word").where(asks | (F.col("total") <= F.col("furthest"))).select(
        "title",
        F.when(rare, F.pmod("word", F.lit(groups))).otherwise(F.col("word")).alias("group"),
        asks.alias("asks"),
        F.when(rare, 1).otherwise(F.ceil(F.col("n") / BLOCK)).cast("int").alias("blocks"),
    )
    return met.repartition(tasks, "title").groupBy("title", "group").agg(F.max("asks").alias("asks"), F.max("blocks").alias("blocks"))


def _compared(rows: pa.Table, n: int) -> pa.Table:
    """The best of the titles that ask, for one or two blocks of a group; two blocks are compared with each other."""
    a, b = rows["a"][0], rows["b"][0]
    first, second = (rows.filter(pc.equal(rows["own"], block)) for block in (a, b))
    sides = [(first, second), (second, first)][: 1 if a == b else 2]
    return pa.concat_tables(closest(ours.filter(ours["asks"]), theirs, n) for ours, theirs in sides)


def competing_trials(studies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most similar late-stage industry trials of other firms for each such trial, best first.

    Similarity is the weight of the words in both titles relative to that of the words in either;
    rare words weigh more.  Ties go to the smaller id.  Sources with the same first two words are one
    firm.  A firm's trials whose titles differ only in words that no other title has are compared as
    one title, named by its smallest id, so a title used very often costs no more than a rare one.

    The result is exact.  A first comparison with a fixed number of titles tells how similar the best
    ones are at least; then a title meets only those with which it shares a word rare enough for that.
    Where very many titles share such a word, they meet block by block, so no task holds more than two blocks.
    """
    trials = staged(_titles(studies), "trial-titles")
    same = Window.partitionBy("form", "firm")
    trials = staged(trials.withColumn("title", F.min("nct_id").over(same)), "titled-trials")
    titles = trials.where(F.col("nct_id") == F.col("title")).select("title", "firm", "words", "total")
    # Comparing is much work for few bytes, so the groups are spread over a fixed number of tasks.
    tasks = int(studies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count, ids, doubled = titles.agg(
        F.count("*"), F.countDistinct("title"), F.count_if(F.size("words") > F.size(F.array_distinct("words")))
    ).first()
    blocks = max(-(-count // BLOCK), 1)
    once = count == ids and not doubled
    if once:
        titles = staged(_with_least(titles, n, blocks), "titles-with-least")
        dealt = titles.join(_meetings(titles, -(-count // NEAR) * 2 + 1, tasks), "title")
    else:  # a repeated trial id makes words count several times, so no weight bounds a similarity
        titles = titles.withColumn("least", F.lit(0.0))
        dealt = titles.withColumns({"group": F.lit(0), "asks": F.lit(True), "blocks": F.lit(blocks)})
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("title"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"), "own", "asks", *titles.columns)
    groups = dealt.repartition(tasks, "group", "a", "b").groupBy("group", "a", "b")
    near = staged(groups.applyInArrow(lambda rows: _compared(rows, n), "title string, other string, similarity double"), "near-titles")
    if once:  # titles that share several words can meet more than once
        near = near.groupBy("title", "other").agg(F.max("similarity").alias("similarity"))
    near = _first(near, ["title"], [F.col("similarity").desc(), F.col("other")], n)

    members = _first(trials.select(F.col("title").alias("other"), "nct_id", "source"), ["other"], [F.col("nct_id")], n)
    rivals = near.join(members.select("other", F.col("nct_id").alias("competitor_nct_id"), F.col("source").alias("competitor_source")), "other")
    place = F.row_number().over(Window.partitionBy("title").orderBy(F.col("similarity").desc(), "competitor_nct_id"))
    ranked = staged(rivals.withColumn("rank", place).where(F.col("rank") <= n), "rivals")
    return trials.select("nct_id", "title").join(ranked, "title").select("nct_id", "rank", "competitor_nct_id", "competitor_source", "similarity")
