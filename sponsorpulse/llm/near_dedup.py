"""Near duplicates: weighted MinHash signatures by throwing darts, banded joins and exact checks.

A document is a bag of word shingles, where a shingle that occurs n times has weight n.  Darts are
thrown at the region of each shingle, as wide as its weight, at times and places that depend on the
shingle alone.  Each dart hits a coordinate of the signature and the earliest one there stays, so
two documents agree in a coordinate with the probability of their weighted Jaccard similarity.  A
document receives about the same number of darts whatever its length.

Documents that agree in a whole band of coordinates are candidates; those whose similarity, counted
over all shingles, reaches the threshold are linked, and linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.llm.blocks import mix64, text_blocks
from sponsorpulse.operators.components import components
from sponsorpulse.sources.staging import staged

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Two documents of similarity 0.8 share no band with probability 0.00005.
BANDS = 25
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Buckets of so many documents are compared in full.
SMALL_BUCKET = 8
#: Shingles of the texts that a task compares at once come in two parts of about this many each ...
PART_SHINGLES = 1 << 16
#: ... where a shorter text counts as one of so many, which bounds the number of pairs.
LEAST_SHINGLES = 128
#: Shingles that are looked up in all texts of two parts at a time.
COLUMNS = 4096
#: Darts per coordinate.  One in exp(DARTS) coordinates stays without.
DARTS = np.log(COORDINATES) + 3



def _factor(place: np.ndarray) -> np.ndarray:
    """An odd number for each place, by which what stands there is multiplied before it is added to a hash."""
    return mix64(place.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


_FACTORS = _factor(np.arange(64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the words of each text, in lower case."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(t + "\n" for t in lowered).encode("utf-32-le", "replace"), np.uint32)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    factors = _FACTORS[np.minimum(place, 63)]
    far = np.flatnonzero(place > 63)
    factors[far] = _factor(place[far])
    values = np.where(inside, (codes + np.uint64(1)) * factors, np.uint64(0))
    hashes = mix64(np.add.reduceat(values, starts))
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def numbered_shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each shingle and each of its occurrences; fewer words than a shingle has make one."""
    if not len(words):
        return words
    words = np.pad(words, (0, max(0, SHINGLE_WORDS - len(words))))
    n = len(words) - SHINGLE_WORDS + 1
    hashes = np.sort(mix64(sum(words[i : i + n] * _FACTORS[i] for i in range(SHINGLE_WORDS))))
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1]), np.arange(n), 0))
    return mix64(hashes + (np.arange(n) - first).astype(np.uint64) * _STEP)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate; 0 where none fell in time."""
    out = np.zeros(COORDINATES, np.uint64)
    if not len(shingles):
        return out
    until = DARTS * COORDINATES / len(shingles)
    at_once = int(np.ceil(until))
    times, darts = [], []
    waiting, now, thrown = shingles, np.zeros(len(shingles)), 0
    while len(waiting):
        throws = mix64(waiting[:, None] + _STEP * np.arange(thrown + 1, thrown + at_once + 1, dtype=np.uint64))
        pauses = -np.log1p((throws >> np.uint64(11)) * -(2.0**-53))
        when = now[:, None] + np.cumsum(pauses, axis=1)
        early = when <= until
        times.append(when[early])
        darts.append(throws[early])
        going = early[:, -1]
        waiting, now, thrown = waiting[going], when[going, -1], thrown + at_once
    late_first = np.argsort(np.concatenate(times))[::-1]
    hits = mix64(np.concatenate(darts)[late_first] + _STEP)
    out[(hits % np.uint64(COORDINATES)).astype(np.int64)] = hits
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature; equal keys mean equal coordinates in the same band."""
    rows = signature(shingles).reshape(BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS]
    return mix64(rows.sum(axis=1, dtype=np.uint64) + _FACTORS[:BANDS])


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, key, words, bands): a hash of the sequence of words, and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            words = word_hashes(texts)
            whole = [int(mix64(np.cumsum(w[::-1] * _FACTORS[0], dtype=np.uint64)).sum(dtype=np.uint64)) for w in words]
            bands = np.concatenate([band_keys(numbered_shingles(w)) for w in words]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * BANDS, pa.int32()), pa.array(bands))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("key"), pa.array(np.array(whole, np.uint64).view(np.int64)), lists],
                names=["doc_id", "key", "words", "bands"],
            )

    return docs.mapInArrow(run, "doc_id long, key long, words long, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """(key, shingles): hashes of all numbered shingles of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            found = [(numbered_shingles(w) >> np.uint64(32)).astype(np.uint32).view(np.int32) for w in word_hashes(texts)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([block.column("key"), lists], names=["key", "shingles"])

    return docs.mapInArrow(run, "key long, shingles array<int>")


def _similar(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The (a, b) pairs whose documents share enough of their shingles."""
    a, b = (sets.select(F.col("key").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    alike = common >= min_similarity * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(b, "b").join(a, "a").where(alike).select("a", "b")


def _centres(large: DataFrame) -> DataFrame:
    """(bucket, centre): the document of each bucket whose own buckets are the fullest.

    The text that most others derive from shares more bands with them than they do with each
    other, so it is the one to which most of a large group can be linked.
    """
    fullness = large.groupBy(F.col("key").alias("id")).agg(F.sum("n").alias("full"))
    centre = F.max(F.struct("full", "id"))["id"].alias("centre")
    return large.join(fullness, large["key"] == fullness["id"]).groupBy("bucket").agg(centre)


def spanning_links(shingles: np.ndarray, sizes: np.ndarray, classes: np.ndarray, min_similarity: float) -> np.ndarray:
    """Pairs of classes, enough to connect all that similar texts connect; every two texts are compared.

    ``shingles`` has those of all texts one after the other, ``sizes`` how many each text has.
    The shingles that two texts share are counted for all pairs at once, as a product of matrices.
    """
    n = len(sizes)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = seen > 1
    row, column = np.repeat(np.arange(n), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        now = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((n, COLUMNS), np.float32)
        has[row[now], column[now] - start] = 1
        common += has @ has.T
    common = common.astype(np.float64)
    near = (common >= min_similarity * (sizes[:, None] + sizes - common)) | (classes[:, None] == classes)
    links, left = [], np.ones(n, bool)
    for start in range(n):
        todo = [start] if left[start] else []
        left[start] = False
        while todo:
            at = todo.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            links += [(classes[at], classes[x]) for x in found if classes[x] != classes[at]]
            todo += found.tolist()
    return np.array(links, np.int64).reshape(-1, 2)


def _links_between(large: DataFrame, classes: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b) links that connect all classes with similar texts in a common bucket.

    A bucket is dealt into parts, those of its main class apart from the rest, and every two parts
    meet in a task, except two of the main class.  So what is left to compare in a group that is
    already one class are its few other texts with all.
    """
    weight = F.greatest(F.size("shingles"), F.lit(LEAST_SHINGLES)).cast("long").alias("weight")
    named = staged(large.select("bucket", "key").join(classes, "key").join(sets.select("key", weight), "key"), "named")
    held = named.groupBy("bucket", "of").agg(F.sum("weight").alias("held"))
    buckets = held.groupBy("bucket").agg(F.max(F.struct("held", "of")).alias("main"), F.sum("held").alias("all")).where("all > main.held")
    n_rest = F.ceil((F.col("all") - F.col("main.held")) / PART_SHINGLES)
    n_main = F.ceil(F.col("main.held") / PART_SHINGLES)
    buckets = buckets.select("bucket", F.col("main.of").alias("main"), n_rest.alias("n_rest"), n_main.alias("n_main"))
    in_main, draw = F.col("of") == F.col("main"), F.xxhash64("key")
    part = F.when(in_main, F.col("n_rest") + F.pmod(draw, "n_main")).otherwise(F.pmod(draw, "n_rest"))
    meets = F.sequence(F.lit(0).cast("long"), F.col("n_rest") - 1 + F.when(in_main, 0).otherwise(F.col("n_main")))
    dealt = named.join(buckets, "bucket").select("bucket", "key", "of", part.alias("part"), F.explode(meets).alias("other")).where("part <> other")
    dealt = dealt.select("bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "key", "of")

    def run(texts: pa.Table) -> pa.Table:
        lists = texts.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        links = spanning_links(lists.flatten().to_numpy(), sizes, texts.column("of").to_numpy(), min_similarity)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return dealt.join(sets, "key").select("bucket", "one", "two", "of", "shingles").groupBy("bucket", "one", "two").applyInArrow(run, "a long, b long")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The (key, of) classes after joining those that (a, b) links connect."""
    joined = classes.join(components(links), F.col("of") == F.col("id"), "left")
    return staged(joined.select("key", F.coalesce("component", "of").alias("of")), "classes")


def _classes(docs: DataFrame, distinct_texts: DataFrame, min_similarity: float) -> DataFrame:
    """(id, component) of all distinct texts that share a bucket with another.

    In a small bucket every two documents are compared, in a larger one first every document with
    the central one, which makes one class of most of a group that derives from one text.  Then
    all documents of a larger bucket that are still in different classes are compared.
    """
    banded = distinct_texts.select("key", F.explode("bands").alias("bucket"))
    # From a table, so that adaptive execution can split the members of a huge bucket.
    buckets = staged(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    members = staged(banded.join(buckets, "bucket"), "buckets")
    ids = members.select("key").distinct()
    sets = staged(_shingle_sets(docs.join(ids.hint("merge"), "key", "left_semi")).dropDuplicates(["key"]), "shingles")
    small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
    every = small.select("bucket", F.col("key").alias("a")).join(small.select("bucket", F.col("key").alias("b")), "bucket").where("a < b")
    star = large.join(_centres(large), "bucket").where("key <> centre")
    star = star.select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b"))
    links = _similar(every.select("a", "b").union(star).distinct(), sets, min_similarity)
    classes = _merged(ids.withColumn("of", F.col("key")), links)
    classes = _merged(classes, _links_between(large, classes, sets, min_similarity))
    return classes.select(F.col("key").alias("id"), F.col("of").alias("component"))


def _row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that have no id or repeat one; only rows with the same id and text share a key."""
    return F.xxhash64(doc_id.isNull(), doc_id, text.isNull(), text)


def _kept_keys(docs: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key, words) of each row, and (words, class_id, kept_key) of each distinct text."""
    docs = docs.withColumn("key", _row_key(F.col("doc_id"), F.col("text")))
    sketches = staged(_sketches(docs), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "bands")).alias("first")
    texts = staged(sketches.groupBy("words").agg(first).select("words", "first.*"), "texts")
    classes = _classes(docs, texts, min_similarity)
    named = texts.join(classes, texts["key"] == classes["id"], "left").withColumn("class", F.coalesce("component", "key"))
    named = staged(named.select("words", "class", "nameless", "doc_id", "key"), "named")
    kept = named.groupBy("class").agg(F.min(F.struct("nameless", "doc_id", "key")).alias("kept"))
    kept = named.join(kept, "class").select("words", F.col("kept.doc_id").alias("class_id"), F.col("kept.key").alias("kept_key"))
    return sketches.select("doc_id", "key", "words"), kept


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Per document: doc_id, class_id (the smallest id of its class) and kept, true for that document.

    Documents with the same words are one text from the start, so thousands of copies are compared
    once.  Texts shorter than a shingle are compared as a whole; null and blank texts are copies of
    each other.  An empty table gives an empty result.

    A document without an id is one like any other, but is kept only if no document of its class
    has an id; the class_id is then null.  Rows that repeat an id with different texts are different
    documents.  Rows that repeat both are one document, so kept is the same for all of them.

    All texts that share a band are compared, unless they are in one class already.  In a large
    group of texts that are just not similar enough, that takes time with the square of its size.
    """
    rows, kept = _kept_keys(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), min_similarity)
    return rows.join(kept, "words").select("doc_id", "class_id", (F.col("key") == F.col("kept_key")).alias("kept"))


def drop_near_copies(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents, all columns, with one document of each class; see find_near_copies for which."""
    _, kept = _kept_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_similarity)
    rows = docs.select(F.struct("*").alias("row"), _row_key(F.col("doc_id").cast("long"), F.col("text")).alias("row_key"))
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))
    return rows.join(kept, rows["row_key"] == kept["kept_key"], "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("row.*")
