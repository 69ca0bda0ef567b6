"""Document fingerprints by Order MinHash: likeness that follows edit distance.

Repeated k-mers of a text are numbered, so that counts matter.  Each slot of the fingerprint picks
its TUPLE smallest numbered k-mers by hash and hashes them in the order in which the text has
them.  Two texts agree in a slot only if they share these k-mers in the same order, so moving
passages lowers the likeness, which a plain MinHash would not see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorpulse.functions.html import once
from sponsorpulse.llm.blocks import code_points, mix64, text_blocks

K = 5
TUPLE = 2
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
#: K-mers that are looked at first, per slot; more only where a slot has found fewer than TUPLE.
FIRST_LOOK = 12
PLACE_BITS = np.uint64(24)

_FACTORS = mix64(np.arange(1, K + 1, dtype=np.uint64)) | np.uint64(1)


def fingerprint(text: str) -> np.ndarray:
    """SLOTS numbers of 16 bits; 0 marks a slot without k-mers.  An empty text has only such slots."""
    codes = code_points(text).astype(np.uint64)
    out = np.zeros(SLOTS, np.uint16)
    if not len(codes):
        return out
    codes = np.pad(codes, (0, max(0, K - len(codes))))
    n = len(codes) - K + 1
    kmers = codes[:n] * _FACTORS[0]
    for i in range(1, K):
        kmers = kmers + codes[i : i + n] * _FACTORS[i]
    kmers = mix64(kmers) >> PLACE_BITS
    if n <= 1 << int(PLACE_BITS):  # k-mers and places share a number: one fast sort brings equal k-mers together in text order
        ordered = np.sort(kmers << PLACE_BITS | np.arange(n, dtype=np.uint64))
        place, kmers = ordered & np.uint64((1 << int(PLACE_BITS)) - 1), ordered >> PLACE_BITS
    else:
        place = np.argsort(kmers, kind="stable")
        kmers = kmers[place]
    new = np.append(True, kmers[1:] != kmers[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    order = mix64(kmers + (np.arange(n) - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    slot_of = lambda chosen: (order[chosen] & np.uint64(SLOTS - 1)).astype(np.int64)
    chosen = np.flatnonzero(order <= np.uint64(min(1.0, FIRST_LOOK * SLOTS / n) * 0xFFFFFFFFFFFFF000))
    if len(chosen) < n and np.bincount(slot_of(chosen), minlength=SLOTS).min() < TUPLE:
        chosen = np.arange(n)
    chosen = chosen[np.lexsort((order[chosen], slot_of(chosen)))]
    slots = slot_of(chosen)
    rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
    slots, chosen = slots[rank < TUPLE], chosen[rank < TUPLE]
    in_text = np.lexsort((place[chosen], slots))
    slots, chosen = slots[in_text], chosen[in_text]
    turn = (np.arange(len(slots)) - np.searchsorted(slots, slots)).astype(np.uint64)
    tuples = np.zeros(SLOTS, np.uint64)
    np.add.at(tuples, slots, mix64(kmers[chosen] * np.uint64(2 * TUPLE + 1) + turn))
    out[slots] = 1 + mix64(tuples[slots]) % np.uint64(0xFFFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; two empty texts are alike."""
    filled = (a > 0) | (b > 0)
    return float(((a == b) & filled).sum() / filled.sum()) if filled.any() else 1.0


def add_fingerprints(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and ``fingerprint``, SLOTS numbers of four hexadecimal digits each.

    Equal texts have equal fingerprints; null counts as empty.
    """
    out = docs.select(*keep).schema.add("fingerprint", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "__text"):
            prints = pa.array([fingerprint(t).byteswap().tobytes().hex() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], prints], names=out.names)

    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, out)


def _slice_of(doc_id: Column, bounds: list[float]) -> Column:
    """How many of the falling ``bounds`` are above an id; ids without a value come after all others.

    A coarse step over every width-th bound and a fine one between two of them take two square
    roots of their number.
    """
    if not bounds:
        return F.when(doc_id.isNull(), 1).otherwise(0)
    width = int(len(bounds) ** 0.5)
    above = lambda some: F.size(F.filter(some, lambda b: b > doc_id.cast("double")))
    passed = above(F.array(*map(F.lit, bounds[::width])))
    fine = lambda n: F.when(n == 0, 0).otherwise((n - 1) * width + above(F.slice(F.array(*map(F.lit, bounds)), (n - 1) * width + 1, F.lit(width))))
    return F.when(doc_id.isNull(), len(bounds) + 1).otherwise(once(passed, fine))


def _slices(ids: DataFrame, wanted: int) -> tuple[Column, dict[int, int | None]]:
    """(slice of an ``id``, first id of each slice), ids descending, slices of similar size.

    Quantiles of the ids bound the slices; only they and the largest id of each slice come to the
    driver.  Rows without an id are a slice of their own.
    """
    quantiles = F.percentile_approx(F.col("id").cast("double"), [i / wanted for i in range(1, wanted)], max(10_000, 10 * wanted))
    slice_of = _slice_of(F.col("id"), sorted({*(ids.agg(quantiles).first()[0] or [])}, reverse=True))
    tops = ids.groupBy(slice_of.alias("slice")).agg(F.max("id").alias("top")).collect()
    return slice_of, {row["slice"]: row["top"] for row in sorted(tops, key=lambda row: row["slice"])}


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document.

    The edited version ends in the beginning of the next document instead of its own second half.
    Documents follow each other by descending id; the first one follows the last.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.  Null texts
    count as empty, rows without an id come last, and rows that repeat an id follow each other in
    the order of their texts' hashes.

    Texts are shuffled once, into slices of the id order; the first document of each slice also
    closes the slice before.  A task holds two documents at a time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_of, tops = _slices(rows.select("id"), 4 * partitions)
    inside = rows.select("doc_id", "text", "id", slice_of.alias("slice"), F.lit(False).alias("closing"))
    numbers = [*tops]
    before = F.create_map(*[F.lit(x) for pair in zip(numbers, numbers[-1:] + numbers[:-1]) for x in pair]) if tops else F.lit(None)
    heads = F.col("id").isin([top for top in tops.values() if top is not None]) | (F.col("id").isNull() if None in tops.values() else F.lit(False))
    closing = rows.where(heads).select("doc_id", "text", "id", (before[slice_of] if tops else slice_of).alias("slice"), F.lit(True).alias("closing"))
    stream = inside.unionByName(closing).repartition(partitions, "slice")
    stream = stream.sortWithinPartitions("slice", "closing", F.desc_nulls_last("id"), F.xxhash64("text")).drop("id")
    out = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )

    def compared(doc: tuple, following: tuple) -> tuple:
        doc_id, text, own = doc
        half = len(text) // 2
        edited = text[: len(text) - half] + following[1][:half]
        changed = fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        written = [p.byteswap().tobytes().hex() for p in (own, changed)]
        return doc_id, len(text), digest, *written, likeness(own, changed), likeness(own, following[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in out.split(", ")]
        waiting, at, closed = None, None, False
        for block, texts in text_blocks(batches, "text"):
            done = []
            for doc_id, text, part, closes in zip(
                block.column("doc_id").to_pylist(), texts, block.column("slice").to_pylist(), block.column("closing").to_pylist()
            ):
                if closes and closed and part == at:
                    continue  # a repeated id: the first of its rows has closed the slice
                doc = (doc_id, text, fingerprint(text))
                if waiting and part == at:
                    done.append(compared(waiting, doc))
                waiting, at, closed = None if closes else doc, part, closes
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names) if done else _nothing(names)

    def _nothing(names: list[str]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array([], k) for k in kinds], names=names)

    return stream.mapInArrow(run, out)
