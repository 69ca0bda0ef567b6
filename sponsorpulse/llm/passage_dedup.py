"""Repeated passages, found by content-defined chunking.

A rolling gear hash over the last WINDOW bytes decides where chunks end, so an insertion moves
only the chunks it touches and a passage gives the same chunks in every document.  Chunks are
matched by digest; runs of chunks that an earlier document has too are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.llm.blocks import mix64, text_blocks
from sponsorpulse.sources.staging import staged

#: Bytes that decide whether a chunk ends, one in CUT_EVERY places does.
WINDOW = 16
CUT_EVERY = 32
#: An end closer than this to the one before does not count.
MIN_CHUNK = 16
#: Shorter repeats are left alone.  The chunks at the edges of a passage reach beyond it, so a
#: passage of 50 words shows as a run of 30 to 50.
MIN_WORDS = 20

_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places after which a chunk ends, for texts that lie end to end in ``data`` and start at ``starts``."""
    rolling = _GEAR[data]
    reach = 1
    while reach < WINDOW:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint16(reach))
        reach *= 2
    after = np.flatnonzero(rolling < 65536 // CUT_EVERY) + 1
    after = after[after < len(data)]
    after = after[(data[after] & 0xC0) != 0x80]  # not inside a character
    after = after[after - starts[np.searchsorted(starts, after, side="right") - 1] >= WINDOW]
    return after[np.diff(after, prepend=-MIN_CHUNK) >= MIN_CHUNK]


def chunk_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, end, words, digest) of every chunk; start and end count characters."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("digest", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            spelled = [t.encode("utf-8", "replace") for t in texts]
            whole = b"".join(spelled)
            sizes = np.array([len(t) for t in spelled])
            ids = pc.cast(block.column("doc_id"), pa.int64()).filter(pa.array(sizes > 0))
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            if not len(starts):
                continue
            data = np.frombuffer(whole, np.uint8)
            cuts = np.union1d(starts, chunk_ends(data, starts))
            ends = np.append(cuts[1:], len(data))
            owner = np.searchsorted(starts, cuts, side="right") - 1
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            words = np.append(0, np.cumsum(~blank & np.append(True, blank[:-1]), dtype=np.int64))
            digests = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(cuts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(owner)),
                    pa.array((chars[cuts] - chars[starts[owner]]).astype(np.int32)),
                    pa.array((chars[ends] - chars[starts[owner]]).astype(np.int32)),
                    pa.array((words[ends] - words[cuts]).astype(np.int32)),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                ],
                schema=schema,
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, start int, end int, words int, digest long"
    )


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per repeated passage: doc_id, start, end, n_words and seen_in.

    ``seen_in`` is a document with a smaller id that has the passage too and keeps it; start and
    end are character offsets in this document, where the passage can go.  What a document repeats
    of itself is not reported.  Null and empty texts have no passages, and rows that repeat an id
    count as one document.

    A chunk that millions of documents share is reduced to its first document in every task before
    it is shuffled, and is then joined as one row.
    """
    chunks = staged(chunk_texts(docs, id_col, text_col), "chunks")
    firsts = chunks.groupBy("digest").agg(F.min("doc_id").alias("seen_in"), F.max("doc_id").alias("last")).where("last > seen_in").drop("last")
    copies = chunks.join(firsts, "digest").where("doc_id > seen_in").select("doc_id", "start", "end", "words", "seen_in")
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    gap = (F.col("start") > F.coalesce(F.lag("end").over(in_text), F.lit(-1))).cast("int")
    return (
        copies.distinct()
        .withColumn("gap", gap)
        .withColumn("passage", F.sum("gap").over(in_text))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.max("seen_in").alias("seen_in"))
        .where(F.col("n_words") >= min_words)
        .drop("passage")
    )


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, all columns, without the passages that an earlier document has too."""
    spans = find_repeats(docs, id_col, text_col, min_words).groupBy(F.col("doc_id").alias("__id"))
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(left, span):
        piece = F.substring(F.col(text_col), left["at"] + 1, span["start"] - left["at"])
        return F.struct(F.concat(left["text"], piece).alias("text"), span["end"].alias("at"))

    left = F.aggregate("__spans", nothing, add)
    rest = F.concat(left["text"], F.substring(F.col(text_col), left["at"] + 1, F.length(text_col)))
    cleaned = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(rest)
    return docs.join(spans, docs[id_col] == spans["__id"], "left").withColumn(text_col, cleaned).select(*docs.columns)
