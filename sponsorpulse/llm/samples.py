"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in four is kept out of every sample, to measure models on.
FOLDS = 4
HELD_OUT = 2


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT


def draw(docs: DataFrame, labels: DataFrame, size: int, by_label: bool) -> list[tuple[str, object]]:
    """(text, label) of at most ``size`` documents, of each label if ``by_label``.

    ``labels`` holds (doc_id, label).  Ids are dealt to ``size`` buckets by hash and the first of
    each bucket is taken, so reruns agree and every task passes on one id per bucket.  Only the
    texts of these documents are read into the sample; held-out ones never are.
    """
    order = F.struct(F.xxhash64(F.lit("order"), "doc_id").alias("order"), "doc_id", "label")
    keys = [F.pmod(F.xxhash64("doc_id"), F.lit(size)).alias("bucket"), *(["label"] if by_label else [])]
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = known.groupBy(*keys).agg(F.min(order).alias("first")).select(F.col("first.doc_id").alias("id"), F.col("first.label").alias("label"))
    rows = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["id"]).select(drawn["id"], F.coalesce(docs["text"], F.lit("")), drawn["label"]).collect()
    return [(text, label) for _, text, label in sorted(rows)]
