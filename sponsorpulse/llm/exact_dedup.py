"""Exact duplicates, found by merging runs of text digests in a tree.

Every partition of the input is a run of (digest, best row) entries.  Each round puts runs together
in groups and keeps one entry per digest and group, the last one an entry per digest.  Within a
round, entries are dealt to tasks by digest and group.  A text that fills a third of the table thus
shrinks to one entry per run before it travels, and at every later level again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged

#: White space that does not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"
#: Runs start as 2**RUN_BITS groups of partitions; each round merges 2**ROUND_BITS of them.
RUN_BITS = 8
ROUND_BITS = 4


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest, n_chars, run): what the merge needs to know of each document."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        F.pmod(F.spark_partition_id(), F.lit(1 << RUN_BITS)).alias("run"),
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """One row per distinct text: (digest, keep_id, group_size).

    The longest original text stays; of equally long ones, the smallest id.
    """
    merged = runs.select(
        "digest", "run", F.struct((-F.col("n_chars")).alias("shorter"), "doc_id").alias("best"), F.lit(1).cast("long").alias("rows")
    )
    for level in range(ROUND_BITS, RUN_BITS + 1, ROUND_BITS):
        holder = F.shiftright("run", ROUND_BITS).alias("run")
        keys = ["digest", holder] if level < RUN_BITS else ["digest"]
        merged = merged.groupBy(*keys).agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
    return merged.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without white space; null and empty texts are equal.
    Rows that repeat an id with an equal text count in group_size and carry the same decision.
    An empty table gives an empty result; other columns are not read.
    """
    runs = staged(digest_runs(docs, id_col, text_col), "digests")
    # From a table, so that adaptive execution can split a text with very many copies.
    return runs.join(staged(merge_runs(runs), "merged"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their copies: all columns, one row per distinct text.

    Where an id is repeated with an equal text, one of its rows stays.
    """
    keepers = staged(merge_runs(digest_runs(docs, id_col, text_col)).select("digest", F.col("keep_id").alias("id")), "keepers")
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("row_id"))
    same = (rows["digest"] == keepers["digest"]) & rows["row_id"].eqNullSafe(keepers["id"])
    repeat = F.row_number().over(Window.partitionBy(rows["digest"], "row_id").orderBy(F.lit(0)))
    return rows.join(keepers, same).select("row", repeat.alias("repeat")).where("repeat = 1").select("row.*")
