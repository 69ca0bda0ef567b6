"""From landed documents to a tokenised training corpus.

Each stage reads the documents that the stage before kept, written as Parquet in between, and all
but the last return them with their own columns:

1. quality: documents that the quality classifier rejects go;
2. exact copies: one document of each group of equal texts stays;
3. near copies: one document of each group of near duplicates stays;
4. source mix: documents are left out or repeated so that sources reach their target weights;
5. tokens: texts become token ids, which decode to the same texts.

``run`` needs the tables ``documents`` and ``labels`` in one folder, a checkpoint folder that all
executors share, and a rank file in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorpulse.llm import bpe, exact_dedup, mixing, near_dedup, quality
from sponsorpulse.sources.staging import staged
from sponsorpulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, tokens, n_tokens, text): text is decoded from the tokens.

    Token ids are written before they are decoded.  In one job, each task would keep an encoding and a
    decoding Python worker at the same time.
    """
    vocabulary = bpe.vocabulary_path()
    ids = staged(bpe.encode(docs, vocabulary, keep=("doc_id", "lang", "source")), "token-ids")
    decoded = bpe.decode(ids.withColumn("tokens", F.col("ids")), vocabulary)
    return decoded.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result of each is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
