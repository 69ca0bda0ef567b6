"""The operators of this package applied to whole landed tables: (spark, folder of tables) -> rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorpulse.llm import bpe, exact_dedup, language_id, line_dedup, mixing, near_dedup, order_minhash, passage_dedup, quality, warc, whitening
from sponsorpulse.sources.staging import new_folder, staged
from sponsorpulse.sources.tables import read_table


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.find_near_copies(read_table(spark, data_dir, "documents"))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's text without the lines its site repeats."""
    return line_dedup.drop_boilerplate(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 5, 2, 1, repeating."""
    return mixing.mix_rates(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of them."""
    return language_id.predict_languages(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: number of tokens, digests of ids and text."""
    vocabulary = bpe.vocabulary_path()
    tokens = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    measured = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids", "n_bytes")
    return bpe.decode(measured, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited version and to the next document."""
    return order_minhash.compare_with_edits(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passage_dedup.find_repeats(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a classifier that learns from labels of three quarters of them."""
    return quality.predict_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding projected on the strongest principal components of all distinct ones."""
    vectors = staged(whitening.fixed_point(read_table(spark, data_dir, "embeddings")), "fixed-point")
    return whitening.whiten(vectors, whitening.fit(vectors))
