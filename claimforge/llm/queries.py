"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables stored as
``<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimforge.llm import collocations, decontaminate, dedup, jaccard_join, mixing, passages, quality, sharding, token_counts, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from a part of the labels."""
    return quality.quality_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share 90 % of their three-word shingles, directly or in chains."""
    return jaccard_join.link_near_copies(table(spark, data_dir, "documents"), size=3, percent=90)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from a part of the labels."""
    return toxicity.toxicity_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in a shuffled corpus of 16 shards with equal row counts."""
    return sharding.shard_report(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat items of the benchmark, and where."""
    return decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which of each stays."""
    return dedup.exact_copies(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources with target weights takes."""
    return mixing.mixing_report(table(spark, data_dir, "documents"))


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens within every context limit."""
    return token_counts.token_report(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return passages.removal_report(table(spark, data_dir, "documents"))
