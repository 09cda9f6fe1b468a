"""From raw documents to a shuffled, mixed training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  Stages write Parquet between them, so a lost executor never
sends a run back beyond the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import decontaminate, jaccard_join, mixing, quality, sharding
from claimforge.llm.queries import table
from claimforge.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels table, finds likelier bad than good."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = quality.train(docs, labels)
    return docs.filter(rules.score(F.col("text")) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 0.8 or more over five-word shingles."""
    return jaccard_join.without_near_copies(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark table."""
    return decontaminate.without_passages(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources meet their target weights."""
    return mixing.mix(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every row a shard and a slot in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
