"""Readers for the landed feed tables kept in one data folder.

A data folder holds ``<name>.parquet`` for each feed: ``claim_feed`` (one row
per landed claims CSV line, all text, with ``source_file``), ``policy_feed``
(one row per policy JSON record), ``landed_files`` (the landing listing) and
``fraud_reviews`` (investigation outcomes).  Reads select only the columns a
job uses, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimforge.schemas import CLAIM_TEXT_COLUMNS
from claimforge.session import prepare_session

CLAIM_FEED = "claim_feed"
POLICY_FEED = "policy_feed"
LANDED_FILES = "landed_files"
FRAUD_REVIEWS = "fraud_reviews"


_STR = T.StringType()

# Declared read schemas: jobs read only these columns, and no Parquet footer is
# opened just to infer a schema before planning.
FEED_SCHEMAS = {
    CLAIM_FEED: T.StructType(
        [T.StructField(c, _STR) for c in CLAIM_TEXT_COLUMNS]
        + [T.StructField("submission_channel", _STR), T.StructField("source_file", _STR)]
    ),
    POLICY_FEED: T.StructType(
        [
            T.StructField("policy_id", _STR),
            T.StructField("customer_id", _STR),
            T.StructField("policy_start_date", _STR),
            T.StructField("policy_end_date", _STR),
            T.StructField("sum_insured", T.DoubleType()),
            T.StructField("plan_code", _STR),
            T.StructField("premium", T.DoubleType()),
            T.StructField("riders", T.ArrayType(_STR)),
            T.StructField(
                "holder",
                T.StructType(
                    [
                        T.StructField("birth_year", T.IntegerType()),
                        T.StructField("state", _STR),
                        T.StructField("segment", _STR),
                    ]
                ),
            ),
            T.StructField("remarks", _STR),
            T.StructField("source_file", _STR),
        ]
    ),
    LANDED_FILES: T.StructType(
        [
            T.StructField("file_path", _STR),
            T.StructField("feed", _STR),
            T.StructField("folder", _STR),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("header", _STR),
        ]
    ),
    FRAUD_REVIEWS: T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("claim_id", _STR),
            T.StructField("opened_at", T.TimestampType()),
            T.StructField("closed_at", T.TimestampType()),
            T.StructField("outcome", _STR),
            T.StructField("reviewer_note", _STR),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    reader = spark.read.schema(FEED_SCHEMAS[name]) if name in FEED_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims bronze: the nine text columns plus ``source_file``."""
    return read_table(spark, data_dir, CLAIM_FEED).select(*CLAIM_TEXT_COLUMNS, "source_file")


def policy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy JSON records, with the fields the policy jobs read."""
    return read_table(spark, data_dir, POLICY_FEED).select(
        "policy_id", "customer_id", "policy_start_date", "policy_end_date", "sum_insured", "source_file"
    )


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_FILES)


def fraud_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FRAUD_REVIEWS).select(
        "review_id", "claim_id", "opened_at", "closed_at", "outcome"
    )
