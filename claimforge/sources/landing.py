"""Readers for files in the landing area.

Policy loads arrive as JSON-lines files in ``landing/policies/ingestion_YYYYMMDD/``
folders; the folder names the load date.  Claims files are read by the
ingestion stream (``streaming.ingest``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.schemas import POLICY_JSON_SCHEMA
from claimforge.streaming.ingest import relative_to
from claimforge.functions.parsing import utc_timestamp


def policy_folder(landing_root: str, run_ts: dt.datetime) -> str:
    """The policy landing folder for the UTC date of ``run_ts``."""
    return f"{landing_root.rstrip('/')}/landing/policies/ingestion_{run_ts:%Y%m%d}"


def read_policy_json(spark: SparkSession, path: str, landing_root: str) -> DataFrame:
    """Policy records of the JSON files under ``path`` with their ``source_file``.

    Only the fields the policy jobs use are read (declared schema, no
    inference); ``source_file`` is the file's path relative to the landing
    root, so it names the load folder.
    """
    return (
        spark.read.schema(POLICY_JSON_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(path)
        .withColumn("source_file", relative_to(F.col("_metadata.file_path"), landing_root))
    )


def read_dated_policy_load(spark: SparkSession, landing_root: str, run_ts: dt.datetime) -> DataFrame:
    """Records of the run date's folder, stamped with the run time cut to the minute.

    A date without a folder gives no rows.
    """
    from claimforge.operators.policies import type_policies
    from claimforge.sources.tables import TableStore

    folder = policy_folder(landing_root, run_ts)
    if not TableStore(spark, landing_root).exists(folder):
        schema = T.StructType(POLICY_JSON_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
        records = spark.createDataFrame([], schema)
    else:
        records = read_policy_json(spark, folder, landing_root)
    return type_policies(records, F.date_trunc("minute", utc_timestamp(run_ts)))
