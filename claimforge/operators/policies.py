"""Policy refinement: typing, cleaning, latest version and status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.parsing import at_hour, folder_date, parse_date_prefix
from claimforge.operators.dedup import keep_latest

POLICY_BRONZE_COLUMNS = [
    "policy_id",
    "customer_id",
    "policy_start_date",
    "policy_end_date",
    "sum_insured",
    "ingestion_date",
    "source_file",
]
POLICY_COLUMNS = POLICY_BRONZE_COLUMNS + ["policy_status"]

# Policy loads are stamped at this hour (UTC) of their folder date.
LOAD_HOUR = 2


def load_date(source_file: Column | str = "source_file") -> Column:
    """The load date of a policy record: the date of its ingestion folder."""
    return folder_date(source_file)


def type_policies(records: DataFrame, ingestion_date: Column | None = None) -> DataFrame:
    """Project policy records to the typed bronze columns.

    Term dates are read with the date-prefix rule (bad text is NULL),
    ``sum_insured`` is kept as given, and other record fields are dropped.
    ``ingestion_date`` defaults to the folder date at 02:00 UTC.
    """
    stamp = ingestion_date if ingestion_date is not None else at_hour(load_date("source_file"), LOAD_HOUR)
    return records.select(
        "policy_id",
        "customer_id",
        parse_date_prefix("policy_start_date").alias("policy_start_date"),
        parse_date_prefix("policy_end_date").alias("policy_end_date"),
        F.col("sum_insured").cast("double").alias("sum_insured"),
        stamp.cast("timestamp").alias("ingestion_date"),
        "source_file",
    )


def clean_policies(bronze: DataFrame) -> DataFrame:
    """Keep rows with both ids, both term dates and a positive sum insured."""
    return bronze.filter(
        F.col("policy_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("policy_start_date").isNotNull()
        & F.col("policy_end_date").isNotNull()
        & (F.col("sum_insured") > 0)
    )


def latest_policy(clean: DataFrame) -> DataFrame:
    """One row per ``policy_id``: the newest load, ties broken deterministically."""
    return keep_latest(
        clean,
        ["policy_id"],
        [
            "ingestion_date",
            "source_file",
            "sum_insured",
            "policy_end_date",
            "policy_start_date",
            "customer_id",
        ],
    )


def with_status(policies: DataFrame, as_of: dt.date) -> DataFrame:
    """``active`` when the term ends on or after ``as_of``, else ``inactive``.

    The start date plays no part: a policy not yet started is active.
    """
    status = F.when(F.col("policy_end_date") >= F.lit(as_of), "active").otherwise("inactive")
    return policies.withColumn("policy_status", status).select(*POLICY_COLUMNS)


def refine_policies(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean, keep each policy's latest version and derive its status."""
    return with_status(latest_policy(clean_policies(bronze)), as_of)


def split_status(refined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(active rows, inactive rows)."""
    return (
        refined.filter(F.col("policy_status") == "active"),
        refined.filter(F.col("policy_status") == "inactive"),
    )


def loads_until(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Policy records of folders dated on or before ``as_of``."""
    return feed.filter(load_date("source_file") <= F.lit(as_of))
