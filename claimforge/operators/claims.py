"""Claim refinement: typing, validation, per-customer-day dedup and routing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.parsing import parse_amount, parse_date_prefix, parse_timestamp, utc_timestamp
from claimforge.functions.rules import VALIDATION_RULES, Rule, first_match
from claimforge.operators.dedup import keep_latest
from claimforge.schemas import CLAIM_TEXT_COLUMNS

TYPED_CLAIM_COLUMNS = [
    "claim_id",
    "policy_id",
    "customer_id",
    "claim_amount",
    "claim_date",
    "claim_type",
    "hospital_id",
    "diagnosis_code",
    "created_timestamp",
    "source_file",
]


def type_claims(bronze: DataFrame) -> DataFrame:
    """Bronze claim text to typed columns; unreadable values become NULL.

    ``claim_amount`` becomes a double, ``claim_date`` a date and
    ``created_timestamp`` a UTC timestamp.  Identifiers and codes pass
    unchanged (case and spaces kept), and extra landed columns such as
    ``submission_channel`` are not carried.
    """
    return bronze.select(
        "claim_id",
        "policy_id",
        "customer_id",
        parse_amount("claim_amount").alias("claim_amount"),
        parse_date_prefix("claim_date").alias("claim_date"),
        "claim_type",
        "hospital_id",
        "diagnosis_code",
        parse_timestamp("created_timestamp").alias("created_timestamp"),
        "source_file",
    )


def validate_claims(typed: DataFrame, rules: Sequence[Rule] = VALIDATION_RULES) -> DataFrame:
    """Add ``error_reason`` (first failing rule, else NULL) and ``is_valid``.

    By default an amount that is not positive fails first, then a missing
    policy id.  A NULL amount passes: comparisons with NULL never hold.
    """
    return typed.withColumn("error_reason", first_match(list(rules))).withColumn(
        "is_valid", F.col("error_reason").isNull()
    ).select(*typed.columns, "is_valid", "error_reason")


def dedup_customer_day(validated: DataFrame) -> DataFrame:
    """Keep one claim per (customer_id, claim_date): the latest submitted.

    Latest ``created_timestamp`` wins (NULLs last), then the greater
    ``claim_id``, then the greater ``source_file``.  Validity plays no part,
    so this runs before the valid/invalid split, as the refinement job does.
    """
    return keep_latest(
        validated,
        ["customer_id", "claim_date"],
        ["created_timestamp", "claim_id", "source_file"],
    )


def stamp_ingestion_time(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Processing-time stamp: the run's timestamp, or the query's clock."""
    ts: Column = utc_timestamp(run_ts) if run_ts is not None else F.current_timestamp()
    return df.withColumn("ingestion_time", ts)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route rows on ``is_valid``: (silver rows, reject rows)."""
    return df.filter(F.col("is_valid")), df.filter(~F.col("is_valid"))


def refine_batch(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Type, validate and dedup one micro-batch, stamped with ``run_ts``.

    Output columns are the typed claim columns, ``ingestion_time``,
    ``is_valid`` and ``error_reason``; route the rows with ``split_valid``.
    """
    deduped = dedup_customer_day(validate_claims(type_claims(bronze)))
    return stamp_ingestion_time(deduped, run_ts).select(
        *TYPED_CLAIM_COLUMNS, "ingestion_time", "is_valid", "error_reason"
    )


def bronze_claims(feed: DataFrame) -> DataFrame:
    """The bronze claim columns (nine text columns plus ``source_file``)."""
    return feed.select(*CLAIM_TEXT_COLUMNS, "source_file")
