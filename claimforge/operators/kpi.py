"""Daily KPIs and the policy freshness gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.rules import NORMAL


class StalePolicyData(RuntimeError):
    """Raised when the active policy table was not loaded for the run date."""


def daily_kpis(scored: DataFrame) -> DataFrame:
    """Per ``claim_date`` (NULL is its own day): claims, amount and fraud cases.

    ``total_claims`` counts non-NULL claim ids, ``total_claim_amount`` sums
    amounts (NULL when all are NULL) and ``fraud_cases`` counts flags other
    than NORMAL.  Partial aggregation runs before the shuffle, so a busy day
    costs one row per map task at the exchange.
    """
    return scored.groupBy("claim_date").agg(
        F.count("claim_id").alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.count_if(F.col("fraud_flag") != F.lit(NORMAL)).alias("fraud_cases"),
    )


def flagged_share_by_day(scored: DataFrame) -> DataFrame:
    """Per ``claim_date``: claims, fraud cases and the flagged share of rows."""
    return scored.groupBy("claim_date").agg(
        F.count("claim_id").alias("total_claims"),
        F.count_if(F.col("fraud_flag") != F.lit(NORMAL)).alias("fraud_cases"),
        (F.count_if(F.col("fraud_flag") != F.lit(NORMAL)) / F.count(F.lit(1))).alias("flagged_share"),
    )


def freshness(active_policies: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the newest ``ingestion_date`` and ``fresh``/``stale``/``empty``.

    The table is fresh when the date of its newest load is on or after
    ``as_of`` (a UTC date); one fresh row is enough.
    """
    latest = active_policies.agg(F.max("ingestion_date").alias("latest_load"))
    status = (
        F.when(F.col("latest_load").isNull(), "empty")
        .when(F.to_date("latest_load") >= F.lit(as_of), "fresh")
        .otherwise("stale")
    )
    return latest.select("latest_load", status.alias("status"))


def require_fresh(active_policies: DataFrame, as_of: dt.date) -> dt.datetime:
    """Stop the run unless the policy table is fresh for ``as_of``.

    Only this one-row result reaches the driver.
    """
    row = freshness(active_policies, as_of).first()
    if row is None or row["status"] != "fresh":
        status = None if row is None else row["status"]
        latest = None if row is None else row["latest_load"]
        raise StalePolicyData(f"policy data is {status} for {as_of}: latest load {latest}")
    return row["latest_load"]
