"""Core claim and policy queries over a data folder of landed feeds.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the whole feeds; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.rules import SEVERITY_FRAUD_ORDER, fraud_flag_expr
from claimforge.operators import claims as claim_ops
from claimforge.operators import fraud as fraud_ops
from claimforge.operators import kpi as kpi_ops
from claimforge.plans import stages as pl


def flagship_daily_fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims were flagged each day, out of how many.

    One batch from the raw feeds, no tables written: policies refined as of
    the end of 2024, the claim feed refined as one micro-batch, valid claims
    enriched and scored with the 30-day frame, then counted per claim date.
    """
    return kpi_ops.flagged_share_by_day(pl.scored_claims(spark, data_dir))


def type_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim feed line with typed amount, date and timestamp."""
    return pl.typed_claims(spark, data_dir)


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed claim with ``is_valid`` and its first failing rule."""
    return pl.validated_claims(spark, data_dir)


def dedup_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One claim per (customer, claim date), the latest submitted."""
    return claim_ops.dedup_customer_day(pl.validated_claims(spark, data_dir))


def fraud_rules_reference_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores under the whole-history frame (a 2,592,000-day lookback).

    A bound of 30 * 86400 applied to a key counted in days reaches back
    about 7,100 years: every earlier claim of the customer is in the frame.
    """
    scored = pl.scored_claims(spark, data_dir, lookback_days=fraud_ops.WHOLE_HISTORY_LOOKBACK_DAYS)
    return scored.select(
        "claim_id",
        "customer_id",
        "claim_date",
        "claim_amount",
        "avg_claim_amount",
        "claim_count_30d",
        "fraud_flag",
        "risk_score",
    )


def fraud_rules_severity_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with the rules tried in order of risk score (coverage first)."""
    scored = pl.scored_claims(spark, data_dir, order=SEVERITY_FRAUD_ORDER)
    return scored.select("claim_id", "customer_id", "claim_date", "fraud_flag", "risk_score")


def lookback_flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 30-day flag and the whole-history flag of each claim pair up.

    Both frames are windows over the same partitions and order, so one pass
    over the enriched claims computes the two flags side by side.
    """
    flagged = pl.enriched_claims(spark, data_dir)
    for name, days in (("flag_30", fraud_ops.DEFAULT_LOOKBACK_DAYS), ("flag_all", fraud_ops.WHOLE_HISTORY_LOOKBACK_DAYS)):
        flagged = fraud_ops.trailing_metrics(flagged, days, one_per_day=True).withColumn(name, fraud_flag_expr())
    return flagged.groupBy("flag_30", "flag_all").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("total_amount")
    )
