"""Fraud scoring: per-customer trailing metrics, rule flag and risk score.

The trailing frame of a claim holds the same customer's claims dated from
``claim_date - lookback_days`` through ``claim_date`` (same-day claims
included); a NULL date frames only that customer's NULL-dated claims.

A window partitioned by customer would send every claim of a hot customer
(a group policy can hold a tenth of all rows) to one task.  Instead claims
are first summed per (customer, day) with partial aggregation before the
shuffle; the RANGE window then runs over at most one row per calendar day
of a customer, and the frame totals are joined back on (customer, day).
Claims that hold at most one row per customer and day already, as one refined
batch does, skip the sums and the join: the window runs over them directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from claimforge.functions.rules import DEFAULT_FRAUD_ORDER, fraud_flag_expr, risk_score_expr
from claimforge.operators.dedup import keep_latest
from claimforge.schemas import GOLD_COLUMNS

# Trailing frame length in days used by the gold job.
DEFAULT_LOOKBACK_DAYS = 30
# A bound of 30 * 86400 applied to a key counted in days: in effect all history.
WHOLE_HISTORY_LOOKBACK_DAYS = 30 * 86_400

_DAY = "__day"
_SUM = "__amount_sum"
_N = "__amount_n"
_IDS = "__id_n"


def _frame(lookback_days: int) -> WindowSpec:
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("claim_date").cast("long"))
    return by_day.rangeBetween(-int(lookback_days), 0)


def trailing_metrics(claims: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS, one_per_day: bool = False) -> DataFrame:
    """Add ``avg_claim_amount`` and ``claim_count_30d`` over the trailing frame.

    ``avg_claim_amount`` is the mean of non-NULL amounts in the frame (NULL
    if none); ``claim_count_30d`` counts non-NULL claim ids in the frame.
    ``one_per_day`` states that no customer has two claims of one date.
    """
    frame = _frame(lookback_days)
    if one_per_day:
        return claims.withColumns(
            {"avg_claim_amount": F.avg("claim_amount").over(frame), "claim_count_30d": F.count("claim_id").over(frame)}
        )
    daily = claims.groupBy("customer_id", "claim_date").agg(
        F.sum("claim_amount").alias(_SUM),
        F.count("claim_amount").alias(_N),
        F.count("claim_id").alias(_IDS),
    )
    framed = daily.select(
        F.col("customer_id").alias("__c"),
        F.col("claim_date").alias("__d"),
        F.try_divide(F.sum(_SUM).over(frame), F.sum(_N).over(frame)).alias("avg_claim_amount"),
        F.sum(_IDS).over(frame).cast("long").alias("claim_count_30d"),
    )
    cond = F.col("customer_id").eqNullSafe(F.col("__c")) & F.col("claim_date").eqNullSafe(F.col("__d"))
    return claims.join(framed, cond, "left").drop("__c", "__d")


def apply_fraud_rules(metrics: DataFrame, order: Sequence[str] = DEFAULT_FRAUD_ORDER) -> DataFrame:
    """Add ``fraud_flag`` (first matching rule, else NORMAL) and ``risk_score``."""
    return metrics.withColumn("fraud_flag", fraud_flag_expr(order)).withColumn(
        "risk_score", risk_score_expr("fraud_flag")
    )


def score_claims(
    enriched: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    order: Sequence[str] = DEFAULT_FRAUD_ORDER,
    one_per_day: bool = False,
) -> DataFrame:
    """The scored snapshot in the gold serving schema."""
    return apply_fraud_rules(trailing_metrics(enriched, lookback_days, one_per_day), order).select(*GOLD_COLUMNS)


def latest_scored_claim(scored: DataFrame) -> DataFrame:
    """One row per ``claim_id``: the latest ``ingestion_time``."""
    return keep_latest(scored, ["claim_id"], ["ingestion_time"])
