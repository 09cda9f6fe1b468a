"""Batch compositions of the operators, shared by the jobs and reports.

Each function builds a lazy plan from a data folder of landed feeds.  The
defaults are the clock of a run at the end of 2024: policies as of
``DEFAULT_AS_OF`` and processing stamped ``DEFAULT_RUN_TS`` (UTC).  The
whole claim feed forms one refinement micro-batch, so enriched claims hold at
most one row per customer and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.rules import DEFAULT_FRAUD_ORDER
from claimforge.operators import claims as claim_ops
from claimforge.operators import enrich as enrich_ops
from claimforge.operators import fraud as fraud_ops
from claimforge.operators import policies as policy_ops
from claimforge.schemas import GOLD_COLUMNS
from claimforge.sources import feeds

DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_RUN_TS = dt.datetime(2024, 12, 31, 23, 59, 59)


def policy_bronze(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed policy records of every load folder dated on or before ``as_of``."""
    return policy_ops.type_policies(policy_ops.loads_until(feeds.policy_feed(spark, data_dir), as_of))


def refined_policies(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest clean version of every policy with its status as of ``as_of``."""
    return policy_ops.refine_policies(policy_bronze(spark, data_dir, as_of), as_of)


def active_policies(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return policy_ops.split_status(refined_policies(spark, data_dir, as_of))[0]


def typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_ops.type_claims(feeds.claim_feed(spark, data_dir))


def validated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_ops.validate_claims(typed_claims(spark, data_dir))


def refined_claims(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole feed as one micro-batch: typed, validated, deduplicated, stamped."""
    return claim_ops.refine_batch(feeds.claim_feed(spark, data_dir), run_ts)


def silver_claims(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return claim_ops.split_valid(refined_claims(spark, data_dir, run_ts))[0]


def enriched_before_dedup(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    policies: DataFrame | None = None,
) -> DataFrame:
    partners = policies if policies is not None else active_policies(spark, data_dir, as_of)
    return enrich_ops.enrich_claims(silver_claims(spark, data_dir, run_ts), partners, run_ts)


def enriched_claims(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    policies: DataFrame | None = None,
) -> DataFrame:
    """Silver claims matched to active policies, one row per claim id."""
    partners = policies if policies is not None else active_policies(spark, data_dir, as_of)
    return enrich_ops.enrich_claims(enrich_ops.latest_silver_claim(silver_claims(spark, data_dir, run_ts)), partners, run_ts)


def scored_claims(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = fraud_ops.DEFAULT_LOOKBACK_DAYS,
    order: Sequence[str] = DEFAULT_FRAUD_ORDER,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """The scored snapshot (gold schema) of every enriched claim."""
    return fraud_ops.score_claims(enriched_claims(spark, data_dir, as_of, run_ts), lookback_days, order, one_per_day=True)


def refined_policy_frame(policy_records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refined policies (both statuses) from raw policy records, as of ``as_of``."""
    return policy_ops.refine_policies(policy_ops.type_policies(policy_ops.loads_until(policy_records, as_of)), as_of)


def enriched_frame(
    claims_bronze: DataFrame,
    policies: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Enriched claims (one row per claim id) from claim bronze and refined policies."""
    silver = claim_ops.split_valid(claim_ops.refine_batch(claims_bronze, run_ts))[0]
    return enrich_ops.enrich_claims(enrich_ops.latest_silver_claim(silver), policies, run_ts)


def scored_frame(
    claims_bronze: DataFrame,
    policy_records: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_days: int = fraud_ops.DEFAULT_LOOKBACK_DAYS,
    order: Sequence[str] = DEFAULT_FRAUD_ORDER,
) -> DataFrame:
    """Scored snapshot from raw claim bronze and raw policy records."""
    active = policy_ops.split_status(refined_policy_frame(policy_records, as_of))[0]
    return fraud_ops.score_claims(enriched_frame(claims_bronze, active, run_ts), lookback_days, order, one_per_day=True)


def scored_with_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored claims with the ``hospital_id`` of their enriched row.

    The enriched rows carry every scoring input, so scoring them directly
    keeps ``hospital_id`` without a join back on ``claim_id``.
    """
    enriched = enriched_claims(spark, data_dir)
    metrics = fraud_ops.apply_fraud_rules(fraud_ops.trailing_metrics(enriched, one_per_day=True))
    return metrics.select(*GOLD_COLUMNS, "hospital_id")
