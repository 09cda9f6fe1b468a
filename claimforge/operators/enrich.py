"""Enrichment: join claims to policies and derive coverage, ratio and flags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.parsing import utc_timestamp
from claimforge.operators.claims import TYPED_CLAIM_COLUMNS
from claimforge.operators.dedup import keep_latest
from claimforge.schemas import ENRICHED_COLUMNS

_MATCHED = "__policy_matched"


def join_claims_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Left join every claim to its policy on the exact ``policy_id`` text.

    Policies must be unique per ``policy_id``, so the claim count is kept.
    Customer ids are not compared.  No broadcast is forced: the policy side
    grows with the business, and adaptive execution turns the join into a
    broadcast only when the measured policy side is small, and otherwise
    splits a hot policy's claims across tasks.
    """
    p = policies.select(
        "policy_id",
        "policy_start_date",
        "policy_end_date",
        "sum_insured",
        "policy_status",
        F.col("source_file").alias("policy_source_file"),
        F.lit(True).alias(_MATCHED),
    )
    return claims.join(p, "policy_id", "left")


def derive_enriched(joined: DataFrame, run_ts: dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Coverage, claim-to-sum ratio, quality flags, lineage and the run stamp; ``keep`` names further columns to carry."""
    matched = F.coalesce(F.col(_MATCHED), F.lit(False))
    within = F.when(
        F.col("claim_date").between(F.col("policy_start_date"), F.col("policy_end_date")), "YES"
    ).otherwise("NO")
    stamp = utc_timestamp(run_ts) if run_ts is not None else F.current_timestamp()
    return joined.select(
        "claim_id",
        "policy_id",
        "customer_id",
        "claim_amount",
        "claim_date",
        "claim_type",
        "hospital_id",
        "diagnosis_code",
        "created_timestamp",
        "policy_start_date",
        "policy_end_date",
        "sum_insured",
        "policy_status",
        within.alias("claim_within_policy"),
        F.try_divide(F.col("claim_amount"), F.col("sum_insured")).alias("claim_to_sum_ratio"),
        F.col("is_valid").alias("is_valid_claim"),
        matched.alias("is_valid_policy"),
        matched.alias("is_joined_successfully"),
        F.col("source_file").alias("claim_source_file"),
        "policy_source_file",
        stamp.alias("ingestion_time"),
        *keep,
    )


def latest_claim(enriched: DataFrame) -> DataFrame:
    """One row per ``claim_id`` (NULL ids form one group): the latest submission.

    Latest ``created_timestamp`` first (NULLs last), then the greater
    ``claim_date``, then the greater ``claim_source_file``.
    """
    return keep_latest(enriched, ["claim_id"], ["created_timestamp", "claim_date", "claim_source_file"]).select(
        *ENRICHED_COLUMNS
    )


def latest_silver_claim(silver: DataFrame) -> DataFrame:
    """The silver rows that ``latest_claim`` keeps, picked before the join.

    A policy id names one policy, so policy columns never decide between two
    rows of a claim, and only claim columns have to be shuffled and sorted.
    """
    rows = silver.select(*TYPED_CLAIM_COLUMNS, "is_valid")
    return keep_latest(rows, ["claim_id"], ["created_timestamp", "claim_date", "source_file"])


def enrich_claims(silver: DataFrame, policies: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver claims joined to ``policies`` and derived, before the claim-id dedup."""
    return derive_enriched(join_claims_policies(silver, policies), run_ts)
