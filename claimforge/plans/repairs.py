"""Rejected claims given a second chance: a missing policy id is filled in where only one policy can be meant."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.rules import MISSING_POLICY
from claimforge.operators import claims as claim_ops
from claimforge.operators.claims import TYPED_CLAIM_COLUMNS
from claimforge.plans import claims_job, policy_job
from claimforge.sources.tables import TableStore, swap_in
from claimforge.streaming import routing

RESUBMITTED, REPAIRED, REJECTED = "resubmitted", "repaired", "rejected"
OUTCOMES = "claims_reject_outcomes"


def only_policy_in_force(rejects: DataFrame, policies: DataFrame) -> DataFrame:
    """(customer_id, claim_date, found_id): the policy in force for a customer and day, where there is exactly one."""
    asked = rejects.select("customer_id", "claim_date").dropna().distinct()
    terms = policies.select("customer_id", "policy_start_date", "policy_end_date", F.col("policy_id").alias("found_id"))
    partners = asked.join(terms, "customer_id").filter("claim_date BETWEEN policy_start_date AND policy_end_date")
    return partners.groupBy("customer_id", "claim_date").agg(F.count(F.lit(1)).alias("n"), F.min("found_id").alias("found_id")).filter("n = 1").drop("n")


def judge_rejects(rejects: DataFrame, silver: DataFrame, policies: DataFrame) -> DataFrame:
    """``rejects`` with their ``outcome``, and the found policy's id in those that are repaired."""
    missing = F.col("error_reason") == MISSING_POLICY
    accepted = silver.select(F.col("claim_id").alias("__accepted")).dropna().distinct()
    found = only_policy_in_force(rejects.filter(missing), policies)
    judged = rejects.join(accepted, F.col("claim_id") == F.col("__accepted"), "left").join(found, ["customer_id", "claim_date"], "left")
    outcome = F.when(F.col("__accepted").isNotNull(), RESUBMITTED).when(missing & F.col("found_id").isNotNull(), REPAIRED).otherwise(REJECTED)
    named = judged.withColumn("outcome", outcome)
    policy = F.when(F.col("outcome") == REPAIRED, F.col("found_id")).otherwise(F.col("policy_id"))
    return named.withColumn("policy_id", policy).select(*rejects.columns, "outcome")


def repair_rejects(store: TableStore, policies: DataFrame) -> DataFrame:
    """Move repaired claims to the silver table and leave only hopeless ones among the rejects; returns all outcomes.

    To be run between claims runs.  The outcomes are written first, named for
    the reject files they were made from; then repaired rows go to a silver
    folder of the same name, once, and last the rejects are replaced.  A run
    that breaks off in between is finished by the next one.
    """
    spark = store.spark
    rejects = spark.read.schema(routing.read_routed(spark, store, routing.REJECTS).schema).parquet(store.path(routing.REJECTS))
    rejects = rejects.select(*TYPED_CLAIM_COLUMNS, "ingestion_time", "is_valid", "error_reason")
    name = hashlib.sha256("".join(sorted(rejects.inputFiles())).encode()).hexdigest()[:16]
    written = store.path(f"{OUTCOMES}/{name}")
    store.write_once(judge_rejects(rejects, routing.read_routed(spark, store, routing.SILVER), policies), written)
    outcomes = spark.read.parquet(written)

    repaired = outcomes.filter(F.col("outcome") == REPAIRED).drop("outcome", "is_valid", "error_reason")
    valid = claim_ops.validate_claims(repaired).filter("is_valid").select(*rejects.columns)
    store.write_once(valid, f"{store.path(routing.SILVER)}/{routing.BATCH_PARTITION}=repaired-{name}")
    rest = outcomes.filter(F.col("outcome") == REJECTED).drop("outcome")
    swap_in(spark, rest, store.path(routing.REJECTS), f"{routing.BATCH_PARTITION}=rest-{name}")
    return outcomes


def claims_reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the whole claim feed, then repair its rejects with the policies of the last day; one row per reject."""
    run = claims_job.prepared_run(spark, data_dir, "claims-repair")
    outcomes = repair_rejects(run.store, policy_job.policy_tables(run.policy_store))
    return outcomes.select("customer_id", "claim_date", "claim_id", "claim_amount", "error_reason", "policy_id", "outcome")
