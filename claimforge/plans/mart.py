"""A star schema over scored claims: one fact table with its policy, customer, hospital and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.functions.parsing import normalize_code
from claimforge.plans import claims_job
from claimforge.plans.business_reports import policy_version_history
from claimforge.session import run_folder
from claimforge.sources.tables import TableStore

FACTS = "fact_claims"
#: The key columns of each dimension, as facts and dimensions name them.
DIMENSIONS = {
    "dim_policy": ["policy_id", "policy_version"],
    "dim_customer": ["customer_id"],
    "dim_hospital": ["hospital_id"],
    "dim_date": ["claim_date"],
}
FACT_COLUMNS = "claim_id customer_id policy_id policy_version hospital_id claim_type claim_date claim_amount sum_insured covered fraud_flag risk_score".split()


class MissingDimensionRows(RuntimeError):
    """Facts name keys that their dimension lacks or holds more than once."""


def version_in_force(claims: DataFrame, versions: DataFrame) -> DataFrame:
    """``claims`` with the policy version that was current on their ``claim_date``, if any.

    Claims and versions are put in one line by policy and date, where each claim
    takes the last version before it.  The line holds a policy's days, not its
    claims, so a policy with very many claims stays short.
    """
    days = claims.select("policy_id", F.col("claim_date").alias("day")).dropna().distinct()
    known = versions.select("policy_id", F.col("valid_from").alias("day"), F.struct(*versions.columns).alias("v"))
    so_far = Window.partitionBy("policy_id").orderBy("day", F.col("v").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    line = days.withColumn("v", F.lit(None).cast(known.schema["v"].dataType)).unionByName(known)
    found = line.select("policy_id", F.col("day").alias("claim_date"), F.last("v", ignorenulls=True).over(so_far).alias("version"), F.col("v").isNull().alias("asked"))
    return claims.join(found.filter("asked AND version IS NOT NULL").drop("asked"), ["policy_id", "claim_date"], "left")


def claim_facts(gold: DataFrame, enriched: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per gold row, covered or not by the policy as it stood on the service date."""
    place = enriched.select(F.col("claim_id").alias("__id"), "hospital_id", normalize_code("claim_type").alias("claim_type"))
    claims = gold.join(place, F.col("claim_id").eqNullSafe(F.col("__id")), "left")
    covered = F.col("claim_date").between(F.col("version.policy_start_date"), F.col("version.policy_end_date"))
    return version_in_force(claims, versions).withColumns(
        {"policy_version": F.col("version.version"), "sum_insured": F.col("version.sum_insured"), "covered": F.when(covered, "YES").otherwise("NO")}
    ).select(*FACT_COLUMNS)


def check_keys(facts: DataFrame, dimension: DataFrame, keys: list[str], name: str) -> None:
    """Fail unless every fact key without NULLs has exactly one row in the dimension."""
    held = dimension.groupBy(*keys).count()
    wrong = facts.select(*keys).dropna().distinct().join(held, keys, "left").filter("count IS NULL OR count > 1").limit(1).collect()
    if wrong:
        raise MissingDimensionRows(f"{name} does not hold {wrong[0].asDict()} once")


def build_mart(store: TableStore, gold: DataFrame, enriched: DataFrame, versions: DataFrame) -> None:
    """Write the fact table and its dimensions, then check their keys."""
    store.overwrite(FACTS, claim_facts(gold, enriched, versions))
    facts = store.read(FACTS)
    activity = [F.count(F.lit(1)).alias("claims"), F.min("claim_date").alias("first_claim_date"), F.max("claim_date").alias("last_claim_date")]
    store.overwrite("dim_policy", versions.withColumnRenamed("version", "policy_version"))
    store.overwrite("dim_customer", facts.dropna(subset=["customer_id"]).groupBy("customer_id").agg(*activity))
    store.overwrite("dim_hospital", facts.dropna(subset=["hospital_id"]).groupBy("hospital_id").agg(*activity))
    day = F.col("claim_date")
    calendar = {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day), "weekday": F.weekday(day) + 1}
    store.overwrite("dim_date", facts.select("claim_date").dropna().distinct().withColumns(calendar))
    for name, keys in DIMENSIONS.items():
        check_keys(facts, store.read(name), keys, name)


def claims_dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the claims job into fresh tables and build the mart from them; returns the facts."""
    run = claims_job.prepared_run(spark, data_dir, "claims-mart")
    run.enrich()
    run.score()
    mart = TableStore(spark, run_folder(spark, "mart"))
    build_mart(mart, run.store.read(claims_job.GOLD), run.store.read(claims_job.ENRICHED), policy_version_history(spark, data_dir))
    return mart.read(FACTS)
