"""Many daily claims runs computed at once.

Running the claims job day after day re-enriches and re-scores whole tables
each time.  What is left in gold after the last run can be told without
running it hundreds of times:

* A claim id's row is replaced on every run, so it is as the last run made it.
* Claims without an id match nothing in an upsert.  Each run adds one row for
  them and never touches it again, so it stays as that run scored it: among
  the versions of other claims that were the latest on that day.

``claims_job.run_day`` is the job itself, one day at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.operators import claims as claim_ops
from claimforge.operators import enrich as enrich_ops
from claimforge.operators import fraud as fraud_ops
from claimforge.operators import policies as policy_ops
from claimforge.operators.dedup import keep_latest
from claimforge.operators.landing import ingestible_files
from claimforge.schemas import ENRICHED_COLUMNS, GOLD_COLUMNS
from claimforge.session import checkpoint_root
from claimforge.sources import feeds

#: Order in which versions of a claim are compared, greatest first, as the enrichment job does.
VERSION_ORDER = ["created_timestamp", "claim_date", "source_file", "policy_id", "customer_id", "claim_amount", "claim_type", "hospital_id", "diagnosis_code"]


def policy_versions(records: DataFrame) -> DataFrame:
    """The version of each policy that each load leaves, with its ``load`` date."""
    clean = policy_ops.clean_policies(policy_ops.type_policies(records)).withColumn("load", policy_ops.load_date("source_file"))
    order = ["ingestion_date", "source_file", "sum_insured", "policy_end_date", "policy_start_date", "customer_id"]
    return keep_latest(clean, ["policy_id", "load"], order)


def fresh_days(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(run_day): days on which a policy that is active then was loaded, so that the freshness gate opens."""
    loaded = versions.filter(F.col("load").between(F.lit(first), F.lit(last)) & (F.col("policy_end_date") >= F.col("load")))
    return loaded.select(F.col("load").alias("run_day")).distinct()


def run_of_files(files: DataFrame, run_days: DataFrame) -> DataFrame:
    """(source_file, run_day): the first run at whose time, 23:59:59 of its day, a file had landed."""
    day = F.to_date(F.col("landed_at") + F.expr("INTERVAL '0.999999' SECOND"))
    landed = files.select(F.col("file_path").alias("source_file"), day.alias("landed_day"))
    # One row per calendar day.
    days = landed.select("landed_day").distinct().join(run_days, F.col("landed_day") == F.col("run_day"), "full")
    ahead = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    next_run = days.select(F.coalesce("landed_day", "run_day").alias("day"), "run_day").select(F.col("day").alias("landed_day"), F.min("run_day").over(ahead).alias("run_day"))
    return landed.join(next_run, "landed_day").filter("run_day IS NOT NULL").select("source_file", "run_day")


def silver_by_run(claims: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid claims, deduplicated per customer and day within each run's files, with their ``run_day``."""
    typed = claim_ops.validate_claims(claim_ops.type_claims(claims)).join(runs, "source_file")
    kept = keep_latest(typed, ["run_day", "customer_id", "claim_date"], ["created_timestamp", "claim_id", "source_file"])
    return kept.filter("is_valid")


def _policy_at(claims: DataFrame, versions: DataFrame) -> DataFrame:
    """Each claim with the policy version that was active on its ``run_day``."""
    known = versions.select(F.col("policy_id").alias("__policy"), "load", F.struct(*[c for c in policy_ops.POLICY_BRONZE_COLUMNS if c != "policy_id"]).alias("version"))
    found = claims.join(known, (F.col("policy_id") == F.col("__policy")) & (F.col("load") <= F.col("run_day")), "left")
    latest = found.groupBy(*claims.columns).agg(F.max_by("version", "load").alias("version"))
    active = F.col("version.policy_end_date") >= F.col("run_day")
    value = lambda name: F.when(active, F.col(f"version.{name}")).alias("policy_source_file" if name == "source_file" else name)
    joined = [value(c) for c in ("policy_start_date", "policy_end_date", "sum_insured", "source_file")]
    return latest.select(*claims.columns, *joined, F.when(active, "active").alias("policy_status"), active.alias("__policy_matched"))


def claims_without_id(silver: DataFrame, run_days: DataFrame, versions: DataFrame) -> DataFrame:
    """The enriched row that each run since the first such claim adds: the latest of the claims without an id."""
    row = F.struct(*VERSION_ORDER)
    newest = silver.filter("claim_id IS NULL").groupBy("run_day").agg(F.max(row).alias("row"))
    so_far = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)  # one row per run
    latest = run_days.join(newest, "run_day", "left").select("run_day", F.max("row").over(so_far).alias("row")).filter("row IS NOT NULL")
    claims = latest.select("run_day", F.lit(None).cast("string").alias("claim_id"), "row.*", F.lit(True).alias("is_valid"))
    enriched = enrich_ops.derive_enriched(_policy_at(claims, versions), keep=["run_day"])
    return enriched.withColumn("ingestion_time", _run_time("run_day"))


def _run_time(day: str) -> Column:
    return F.to_timestamp(F.col(day)) + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")


def _scored_in_their_run(without_id: DataFrame, silver: DataFrame) -> DataFrame:
    """Metrics of the rows without an id, over what the enriched table held after their run."""
    ours = without_id.select("customer_id").distinct()
    same = F.col("customer_id").eqNullSafe(F.col("__customer"))
    touched = silver.filter("claim_id IS NOT NULL").join(ours.withColumnRenamed("customer_id", "__customer"), same, "left_semi").select("claim_id").distinct()
    row = F.struct(*VERSION_ORDER)
    per_run = silver.join(touched, "claim_id", "left_semi").groupBy("claim_id", "run_day").agg(F.max(row).alias("row"))
    by_run = Window.partitionBy("claim_id").orderBy("run_day")
    current = per_run.select(
        F.max("row").over(by_run.rowsBetween(Window.unboundedPreceding, 0)).alias("row"), F.col("run_day").alias("since"), F.lead("run_day").over(by_run).alias("until"), F.lit(1).alias("ids")
    )
    held = current.select(F.col("row.customer_id").alias("__customer"), F.col("row.claim_date").alias("day"), F.col("row.claim_amount").alias("amount"), "since", "until", "ids").unionByName(
        without_id.select(F.col("customer_id").alias("__customer"), F.col("claim_date").alias("day"), F.col("claim_amount").alias("amount"), F.col("run_day").alias("since"), F.lit(None).cast("date").alias("until"), F.lit(0).alias("ids"))
    )
    daily = held.groupBy("__customer", "day", "since", "until").agg(F.sum("amount").alias("amount"), F.count("amount").alias("amounts"), F.sum("ids").alias("ids"))
    in_frame = F.col("day").between(F.date_sub("claim_date", fraud_ops.DEFAULT_LOOKBACK_DAYS), F.col("claim_date")) | (F.col("day").isNull() & F.col("claim_date").isNull())
    in_run = (F.col("since") <= F.col("run_day")) & (F.col("until").isNull() | (F.col("until") > F.col("run_day")))
    framed = without_id.join(daily, same & in_frame & in_run).groupBy("run_day").agg(
        F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_claim_amount"), F.sum("ids").cast("long").alias("claim_count_30d")
    )
    return without_id.join(framed, "run_day")


def gold_after_runs(claims: DataFrame, policy_records: DataFrame, files: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The gold table after one claims run at the end of every day from ``first`` to ``last``."""
    spark = claims.sparkSession
    checkpoint_root(spark)
    versions = policy_versions(policy_records)
    run_days = fresh_days(versions, first, last).checkpoint()
    final_day = run_days.agg(F.max("run_day")).first()[0] or last  # without any run no file is taken
    silver = silver_by_run(claims, run_of_files(ingestible_files(files), run_days)).checkpoint()
    run_ts = dt.datetime.combine(final_day, dt.time(23, 59, 59))

    refined = policy_ops.refine_policies(policy_ops.type_policies(policy_ops.loads_until(policy_records, final_day)), final_day)
    active = policy_ops.split_status(refined)[0]
    with_id = enrich_ops.latest_claim(enrich_ops.enrich_claims(silver.filter("claim_id IS NOT NULL"), active, run_ts))
    without_id = claims_without_id(silver, run_days, versions).checkpoint()

    final = fraud_ops.score_claims(with_id.unionByName(without_id.select(*ENRICHED_COLUMNS))).filter("claim_id IS NOT NULL")
    added = fraud_ops.apply_fraud_rules(_scored_in_their_run(without_id, silver)).select(*GOLD_COLUMNS)
    return final.unionByName(added)


def claims_incremental_replay(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """The gold table after two years of daily claims runs, each over the files that landed since the one before."""
    return gold_after_runs(feeds.claim_feed(spark, data_dir), feeds.policy_feed(spark, data_dir), feeds.landed_files(spark, data_dir), first, last)
