"""Daily policy job: load policy files into bronze, then rebuild the policy tables.

Tables (in a ``TableStore``):

* ``policy_raw``: append table of typed policy records with ``source_file``
  and ``ingestion_date``; a file already present is never loaded again.
* ``policy_silver`` / ``policy_inactive``: versioned tables, replaced on every
  run with the active and the inactive latest policy versions.  Replacing
  (not merging) is what drops a newly expired policy from the active table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.operators import policies as policy_ops
from claimforge.operators.upsert import upsert
from claimforge.plans import stages as pl
from claimforge.schemas import POLICY_BRONZE_SCHEMA, POLICY_TABLE_SCHEMA
from claimforge.session import run_folder
from claimforge.sources import feeds
from claimforge.sources.tables import TableStore
from claimforge.functions.parsing import utc_timestamp

BRONZE = "policy_raw"
ACTIVE = "policy_silver"
INACTIVE = "policy_inactive"
MERGED = "policy_merged"


def load_policy_files(store: TableStore, records: DataFrame, ingestion_date: Column | None = None) -> int | None:
    """Append typed records of files not yet in bronze; return nothing.

    ``records`` are raw policy records with ``source_file`` (from JSON files
    or a landed feed).  Files are matched by ``source_file`` with an
    anti-join against bronze's distinct file list, so a rerun over the same
    folders appends nothing.
    """
    bronze = store.read_appended(BRONZE, POLICY_BRONZE_SCHEMA)
    loaded = bronze.select("source_file").distinct()
    typed = policy_ops.type_policies(records, ingestion_date)
    fresh = typed.join(loaded, "source_file", "left_anti").select(*POLICY_BRONZE_SCHEMA.names)
    store.append(BRONZE, fresh)
    return None


def rebuild_policy_tables(store: TableStore, as_of: dt.date) -> None:
    """Replace the active and inactive tables from bronze as of ``as_of``."""
    refined = policy_ops.refine_policies(store.read_appended(BRONZE, POLICY_BRONZE_SCHEMA), as_of)
    refined = refined.persist()
    try:
        active, inactive = policy_ops.split_status(refined)
        store.overwrite(ACTIVE, active)
        store.overwrite(INACTIVE, inactive)
    finally:
        refined.unpersist()


def run_policy_day(store: TableStore, records: DataFrame, as_of: dt.date) -> None:
    """One daily run: load the folders dated on or before ``as_of``, rebuild both tables."""
    load_policy_files(store, policy_ops.loads_until(records, as_of))
    rebuild_policy_tables(store, as_of)


def policy_tables(store: TableStore) -> DataFrame:
    """Both policy tables as one frame (``policy_status`` tells them apart)."""
    return store.read(ACTIVE, POLICY_TABLE_SCHEMA).unionByName(store.read(INACTIVE, POLICY_TABLE_SCHEMA))


def policy_daily_load(spark: SparkSession, data_dir: str, as_of: dt.date = pl.DEFAULT_AS_OF) -> DataFrame:
    """Run the daily policy job at ``as_of`` into fresh tables; return both tables."""
    store = TableStore(spark, run_folder(spark, "policy-daily-load"))
    run_policy_day(store, feeds.policy_feed(spark, data_dir), as_of)
    return policy_tables(store)


def policy_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every policy folder twice; bronze keeps each file's records exactly once."""
    store = TableStore(spark, run_folder(spark, "policy-bronze"))
    records = feeds.policy_feed(spark, data_dir)
    load_policy_files(store, records)
    load_policy_files(store, records)
    return store.read_appended(BRONZE, POLICY_BRONZE_SCHEMA)


def dated_policy_load(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = dt.datetime(2024, 6, 30, 2, 0, 37)
) -> DataFrame:
    """Records of the run date's folder only, stamped with the run time cut to the minute."""
    folder = f"ingestion_{run_ts:%Y%m%d}"
    records = feeds.policy_feed(spark, data_dir).filter(
        F.regexp_extract("source_file", r"(ingestion_[0-9]{8})", 1) == F.lit(folder)
    )
    stamp = F.date_trunc("minute", utc_timestamp(run_ts))
    return policy_ops.type_policies(records, stamp)


def policy_freshness_gate(
    spark: SparkSession, data_dir: str, as_of: dt.date = pl.DEFAULT_AS_OF, run_date: dt.date | None = None
) -> DataFrame:
    """Freshness of the active policy table built at ``as_of`` for a claims run on ``run_date``."""
    from claimforge.operators.kpi import freshness

    active = pl.active_policies(spark, data_dir, as_of)
    return freshness(active, run_date or as_of)


def unique_per_policy(records: DataFrame) -> DataFrame:
    """Typed, cleaned records reduced to one row per policy_id across the given loads."""
    return policy_ops.latest_policy(policy_ops.clean_policies(policy_ops.type_policies(records)))


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the policy loads, in load order, into a keyed table and write a new version.

    Upserting loads one after another in date order leaves, for every key,
    the row of the latest load holding it; the pending loads are therefore
    reduced to their latest row per policy first and merged in one pass.
    The source must be unique per key, and a repeated merge changes nothing.
    """
    store = TableStore(spark, run_folder(spark, "policy-upsert"))
    source = unique_per_policy(feeds.policy_feed(spark, data_dir)).select(*POLICY_BRONZE_SCHEMA.names)
    target = store.read(MERGED, POLICY_BRONZE_SCHEMA)
    store.overwrite(MERGED, upsert(target, source, ["policy_id"], check_unique=True))
    return store.read(MERGED, POLICY_BRONZE_SCHEMA)


def policy_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes after the daily policy job of every load date, in one pass.

    Running the job day after day leaves, on day D, each policy's latest
    clean version among loads dated on or before D, active when its end
    date is on or after D.  A version loaded on L and superseded on L' is
    therefore current on the run days in [L, L'), active up to its end date
    and inactive after it.  Each version becomes two date intervals, the
    interval ends become +1/-1 events, and a running sum over the run dates
    gives the counts: linear in the number of versions, with no per-day
    re-computation.  ``run_policy_day`` runs the same job day by day.
    """
    files = feeds.landed_files(spark, data_dir).filter(F.col("feed") == "policies")
    run_days = files.select(F.to_date(F.regexp_extract("folder", r"([0-9]{8})", 1), "yyyyMMdd").alias("run_date")).distinct()
    return history_counts(feeds.policy_feed(spark, data_dir), run_days)


def history_counts(records: DataFrame, run_days: DataFrame) -> DataFrame:
    """Bronze rows and policy-table sizes after the daily job of each ``run_date``."""
    bronze_rows = (
        records.groupBy(policy_ops.load_date("source_file").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    clean = policy_ops.clean_policies(policy_ops.type_policies(records)).withColumn(
        "__load", policy_ops.load_date("source_file")
    )
    per_load = clean.groupBy("policy_id", "__load").agg(
        F.max(F.struct("ingestion_date", "source_file", "sum_insured", "policy_end_date", "policy_start_date", "customer_id")).alias("v")
    )
    w = Window.partitionBy("policy_id").orderBy("__load")
    versions = per_load.select(
        F.col("__load").alias("start"),
        F.lead("__load").over(w).alias("stop"),
        F.col("v.policy_end_date").alias("end_date"),
    )
    # Active on [start, min(stop, end_date + 1)), inactive on [max(start, end_date + 1), stop).
    switch = F.date_add("end_date", 1)
    act_lo, act_hi = F.col("start"), F.least(F.col("stop"), switch)
    ina_lo, ina_hi = F.greatest(F.col("start"), switch), F.col("stop")
    events = versions.select(
        F.explode(
            F.array(
                F.struct(act_lo.alias("d"), F.lit(1).alias("a"), F.lit(0).alias("i")),
                F.struct(act_hi.alias("d"), F.lit(-1).alias("a"), F.lit(0).alias("i")),
                F.struct(ina_lo.alias("d"), F.lit(0).alias("a"), F.lit(1).alias("i")),
                F.struct(ina_hi.alias("d"), F.lit(0).alias("a"), F.lit(-1).alias("i")),
            )
        ).alias("e"),
        (act_lo < F.coalesce(act_hi, F.lit(dt.date(9999, 12, 31)))).alias("has_active"),
        (ina_lo < F.coalesce(ina_hi, F.lit(dt.date(9999, 12, 31)))).alias("has_inactive"),
    ).select(
        F.col("e.d").alias("d"),
        F.when(F.col("has_active"), F.col("e.a")).otherwise(0).alias("a"),
        F.when(F.col("has_inactive"), F.col("e.i")).otherwise(0).alias("i"),
    ).filter(F.col("d").isNotNull() & ((F.col("a") != 0) | (F.col("i") != 0)))
    daily_events = events.groupBy("d").agg(F.sum("a").alias("a"), F.sum("i").alias("i"))
    timeline = (
        run_days.select(F.col("run_date").alias("d"))
        .unionByName(daily_events.select("d"))
        .unionByName(bronze_rows.select("d"))
        .distinct()
        .join(daily_events, "d", "left")
        .join(bronze_rows, "d", "left")
    )
    # One row per calendar day with an event or a run: the running sums run over days, not rows.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    totals = timeline.select(
        "d",
        F.sum(F.coalesce("a", F.lit(0))).over(running).alias("active"),
        F.sum(F.coalesce("i", F.lit(0))).over(running).alias("inactive"),
        F.sum(F.coalesce("n", F.lit(0))).over(running).alias("bronze"),
    )
    return run_days.join(totals, run_days.run_date == totals.d, "inner").select(
        "run_date",
        F.col("bronze").cast("long").alias("bronze_rows"),
        F.col("active").cast("long").alias("active_policies"),
        F.col("inactive").cast("long").alias("inactive_policies"),
    )


def replay_policy_days(spark: SparkSession, records: DataFrame, run_dates: list[dt.date], root: str) -> list[tuple]:
    """Run the daily job for each date in order into one store; return the table sizes.

    This is the literal day-by-day schedule; ``policy_history_replay``
    computes the same counts in one pass.
    """
    store = TableStore(spark, root)
    out = []
    for d in sorted(run_dates):
        run_policy_day(store, records, d)
        bronze = store.read_appended(BRONZE, POLICY_BRONZE_SCHEMA).count()
        out.append((d, bronze, store.read(ACTIVE, POLICY_TABLE_SCHEMA).count(), store.read(INACTIVE, POLICY_TABLE_SCHEMA).count()))
    return out
