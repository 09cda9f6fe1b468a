"""The claims job: refinement, enrichment, scoring, KPIs and exports over tables.

A run proceeds stage by stage, each stage reading whole tables written by
the previous one:

1. refinement stream: bronze -> silver / rejects (``streaming.routing``);
2. enrichment: all silver joined to the active policies, one row per claim
   id, upserted into ``claims_policy_silver``;
3. scoring: the whole enriched table scored, written as the snapshot
   ``claims_gold_temp``, reduced to the latest row per claim id and upserted
   into ``claims_gold``;
4. KPIs: the snapshot rolled up per day into ``claims_kpi_gold``;
5. exports: gold and KPI tables written to Parquet folders.

Enrichment, scoring and KPIs recompute from whole tables on every run, so a
late claim re-scores its neighbours and a policy that expires changes the
coverage of its past claims.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.parsing import utc_timestamp
from claimforge.operators import enrich as enrich_ops
from claimforge.operators import fraud as fraud_ops
from claimforge.operators import kpi as kpi_ops
from claimforge.operators.delta import changed_rows
from claimforge.operators.landing import ingestible_files
from claimforge.operators.upsert import upsert
from claimforge.plans import stages as pl
from claimforge.plans.policy_job import ACTIVE, run_policy_day
from claimforge.schemas import CLAIMS_BRONZE_SCHEMA, ENRICHED_COLUMNS, GOLD_COLUMNS, POLICY_TABLE_SCHEMA
from claimforge.session import run_folder
from claimforge.sources import feeds
from claimforge.sources.tables import TableStore, export_parquet
from claimforge.streaming import routing

BRONZE = "claims_brnz_raw"
ENRICHED = "claims_policy_silver"
GOLD_SNAPSHOT = "claims_gold_temp"
GOLD = "claims_gold"
GOLD_EXPORTED = "claims_gold_exported"
KPI = "claims_kpi_gold"


@dataclass
class ClaimsRun:
    """Tables and folders of one claims deployment, and the run's clock."""

    store: TableStore
    policy_store: TableStore
    run_ts: dt.datetime = pl.DEFAULT_RUN_TS
    lookback_days: int = fraud_ops.DEFAULT_LOOKBACK_DAYS
    null_safe_keys: bool = False
    counts: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def path(self, name: str) -> str:
        return self.store.path(name)

    # -- stages --------------------------------------------------------------
    def refine(self, max_files_per_trigger: int | None = None) -> None:
        routing.drain_bronze_to_silver(
            self.spark,
            self.store,
            self.path(BRONZE),
            self.path("_checkpoints/claims_silver"),
            self.run_ts,
            max_files_per_trigger,
        )

    def enrich(self) -> None:
        """Join the latest silver row of every claim id to the active policies and upsert by claim id.

        Row counts before and after the claim-id dedup are observed during
        the write itself, not by extra passes.
        """
        silver = routing.read_routed(self.spark, self.store, routing.SILVER)
        active = self.policy_store.read(ACTIVE, POLICY_TABLE_SCHEMA)
        before_obs, after_obs = Observation("enriched_before"), Observation("enriched_after")
        silver = silver.observe(before_obs, F.count(F.lit(1)).alias("rows"))
        latest = enrich_ops.latest_silver_claim(silver).observe(after_obs, F.count(F.lit(1)).alias("rows"))
        enriched = enrich_ops.enrich_claims(latest, active, self.run_ts)
        target = self.store.read(ENRICHED, _schema_of(self.spark, ENRICHED_COLUMNS, enriched))
        self.store.overwrite(ENRICHED, upsert(target, enriched, ["claim_id"], null_safe=self.null_safe_keys))
        self.counts["enriched_before"] = before_obs.get.get("rows", 0)
        self.counts["enriched_after"] = after_obs.get.get("rows", 0)

    def score(self) -> None:
        """Score the whole enriched table, keep the snapshot, upsert gold."""
        enriched = self.store.read(ENRICHED)
        self.store.overwrite(GOLD_SNAPSHOT, fraud_ops.score_claims(enriched, self.lookback_days))
        snapshot = self.store.read(GOLD_SNAPSHOT)
        latest = fraud_ops.latest_scored_claim(snapshot)
        target = self.store.read(GOLD, snapshot.schema)
        self.store.overwrite(GOLD, upsert(target, latest, ["claim_id"], null_safe=self.null_safe_keys))

    def publish_kpis(self, export_dir: str | None = None) -> None:
        self.store.overwrite(KPI, kpi_ops.daily_kpis(self.store.read(GOLD_SNAPSHOT)))
        if export_dir:
            export_parquet(self.store.read(KPI), export_dir, "replace")

    def export_gold(self, export_dir: str, mode: str = "replace") -> None:
        export_parquet(self.store.read(GOLD), export_dir, mode)

    def export_gold_changes(self, export_dir: str) -> str:
        """Write the gold rows that are new or changed since the last export to their own folder, and return it.

        What was exported stays in the table ``claims_gold_exported``, whose
        rows the next export is compared with; it moves on only after the
        export is complete, so an export that fails is made again.
        """
        gold = self.store.read(GOLD)
        changes = changed_rows(gold, self.store.read(GOLD_EXPORTED, gold.schema), "claim_id", "ingestion_time")
        folder = f"{export_dir.rstrip('/')}/{self.run_ts:%Y%m%dT%H%M%S}"
        export_parquet(changes, folder, "replace")
        self.store.overwrite(GOLD_EXPORTED, gold)
        return folder

    def after_refinement(self, gold_export: str | None = None, kpi_export: str | None = None, export_mode: str = "replace") -> None:
        """Enrichment, scoring, KPIs and exports: everything downstream of silver."""
        self.enrich()
        self.score()
        self.publish_kpis(kpi_export)
        if gold_export:
            self.export_gold(gold_export, export_mode)


def _schema_of(spark: SparkSession, columns: list[str], df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])


def stage_bronze(store: TableStore, claims_bronze: DataFrame) -> None:
    """Append bronze claim lines to the bronze table."""
    store.append(BRONZE, claims_bronze.select(*CLAIMS_BRONZE_SCHEMA.names))


def new_run(spark: SparkSession, name: str, run_ts: dt.datetime = pl.DEFAULT_RUN_TS, **kw) -> ClaimsRun:
    root = run_folder(spark, name)
    return ClaimsRun(TableStore(spark, f"{root}/claims"), TableStore(spark, f"{root}/policies"), run_ts, **kw)


def prepared_run(spark: SparkSession, data_dir: str, name: str, **kw) -> ClaimsRun:
    """A run over fresh tables with the whole claim feed in bronze and policies loaded."""
    run = new_run(spark, name, **kw)
    run_policy_day(run.policy_store, feeds.policy_feed(spark, data_dir), pl.DEFAULT_AS_OF)
    stage_bronze(run.store, feeds.claim_feed(spark, data_dir))
    run.refine()
    return run


def claims_silver_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine bronze (the whole claim feed, one drain) into silver and rejects; return both."""
    run = new_run(spark, "claims-silver")
    stage_bronze(run.store, feeds.claim_feed(spark, data_dir))
    run.refine()
    return routing.read_routed(spark, run.store, routing.SILVER).unionByName(
        routing.read_routed(spark, run.store, routing.REJECTS)
    )


def claims_policy_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table after one enrichment run into an empty table."""
    run = prepared_run(spark, data_dir, "claims-enrichment")
    run.enrich()
    return run.store.read(ENRICHED).select(*ENRICHED_COLUMNS)


def claims_gold_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table after one scoring run (30-day frame) into empty tables."""
    run = prepared_run(spark, data_dir, "claims-gold")
    run.enrich()
    run.score()
    return run.store.read(GOLD).select(*GOLD_COLUMNS)


def claims_kpi_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table after a run; the KPI export folder is replaced alongside it."""
    run = prepared_run(spark, data_dir, "claims-kpi")
    run.enrich()
    run.score()
    run.publish_kpis(run.path("_exports/claims_KPI_gold"))
    return spark.read.parquet(run.path("_exports/claims_KPI_gold"))


def claims_gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold export folder after one run; exports replace the folder each run."""
    run = prepared_run(spark, data_dir, "claims-export")
    run.after_refinement(run.path("_exports/claims_gold"), run.path("_exports/claims_KPI_gold"))
    return spark.read.parquet(run.path("_exports/claims_gold")).select(*GOLD_COLUMNS)


def upsert_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched claims twice per key-matching mode and count what piles up."""
    root = run_folder(spark, "upsert-modes")
    loaded = TableStore(spark, root)
    loaded.overwrite("source", pl.enriched_claims(spark, data_dir))
    source = loaded.read("source")
    frames = []
    for mode, null_safe in [("equal", False), ("null_safe", True)]:
        store = TableStore(spark, f"{root}/{mode}")
        for _ in range(2):
            target = store.read(ENRICHED, source.schema)
            store.overwrite(ENRICHED, upsert(target, source, ["claim_id"], null_safe=null_safe))
        table = store.read(ENRICHED)
        frames.append(
            table.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("claim_id").isNull()).alias("null_key_rows"),
                F.count_distinct("claim_id").alias("distinct_keys"),
            ).select(F.lit(mode).alias("mode"), "*")
        )
    return frames[0].unionByName(frames[1])


def run_day(run: ClaimsRun, day: dt.date, policy_records: DataFrame, new_claims: DataFrame) -> bool:
    """The policy job of ``day`` and, if that loaded policies, the claims job at the end of the day.

    ``new_claims`` are the bronze lines of the files landed since the last
    run that passed the freshness gate; they form one micro-batch.  Returns
    False, with the claims tables as they were, when the gate stops the run.
    """
    run_policy_day(run.policy_store, policy_records, day)
    active = run.policy_store.read(ACTIVE, POLICY_TABLE_SCHEMA)
    if kpi_ops.freshness(active, day).first()["status"] != "fresh":
        return False
    run.run_ts = dt.datetime.combine(day, dt.time(23, 59, 59))
    stage_bronze(run.store, new_claims)
    run.refine()
    run.after_refinement(run.path("_exports/claims_gold"), run.path("_exports/claims_KPI_gold"))
    return True


def lines_landed(spark: SparkSession, data_dir: str, after: dt.date | None, until: dt.date) -> DataFrame:
    """Bronze lines of claims files that landed after the end of one day and by the end of another, up to the first drifted header."""
    files = ingestible_files(feeds.landed_files(spark, data_dir), dt.datetime.combine(until, dt.time(23, 59, 59)))
    if after is not None:
        files = files.filter(F.col("landed_at") > utc_timestamp(dt.datetime.combine(after, dt.time(23, 59, 59))))
    return feeds.claim_feed(spark, data_dir).join(files.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")


def gold_delta_export(
    spark: SparkSession, data_dir: str, days: tuple[dt.date, ...] = (dt.date(2023, 7, 1), dt.date(2024, 12, 31))
) -> DataFrame:
    """Run the jobs on each of ``days``, exporting the gold changes after each run; returns the last export."""
    run = new_run(spark, "claims-delta")
    last = folder = None
    for day in days:
        if run_day(run, day, feeds.policy_feed(spark, data_dir), lines_landed(spark, data_dir, last, day)):
            last = day
            folder = run.export_gold_changes(run.path("_exports/claims_gold_changes"))
    if folder is None:
        raise kpi_ops.StalePolicyData(f"no policies were loaded on any of {days}")
    return spark.read.parquet(folder)


@dataclass
class RunReport:
    """What one claims run did: where ingestion stopped and the enrichment counts."""

    stopped_at: str | None
    counts: dict


def run_claims_job(
    run: ClaimsRun,
    landing_glob: str,
    landing_root: str,
    listing: DataFrame,
    run_date: dt.date,
    gold_export: str | None = None,
    kpi_export: str | None = None,
    export_mode: str = "replace",
) -> RunReport:
    """One full claims run over landed files.

    The run stops with ``StalePolicyData`` before touching any table unless
    the active policy table was loaded on ``run_date``.  Ingestion takes the
    newly landed files up to the first drifted header (reported, not fatal),
    and every later stage runs on the whole tables.
    """
    from claimforge.streaming.ingest import ingest_claims

    kpi_ops.require_fresh(run.policy_store.read(ACTIVE, POLICY_TABLE_SCHEMA), run_date)
    report = ingest_claims(run.spark, run.store, landing_glob, landing_root, listing, BRONZE)
    run.refine()
    run.after_refinement(gold_export, kpi_export, export_mode)
    return RunReport(report.stopped_at, dict(run.counts))


def streaming_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-day totals of valid bronze claims, kept by a stateful stream over bronze."""
    from claimforge.streaming.stateful import DAILY_TOTALS, DAILY_TOTALS_SCHEMA, daily_totals_stream, read_latest

    run = new_run(spark, "claims-live-totals")
    stage_bronze(run.store, feeds.claim_feed(spark, data_dir))
    daily_totals_stream(spark, run.store, run.path(BRONZE))
    return read_latest(spark, run.store, DAILY_TOTALS, ["claim_date"], DAILY_TOTALS_SCHEMA)
