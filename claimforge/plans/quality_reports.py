"""Data-quality and lineage reports over the landed claim and policy feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.parsing import (
    month_start,
    parse_amount,
    parse_date_prefix,
    parse_timestamp,
    strip_ws,
)
from claimforge.functions.rules import INVALID_AMOUNT, MISSING_POLICY
from claimforge.operators import claims as claim_ops
from claimforge.operators.landing import header_check
from claimforge.plans import stages as pl
from claimforge.plans.claims_job import BRONZE
from claimforge.schemas import CLAIM_TEXT_COLUMNS
from claimforge.session import run_folder
from claimforge.sources import feeds
from claimforge.sources.schemas import StoredSchema, infer_column_types, text_schema
from claimforge.sources.tables import TableStore


def reject_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected claims per landing day and reason: rows, customers, amount."""
    rejects = claim_ops.split_valid(pl.refined_claims(spark, data_dir))[1]
    files = feeds.landed_files(spark, data_dir).select(
        F.col("file_path").alias("source_file"), F.to_date("landed_at").alias("landed_date")
    )
    return (
        rejects.join(files, "source_file", "left")
        .groupBy("landed_date", "error_reason")
        .agg(
            F.count(F.lit(1)).alias("rejects"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("claim_amount").alias("amount"),
        )
    )


def claim_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids submitted more than once, with first and last submission.

    Exact repeat rows count once.  The first (last) amount belongs to the
    row with the least (greatest) timestamp; ties go to the greater source
    file, then the greater amount with NULLs last.
    """
    distinct_rows = pl.typed_claims(spark, data_dir).filter(F.col("claim_id").isNotNull()).dropDuplicates()
    ts = F.unix_micros("created_timestamp")
    has_amount = F.col("claim_amount").isNotNull()
    first_key = F.when(ts.isNotNull(), F.struct((-ts).alias("t"), "source_file", has_amount.alias("a"), "claim_amount"))
    last_key = F.when(ts.isNotNull(), F.struct(ts.alias("t"), "source_file", has_amount.alias("a"), "claim_amount"))
    return (
        distinct_rows.groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("created_timestamp").alias("first_created"),
            F.max("created_timestamp").alias("last_created"),
            F.max_by("claim_amount", first_key).alias("first_amount"),
            F.max_by("claim_amount", last_key).alias("last_amount"),
            F.count_distinct("claim_date").alias("dates"),
        )
        .filter(F.col("versions") >= 2)
    )


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, lines repeated inside it, and lines also in other files.

    Lines compare on the nine text columns with NULLs equal.  Lines are first
    counted per (file, line) with partial aggregation, so an often repeated
    line becomes one row per file; a window over those rows then counts the
    files holding each line.  No line is ever paired with another.
    """
    from pyspark.sql.window import Window

    feed = feeds.claim_feed(spark, data_dir)
    per_file = feed.groupBy("source_file", *CLAIM_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    same_line = Window.partitionBy(*CLAIM_TEXT_COLUMNS)
    counted = per_file.select("source_file", "n", F.count(F.lit(1)).over(same_line).alias("files"))
    return (
        counted.groupBy("source_file")
        .agg(
            F.sum("n").alias("lines"),
            (F.sum("n") - F.count(F.lit(1))).alias("repeated_in_file"),
            F.count_if(F.col("files") > 1).alias("seen_elsewhere"),
        )
        .filter((F.col("repeated_in_file") > 0) | (F.col("seen_elsewhere") > 0))
    )


def dedup_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days where the customer-and-date dedup dropped distinct claim ids."""
    validated = pl.validated_claims(spark, data_dir)
    keys = ["customer_id", "claim_date"]
    stats = (
        validated.groupBy(*keys)
        .agg(F.count_distinct("claim_id").alias("claim_ids"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("claim_ids") >= 2)
    )
    kept = claim_ops.dedup_customer_day(validated).select(
        F.col("customer_id").alias("__c"),
        F.col("claim_date").alias("__d"),
        F.col("claim_id").alias("kept_claim_id"),
        F.col("is_valid").alias("kept_valid"),
    )
    valid_ids = validated.filter(F.col("is_valid") & F.col("claim_id").isNotNull()).select(*keys, "claim_id").distinct()
    lost = (
        valid_ids.join(kept, _same_customer_day(), "inner")
        .filter(~F.col("claim_id").eqNullSafe(F.col("kept_claim_id")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lost_valid"))
        .select(F.col("customer_id").alias("__lc"), F.col("claim_date").alias("__ld"), "lost_valid")
    )
    out = stats.join(kept, _same_customer_day(), "left").drop("__c", "__d")
    out = out.join(
        lost, F.col("customer_id").eqNullSafe(F.col("__lc")) & F.col("claim_date").eqNullSafe(F.col("__ld")), "left"
    )
    return out.select(
        *keys, "claim_ids", "rows", "kept_claim_id", "kept_valid", F.coalesce("lost_valid", F.lit(0)).alias("lost_valid")
    )


def _same_customer_day():
    return F.col("customer_id").eqNullSafe(F.col("__c")) & F.col("claim_date").eqNullSafe(F.col("__d"))


def late_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late claims are submitted and landed, per landing month."""
    typed = pl.typed_claims(spark, data_dir).filter(
        F.col("claim_date").isNotNull() & F.col("created_timestamp").isNotNull()
    )
    files = feeds.landed_files(spark, data_dir).select(F.col("file_path").alias("source_file"), "landed_at")
    lagged = typed.join(files, "source_file", "inner").select(
        month_start("landed_at").alias("landed_month"),
        F.datediff(F.to_date("created_timestamp"), F.col("claim_date")).alias("submit_lag"),
        ((F.unix_micros("landed_at") - F.unix_micros("created_timestamp")) / F.lit(3_600_000_000.0)).alias("land_lag"),
    )
    return lagged.groupBy("landed_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("submit_lag") > 30).alias("late_30"),
        F.count_if(F.col("submit_lag") > 90).alias("late_90"),
        F.max("submit_lag").cast("int").alias("max_submit_lag"),
        F.count_if(F.col("land_lag") > 24).alias("land_over_24h"),
        F.max("land_lag").alias("max_land_lag_hours"),
    )


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claims file traced through dedup, validation and enrichment."""
    files = feeds.landed_files(spark, data_dir).filter(F.col("feed") == "claims").select("file_path")
    lines = feeds.claim_feed(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    refined = pl.refined_claims(spark, data_dir)
    stages = refined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("is_valid")).alias("silver"),
        F.count_if(~F.col("is_valid")).alias("rejects"),
    )
    enriched = (
        pl.enriched_claims(spark, data_dir)
        .groupBy(F.col("claim_source_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("enriched"), F.count_if(F.col("is_joined_successfully")).alias("matched"))
    )
    out = (
        files.join(lines, files.file_path == lines.source_file, "left")
        .drop("source_file")
        .join(stages, files.file_path == stages.source_file, "left")
        .drop("source_file")
        .join(enriched, files.file_path == enriched.source_file, "left")
        .drop("source_file")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "file_path",
        *[F.coalesce(c, zero).alias(c) for c in ["lines", "kept", "silver", "rejects", "enriched", "matched"]],
    )


def landing_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and feed: files, empty files, drifted headers and rows."""
    files = header_check(feeds.landed_files(spark, data_dir))
    claim_rows = feeds.claim_feed(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    policy_rows = feeds.policy_feed(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    file_rows = claim_rows.unionByName(policy_rows).groupBy("source_file").agg(F.sum("n").alias("n"))
    joined = files.join(file_rows, files.file_path == file_rows.source_file, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.groupBy(F.to_date("landed_at").alias("landed_date"), "feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(n == 0).alias("empty_files"),
        F.count_if((F.col("feed") == "claims") & ~F.col("header_ok")).alias("bad_headers"),
        F.sum(n).cast("long").alias("rows"),
    )


def claim_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw claim column: nulls, unparseable values, distinct values, longest value.

    Each line is melted into (column, value) pairs and counted per pair with
    partial aggregation, so a frequent value costs one row per task; every
    per-column figure, exact distinct counts included, then comes from one
    small aggregation over those pairs.
    """
    feed = feeds.claim_feed(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CLAIM_TEXT_COLUMNS])
    per_value = (
        feed.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    value, column = F.col("value"), F.col("column_name")
    unreadable = (
        F.when(column == "claim_amount", parse_amount(value).isNull())
        .when(column == "claim_date", parse_date_prefix(value).isNull())
        .when(column == "created_timestamp", parse_timestamp(value).isNull())
        .otherwise(F.lit(False))
    )
    zero = F.lit(0).cast("long")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), zero).alias("nulls"),
        F.coalesce(F.sum(F.when(value.isNotNull() & unreadable, F.col("n"))), zero).alias("unparsed"),
        F.count(value).alias("distinct_values"),
        F.max(F.char_length(value)).cast("int").alias("max_length"),
    )


def preview_claims(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` bronze lines by claim id, source file and timestamp text."""
    feed = feeds.claim_feed(spark, data_dir)
    order = ["claim_id", "source_file", "created_timestamp"]
    rest = [c for c in feed.columns if c not in order]
    return (
        feed.orderBy(*[F.col(c).asc_nulls_last() for c in order + rest])
        .limit(n)
        .select("claim_id", "policy_id", "customer_id", "claim_amount", "claim_date", "created_timestamp", "source_file")
    )


def claims_schema_drift_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claims file: header fits the pinned schema, ingested before the stop, first bad file."""
    files = header_check(feeds.landed_files(spark, data_dir).filter(F.col("feed") == "claims"))
    return files.select("file_path", "landed_at", "header_ok", "ingested", "first_bad")


def infer_claim_schema(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Column types inferred from claim lines of files with an accepted header.

    The schema is stored in the tables folder ``store_root`` (by default a new
    run folder), where the first ingestion run into that folder finds it.
    """
    ok = header_check(feeds.landed_files(spark, data_dir).filter(F.col("feed") == "claims")).filter("header_ok")
    feed = feeds.claim_feed(spark, data_dir).join(ok.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
    inferred = infer_column_types(feed, CLAIM_TEXT_COLUMNS).persist()
    StoredSchema(TableStore(spark, store_root or run_folder(spark, "claims-schema")), BRONZE).add(text_schema(inferred))
    return inferred


def dedup_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each refinement and enrichment stage, in one row.

    The stages are tagged and unioned so one aggregation counts them all.
    """
    feed = feeds.claim_feed(spark, data_dir).select(F.lit("feed").alias("stage"), F.lit(None).cast("string").alias("reason"))
    refined = pl.refined_claims(spark, data_dir).select(F.lit("kept").alias("stage"), F.col("error_reason").alias("reason"))
    before = pl.enriched_before_dedup(spark, data_dir).select(F.lit("before").alias("stage"), F.lit(None).cast("string").alias("reason"))
    after = pl.enriched_claims(spark, data_dir).select(F.lit("after").alias("stage"), F.lit(None).cast("string").alias("reason"))
    tagged = feed.unionByName(refined).unionByName(before).unionByName(after)
    stage, reason = F.col("stage"), F.col("reason")
    return tagged.agg(
        F.count_if(stage == "feed").alias("feed_rows"),
        F.count_if(stage == "kept").alias("after_customer_day"),
        F.count_if((stage == "kept") & reason.isNull()).alias("silver_rows"),
        F.count_if((stage == "kept") & reason.isNotNull()).alias("reject_rows"),
        F.count_if((stage == "kept") & (reason == INVALID_AMOUNT)).alias("rejected_amount"),
        F.count_if((stage == "kept") & (reason == MISSING_POLICY)).alias("rejected_policy"),
        F.count_if(stage == "before").alias("enriched_before"),
        F.count_if(stage == "after").alias("enriched_after"),
    )


def claim_type_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily silver claims and spend per claim type, spellings unified."""
    silver = pl.silver_claims(spark, data_dir).filter(F.col("claim_date").isNotNull())
    per_type = silver.groupBy("claim_date", F.upper(strip_ws("claim_type")).alias("claim_type")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount")
    )
    day_total = per_type.groupBy(F.col("claim_date").alias("__d")).agg(F.sum("claims").alias("__day"))
    return per_type.join(day_total, per_type.claim_date == day_total["__d"], "inner").select(
        "claim_date", "claim_type", "claims", "amount", (F.col("claims") / F.col("__day")).alias("share")
    )


def customer_claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers filed each number of silver claims."""
    per_customer = (
        pl.silver_claims(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.groupBy(F.col("n").alias("claims_per_customer")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("claims")
    )


def diagnosis_amount_outliers(spark: SparkSession, data_dir: str, min_rows: int = 20, factor: float = 10.0) -> DataFrame:
    """Silver claims above ``factor`` times the lower median of their diagnosis code.

    The lower median is the amount at position ceil(n/2) in ascending order.
    It is found exactly without holding a code's values in memory: claims are
    counted per (code, amount) with partial aggregation, a running count over
    each code's distinct amounts (a window that spills to disk) locates the
    position, and the median of each code is joined back to its claims.
    """
    from pyspark.sql.window import Window

    silver = pl.silver_claims(spark, data_dir).filter(
        F.col("diagnosis_code").isNotNull() & F.col("claim_amount").isNotNull()
    )
    per_amount = silver.groupBy(F.col("diagnosis_code").alias("__code"), F.col("claim_amount").alias("__amount")).agg(
        F.count(F.lit(1)).alias("__k")
    )
    code = Window.partitionBy("__code")
    running = code.orderBy("__amount").rowsBetween(Window.unboundedPreceding, 0)
    located = per_amount.select(
        "__code",
        "__amount",
        F.sum("__k").over(running).alias("__upto"),
        F.sum("__k").over(code).alias("__n"),
    )
    medians = (
        located.filter((F.col("__n") >= min_rows) & (F.col("__upto") >= F.ceil(F.col("__n") / 2)))
        .groupBy("__code")
        .agg(F.min("__amount").alias("median"))
    )
    joined = silver.join(medians, silver.diagnosis_code == medians["__code"], "inner")
    return joined.filter(F.col("claim_amount") > F.lit(factor) * F.col("median")).select(
        "claim_id",
        "customer_id",
        "diagnosis_code",
        "claim_amount",
        "median",
        (F.col("claim_amount") / F.col("median")).alias("ratio"),
    )


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct claimants per day (HyperLogLog++, ``rsd`` relative error)."""
    silver = pl.silver_claims(spark, data_dir).filter(F.col("claim_date").isNotNull() & F.col("customer_id").isNotNull())
    return silver.groupBy("claim_date").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per normalised claim type."""
    silver = pl.silver_claims(spark, data_dir).filter(F.col("claim_amount").isNotNull())
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(F.upper(strip_ws("claim_type")).alias("claim_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("claim_type", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
    )
