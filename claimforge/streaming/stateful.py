"""Stateful claim streams: live daily totals, first-seen claims, hourly intake, reject alerts.

Each function starts a query that drains what is available and stops
(``availableNow``), resuming from its checkpoint on the next call.  Results
go to tables in a ``TableStore``; each micro-batch writes its own folder
once, so a replayed batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.parsing import parse_timestamp
from claimforge.functions.rules import INVALID_AMOUNT
from claimforge.operators import claims as claim_ops
from claimforge.operators.dedup import keep_latest
from claimforge.schemas import CLAIMS_BRONZE_SCHEMA
from claimforge.sources.tables import TableStore
from claimforge.streaming.ingest import ANY_AGE, by_header, landing_line_stream, unusual

DAILY_TOTALS = "claims_daily_live"
DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("claim_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("claims", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("submissions", T.LongType())])
FIRST_SEEN = "claims_first_seen"
HOURLY_INTAKE = "claims_hourly_intake"
REJECT_ALERTS = "claims_reject_alerts"


def _drain(query) -> None:
    query.awaitTermination()


def _log_batch(store: TableStore, name: str):
    """Write each micro-batch's updated rows to their own ``batch_id=N`` folder.

    A replayed batch finds its folder committed and writes nothing; ``read_latest``
    then takes each key's row from the newest batch.  Each batch writes only
    the keys it changed, never the whole result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_once(batch, f"{store.path(name)}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, store: TableStore, name: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value per key of an update-mode result logged by ``_log_batch``."""
    path = store.path(name)
    if not [c for c in store.children(path) if c.startswith("batch_id=")]:
        return spark.createDataFrame([], schema)
    logged = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(path)
    return keep_latest(logged, keys, ["batch_id"], tiebreak_rest=False).select(*schema.names)


def daily_totals_stream(spark: SparkSession, store: TableStore, bronze_path: str) -> None:
    """Keep per-day totals of valid bronze lines current: lines, distinct claims, amount.

    Lines and amounts add up directly; distinct claim ids come from a second
    branch that drops repeated (day, claim id) pairs with state, so the
    counts do not depend on how the stream is cut into micro-batches.
    Nothing is dropped for lateness: there is no watermark.
    """
    bronze = spark.readStream.schema(CLAIMS_BRONZE_SCHEMA).option("maxFileAge", ANY_AGE).parquet(bronze_path)
    valid = claim_ops.validate_claims(claim_ops.type_claims(bronze)).filter(F.col("is_valid"))
    lines = valid.select("claim_date", F.lit(1).alias("lines"), "claim_amount", F.lit(0).alias("claims"))
    ids = (
        valid.filter(F.col("claim_id").isNotNull())
        .dropDuplicates(["claim_date", "claim_id"])
        .select("claim_date", F.lit(0).alias("lines"), F.lit(None).cast("double").alias("claim_amount"), F.lit(1).alias("claims"))
    )
    totals = (
        lines.unionByName(ids)
        .groupBy("claim_date")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("claims").cast("long").alias("claims"),
            F.sum("claim_amount").alias("amount"),
        )
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_log_batch(store, DAILY_TOTALS))
        .option("checkpointLocation", store.path(f"_checkpoints/{DAILY_TOTALS}"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def _landed_lines(spark: SparkSession, landing_glob: str, landing_root: str, listing: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """Streamed claim lines with their file's arrival time, columns placed by header.

    Filter these lines within the micro-batch: a filter on the stream moves
    below the parsing, which then runs again for every use of a value.
    """
    files = listing.filter(F.col("feed") == "claims").select(F.col("file_path").alias("__file"), "landed_at", unusual("header"))
    stream = landing_line_stream(spark, landing_glob, landing_root, max_files_per_trigger)
    return by_header(stream.join(F.broadcast(files), stream.source_file == files["__file"], "inner")).drop("__file", "header")


FIRST_SEEN_SCHEMA = T.StructType(CLAIMS_BRONZE_SCHEMA.fields)


def first_seen_stream(
    spark: SparkSession,
    store: TableStore,
    landing_glob: str,
    landing_root: str,
    listing: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each non-NULL claim id once: its row from the earliest landed file.

    Each micro-batch is reduced to one row per claim id, then passed to a
    second stream that keeps the seen ids in its checkpointed state, so a
    repeat or resubmission landing later is never emitted again.  Within the
    first file, the row with the earliest parsed timestamp wins, then the
    smaller amount text, then the smaller date text.  Rows are ordered by their
    file's landing position first, so a micro-batch may hold many files and
    still emit exactly what one file per micro-batch would.
    """
    columns = FIRST_SEEN_SCHEMA.names
    candidates = store.path(f"{FIRST_SEEN}_candidates")
    order = ["landed_at", "source_file", "__ts", "claim_amount", "claim_date"]
    earliest = Window.partitionBy("claim_id").orderBy(*[F.col(c).asc_nulls_last() for c in [*order, *(c for c in columns if c not in order)]])

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        first = batch.filter("claim_id IS NOT NULL").withColumn("__place", F.row_number().over(earliest)).filter("__place = 1").select(*columns)
        store.write_once(first, f"{candidates}/batch_id={batch_id}")
        # Drained after every batch, so that it never meets an id twice at a time.
        unseen = spark.readStream.schema(FIRST_SEEN_SCHEMA).option("maxFileAge", ANY_AGE).parquet(f"{candidates}/batch_id=*").dropDuplicates(["claim_id"])
        query = (
            unseen.select(*columns)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", store.path(f"_checkpoints/{FIRST_SEEN}"))
            .trigger(availableNow=True)
            .start(store.path(FIRST_SEEN))
        )
        _drain(query)

    lines = _landed_lines(spark, landing_glob, landing_root, listing, max_files_per_trigger)
    timed = lines.withColumn("__ts", parse_timestamp("created_timestamp"))
    query = (
        timed.writeStream.foreachBatch(pass_on)
        .option("checkpointLocation", store.path(f"_checkpoints/{FIRST_SEEN}_candidates"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def hourly_intake_stream(
    spark: SparkSession,
    store: TableStore,
    landing_glob: str,
    landing_root: str,
    listing: DataFrame,
    lateness: str = "48 hours",
    max_files_per_trigger: int | None = None,
) -> None:
    """Count submissions per UTC hour of submission time, with a lateness allowance.

    A line whose hour closed ``lateness`` or more before the latest submission
    time of all earlier files is dropped.  A first stream counts each file's
    hours and judges them file by file, however many a micro-batch holds; a
    second one adds them up and releases the state of closed hours.
    """
    arrivals = f"{HOURLY_INTAKE}_arrivals"
    schema = T.StructType([T.StructField("event_time", T.TimestampType()), T.StructField("submissions", T.LongType())])
    before = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)

    def judge(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "event_time").alias("hour")
        hours = batch.filter("event_time IS NOT NULL").groupBy("landed_at", "source_file", hour).agg(F.max("event_time").alias("event_time"), F.count(F.lit(1)).alias("submissions")).persist()
        try:
            earlier = [c for c in store.children(store.path(arrivals)) if c.startswith("batch_id=") and int(c.split("=")[1]) < batch_id]
            seen = spark.read.schema(schema).parquet(*[f"{store.path(arrivals)}/{c}" for c in earlier]) if earlier else spark.createDataFrame([], schema)
            latest = seen.agg(F.max("event_time").alias("__seen"))
            files = hours.groupBy("landed_at", "source_file").agg(F.max("event_time").alias("__latest"))
            files = files.select("source_file", F.max("__latest").over(before).alias("__before")).crossJoin(F.broadcast(latest))
            closed = F.greatest("__before", "__seen") - F.expr(f"INTERVAL {lateness}")
            kept = hours.join(files, "source_file").filter(F.coalesce(F.col("hour") + F.expr("INTERVAL 1 HOUR") > closed, F.lit(True)))
            store.write_once(kept.select(*schema.names), f"{store.path(arrivals)}/batch_id={batch_id}")
        finally:
            hours.unpersist()

    lines = _landed_lines(spark, landing_glob, landing_root, listing, max_files_per_trigger)
    events = lines.select("landed_at", "source_file", parse_timestamp("created_timestamp").alias("event_time"))
    query = (
        events.writeStream.foreachBatch(judge)
        .option("checkpointLocation", store.path(f"_checkpoints/{arrivals}"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    if not store.exists(store.path(arrivals)):
        return

    hourly = (
        spark.readStream.schema(schema)
        .option("maxFileAge", ANY_AGE)
        .parquet(f"{store.path(arrivals)}/batch_id=*")
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.sum("submissions").alias("submissions"))
        .select(F.col("window.start").alias("window_start"), "submissions")
    )
    query = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(_log_batch(store, HOURLY_INTAKE))
        .option("checkpointLocation", store.path(f"_checkpoints/{HOURLY_INTAKE}"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def reject_alert_stream(
    spark: SparkSession,
    store: TableStore,
    landing_glob: str,
    landing_root: str,
    listing: DataFrame,
    min_lines: int = 10,
    max_invalid_share: float = 0.05,
) -> None:
    """Append an alert for each arriving file with too large a share of invalid lines.

    A file is always read whole within one micro-batch, so its counts are
    complete in that batch and need no state.
    """
    landed = listing.filter(F.col("feed") == "claims").select(F.col("file_path").alias("source_file"), F.col("landed_at").alias("__landed"))
    lines = _landed_lines(spark, landing_glob, landing_root, listing, None)
    # A micro-batch computes every column that it is given, so it gets the verdicts only.
    checked = claim_ops.validate_claims(claim_ops.type_claims(lines)).select("source_file", "is_valid", "error_reason")

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = (
            batch.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(~F.col("is_valid")).alias("invalid"),
                F.count_if(F.col("error_reason") == INVALID_AMOUNT).alias("bad_amount"),
            )
            .join(landed, "source_file")
            .withColumn("share", F.col("invalid") / F.col("lines"))
            .filter((F.col("lines") >= min_lines) & (F.col("share") > max_invalid_share))
            .select(
                F.col("source_file").alias("file_path"),
                F.col("__landed").alias("landed_at"),
                "lines",
                "invalid",
                "bad_amount",
                "share",
            )
        )
        store.write_once(alerts, f"{store.path(REJECT_ALERTS)}/batch_id={batch_id}")

    query = (
        checked.writeStream.foreachBatch(write_alerts)
        .option("checkpointLocation", store.path(f"_checkpoints/{REJECT_ALERTS}"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def read_batches(spark: SparkSession, store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Rows written per micro-batch into ``batch_id=N`` folders, without the batch column."""
    path = store.path(name)
    if not [c for c in store.children(path) if c.startswith("batch_id=")]:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.names)
