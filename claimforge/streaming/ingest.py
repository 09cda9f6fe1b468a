"""Incremental ingestion of landed claims CSV files into the bronze table.

The landing area holds ``.../ingestion_YYYYMMDD/*.csv`` files, each with a
header line.  A file stream (one checkpoint per deployment) picks up only
files it has not committed before.  Files may list the standard columns in
any order, so whole lines are read and each value is placed by the file's own
header, taken from the landing listing, however wide it is; a header naming an
unknown column stops ingestion for good at that file (see
``operators.landing``).  Every bronze row keeps the nine columns as text plus
its ``source_file``.

Each micro-batch is written to its own ``batch_id=N`` folder; a batch
replayed after a failure rewrites an unfinished folder and leaves a committed
one as it is, so bronze converges and its files never change name under the
streams that read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.operators.landing import header_check
from claimforge.schemas import CLAIM_TEXT_COLUMNS
from claimforge.sources.schemas import StoredSchema, infer_column_types, text_schema
from claimforge.sources.tables import TableStore

#: Age limit of file streams. Late copies keep old modification times, so none may be too old.
ANY_AGE = "36500d"
#: Landed files in one micro-batch. A run that has to stop reads no further than the batch it stops in, and the next one resumes there.
FILES_PER_BATCH = 20_000
#: One field of a CSV line: quoted with doubled quotes inside, or plain.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?:,|$)'


class IngestionStopped(RuntimeError):
    """A landed file's header names a column outside the pinned schema."""


@dataclass
class IngestReport:
    """The file that stopped ingestion and the columns of it that the stored schema lacks; None and [] when nothing did."""

    stopped_at: str | None
    unknown_columns: list[str]


def relative_to(path: Column, root: str) -> Column:
    """A file URI made relative to the landing root (``landing/claims/...``)."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    at = F.instr(path, marker)
    return F.when(at > 0, F.substring(path, at + len(marker), F.length(path))).otherwise(path)


def landing_line_stream(spark: SparkSession, landing_glob: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly landed files, headers included, as ``line`` with ``source_file`` relative to ``root``."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing_glob).select(
        F.col("value").alias("line"), relative_to(F.col("_metadata.file_path"), root).alias("source_file")
    )


def unusual(header: str) -> Column:
    """The header where it differs from the standard columns, else NULL: a listing stays small enough to send to every task."""
    return F.when(F.col(header) != ",".join(CLAIM_TEXT_COLUMNS), F.col(header)).alias(header)


def by_header(lines: DataFrame, columns: list[str] = CLAIM_TEXT_COLUMNS) -> DataFrame:
    """Split each ``line`` and place its values under the names that its file's ``header`` gives them.

    Header lines are dropped.  A file whose header is NULL in the listing is
    read in the standard column order.  Values stay text; an empty unquoted
    value is NULL.
    """
    header = F.coalesce("header", F.lit(",".join(CLAIM_TEXT_COLUMNS)))
    values = F.regexp_extract_all("line", F.lit(FIELD), 1)
    name = "(" + "|".join(rf"\Q{c}\E" for c in columns) + ")"
    data = lines.filter((F.col("line") != header) & ~F.col("line").rlike(rf"^{name}(,{name})*\z"))
    keep = [c for c in lines.columns if c != "line" and c not in columns]
    doubled = F.contains("line", F.lit('""')).alias("__doubled")
    data = data.select(F.split(header, ",").alias("__names"), values.alias("__values"), doubled, *keep)
    raw = [F.get("__values", F.array_position("__names", c).cast("int") - 1).alias(c) for c in columns]
    return data.select(*raw, "__doubled", *keep).select(*[_value(F.col(c)).alias(c) for c in columns], *keep)


def _value(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    inner = F.when(F.col("__doubled"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(inner)
    return F.when(raw.startswith('"'), inner).when(raw != "", raw)


def ingest_claims(
    spark: SparkSession,
    store: TableStore,
    landing_glob: str,
    landing_root: str,
    listing: DataFrame,
    bronze: str = "claims_brnz_raw",
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> IngestReport:
    """Drain the landing backlog into bronze, then stop.

    ``listing`` is the landing manifest (``file_path``, ``feed``,
    ``landed_at``, ``header``).  Lines of files landed before the first bad
    header are appended; reaching a bad file raises ``IngestionStopped``
    after the good files of that micro-batch are written, so the checkpoint
    never moves past it and later runs stop at the same place.  Micro-batches
    take files by modification time, which has to follow the landing order
    where a backlog fills more than one.

    The first run infers the schema from the rows it takes and stores it;
    later runs read it back.  Once ``StoredSchema.admit`` adds the column that
    stopped a run, the next one replays that micro-batch and takes the files
    that were held back; rows ingested before keep NULL in the new column.
    """
    stored = StoredSchema(store, bronze)
    version = max(stored.version, 1)
    columns = stored.read().names if stored.version else CLAIM_TEXT_COLUMNS
    checked = header_check(listing.filter(F.col("feed") == "claims"), columns)
    files = checked.select(F.col("file_path").alias("__file"), unusual("header"), "ingested")
    stream = landing_line_stream(spark, landing_glob, landing_root, max_files_per_trigger)
    target = store.path(bronze)
    stop = {"file": None, "columns": []}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target}/batch_id={batch_id}"
        tagged = batch.join(F.broadcast(files), batch.source_file == files["__file"], "left")
        taken = F.coalesce(F.col("ingested"), F.lit(False))
        # Files are read once: whether one has to wait shows while the others are written.
        held = Observation()
        watched = tagged.observe(held, F.min(F.when(~taken, F.col("source_file"))).alias("file"))
        good = by_header(watched.filter(taken), columns).select(*columns, "source_file")
        # A replayed batch whose folder already committed keeps its files: new
        # file names would look like new input to streams reading bronze.
        written = store.write_once(good, folder)
        if not written and version > 1:
            for earlier in [folder, *(f"{folder}.{v}" for v in range(2, version))]:
                if store.exists(earlier):
                    good = good.join(F.broadcast(spark.read.parquet(earlier).select("source_file").distinct()), "source_file", "left_anti")
            written = store.write_once(good.select(*columns, "source_file"), f"{folder}.{version}")
        if written:
            bad = held.get.get("file")
        else:
            waiting = tagged.filter(~taken).select("source_file").first()
            bad = waiting["source_file"] if waiting else None
        if bad:
            first = checked.filter("first_bad").select("file_path", "header").first()
            stop["file"] = first["file_path"] if first else bad
            stop["columns"] = [c for c in (first["header"] or "").split(",") if c and c not in columns] if first else []
            raise IngestionStopped(f"unknown column in header of {stop['file']}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", store.path(f"_checkpoints/{bronze}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        if stop["file"] is None:
            raise
    if not stored.version:
        stored.add(text_schema(infer_column_types(read_bronze(spark, store, bronze), CLAIM_TEXT_COLUMNS)))
    return IngestReport(stop["file"], stop["columns"])


def read_bronze(spark: SparkSession, store: TableStore, bronze: str = "claims_brnz_raw", with_batch: bool = False) -> DataFrame:
    """All bronze rows written by ingestion, with every column of the stored schema (and the text ``batch_id``, if asked for)."""
    path, stored = store.path(bronze), StoredSchema(store, bronze)
    names = [*(stored.read().names if stored.version else CLAIM_TEXT_COLUMNS), "source_file", *(["batch_id"] if with_batch else [])]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    if not [c for c in store.children(path) if c.startswith("batch_id=")]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*names)
