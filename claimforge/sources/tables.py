"""Path-based Parquet tables under one root folder.

Two kinds of table are kept:

* **append tables** (bronze, silver, rejects): one folder that only grows;
  streaming sinks and per-batch writers add files to it.
* **versioned tables** (policies, enriched, gold, KPIs): every overwrite or
  upsert writes a complete new ``vNNNNNN`` folder, and readers take the
  newest folder whose write committed (it holds ``_SUCCESS``).  A job can
  therefore read a table and replace it in the same plan, and a failed
  write leaves the previous version in place.  One writer per table is
  assumed; this is not a transaction log.

All file-system calls go through Hadoop's ``FileSystem`` API, so any
Hadoop-compatible store (HDFS, object stores) works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
_SUCCESS = "_SUCCESS"


class TableStore:
    """Tables kept as folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers ------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_text(self, path: str) -> str | None:
        """Contents of a small text file, or None when it does not exist."""
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create (or replace) a small text file."""
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    # -- versioned tables ---------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Committed versions of a versioned table, oldest first."""
        return _version_numbers(self.spark, self.path(name))[1]

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.path(name)}/{_VERSION_PREFIX}{v[-1]:06d}" if v else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version; a missing table reads as empty."""
        current = self.current_path(name)
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
            # Known to be empty when the plan is made, so a merge into it needs no join.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current)

    def overwrite(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next version and return its folder.

        The new version always goes to a folder that does not exist yet
        (numbered past every folder present, committed or not), so nothing
        is ever deleted; readers switch once the write commits.
        """
        return write_version(self.spark, df, self.path(name))

    def reset(self, name: str, schema: T.StructType) -> str:
        """Replace the table with an empty one of the given schema."""
        return self.overwrite(name, self.spark.createDataFrame([], schema))

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty typed table if none exists; existing rows stay."""
        if not self.versions(name):
            self.reset(name, schema)

    def write_once(self, df: DataFrame, folder: str) -> bool:
        """Write a micro-batch's rows to its own folder unless that folder committed.

        Rows are written to a hidden folder first, which takes its final name
        when complete, so an attempt that fails leaves nothing that readers
        see.  An incomplete folder of the final name is set aside, not
        deleted.
        """
        if self.exists(f"{folder}/{_SUCCESS}"):
            return False
        swap_in(self.spark, df, folder)
        return True

    # -- append tables ------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows to an append table, creating it on first use."""
        df.write.mode("append").parquet(self.path(name))

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of an append table (empty when it was never written)."""
        path = self.path(name)
        if not self.exists(path) or not [c for c in self.children(path) if not c.startswith((".", "_"))]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def _version_numbers(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """(all version folder numbers, committed ones) below ``path``."""
    store = TableStore(spark, path)
    numbers = sorted(int(c[1:]) for c in store.children(path) if c.startswith(_VERSION_PREFIX) and c[1:].isdigit())
    committed = [n for n in numbers if store.exists(f"{path}/{_VERSION_PREFIX}{n:06d}/{_SUCCESS}")]
    return numbers, committed


def write_version(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` to a new ``vNNNNNN`` folder below ``path`` and return it."""
    numbers, _ = _version_numbers(spark, path)
    target = f"{path.rstrip('/')}/{_VERSION_PREFIX}{(numbers[-1] + 1 if numbers else 1):06d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def swap_in(spark: SparkSession, df: DataFrame, folder: str, part: str = "") -> None:
    """Write ``df`` beside ``folder`` and give it that name, setting aside what had it before.

    With ``part`` the rows go to that folder within the new one.

    Folders that begin with an underscore are invisible to Spark's readers.
    What was set aside keeps the name ``_replaced-...`` until its owner
    deletes it.
    """
    parent, name = folder.rstrip("/").rsplit("/", 1)
    mark = f"{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"  # a name with "=" would stay visible
    store = TableStore(spark, parent)
    df.write.parquet(store.path(f"_new-{mark}/{part}".rstrip("/")))
    fs, target = store._fs_path(folder)
    if fs.exists(target) and not fs.rename(target, store._fs_path(store.path(f"_replaced-{mark}"))[1]):
        raise OSError(f"could not set aside {folder}")
    if not fs.rename(store._fs_path(store.path(f"_new-{mark}"))[1], target):
        raise OSError(f"could not move the new rows to {folder}")


def export_parquet(df: DataFrame, path: str, mode: str = "replace") -> str:
    """Write a table to a Parquet folder for downstream consumers.

    ``replace`` leaves exactly this run's rows in the folder; ``append`` adds
    them to it, keeping every run's copy as a history export does.
    """
    if mode == "append":
        df.write.mode("append").parquet(path)
    else:
        swap_in(df.sparkSession, df, path)
    return path
