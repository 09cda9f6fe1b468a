"""Session settings and shared scratch space.

Jobs in this package run on a session they may not have built themselves, so
they set what their results depend on (a UTC session clock) at run time and
read the shared checkpoint folder from the session instead of inventing one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on.

    All feed times are UTC; dates cut from timestamps and timestamps built
    from dates must not shift with the host's zone.  Adaptive execution lets
    Spark turn a small join side into a broadcast only after measuring it and
    split skewed shuffle partitions at run time.

    Landed files are many and small: a listing takes a few dozen tasks, not
    one for each file, and a scan task takes many of them.  Claim tables shrink
    twentyfold on disk, so a task reads 8 MB of a table or 16 MB of shuffled rows: it may have
    to sort all of them in memory.  Tables are written with the denser codec, as
    each stage writes and reads whole tables.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    conf.set("spark.sql.files.openCostInBytes", "32k")
    conf.set("spark.sql.files.maxPartitionBytes", "8m")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only
    when it is unset (a local session, as in tests) is a fresh local folder
    created and registered as the session's checkpoint folder; on a cluster
    a missing setting is an error, since executors share no local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="claimforge-")
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/claimforge/{name}-{uuid.uuid4().hex[:12]}"
