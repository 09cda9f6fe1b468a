"""Mixing sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.session import checkpoint_root

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of the size of all sources.
TOTAL_SHARE = 1.5
#: How often a source may be repeated.
MOST_REPEATS = 2
#: Sources up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    Targets share ``total_share`` of all sizes by weight.  A target above
    ``most`` times its source is cut to that, and the excess is shared out
    again by weight: sources fill up in the order of limit to weight, so one
    running sum over the (one row per source) totals finds the final level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * float(most)).withColumn("level", F.col("limit") / F.col("weight"))
    filling = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    offered = limited.withColumn("offer", left / F.sum("weight").over(onward)).withColumn("place", F.row_number().over(filling))
    # The first source whose offer stays within its limit sets the level for all after it, those of an equal level too.
    level = F.min(F.when(F.col("offer") <= F.col("level"), F.struct("place", "offer"))).over(Window.partitionBy())
    return offered.withColumn("final", level["offer"]).select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"),
    ).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def mixed_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with ``size``, ``source_size``, ``target`` and ``copies`` added.

    ``size`` is the number of words (NULL text: 0).  A document is taken
    floor(rate) times, plus once more if a number in [0, 1) drawn from its
    doc_id and the seed is below the rest of the rate, so reruns agree.
    Columns of these names that the table already has are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    checkpoint_root(docs.sparkSession)
    rates = source_rates(sized.select("source", "size")).withColumnRenamed("source", "_rated").checkpoint()
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("_rated")), "left")
    whole = F.floor("rate")
    return joined.withColumn("copies", (whole + (drawn < F.col("rate") - whole).cast("int")).cast("int")).drop("_rated", "rate")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns and values of ``docs``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    taken = mixed_copies(docs.select("doc_id", "text", "source", whole), seed).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mixing_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, in words, and the target of its source."""
    return mixed_copies(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
