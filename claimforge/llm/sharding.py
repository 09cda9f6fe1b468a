"""Reproducible shuffling into shards of equal row counts.

Rows get consecutive numbers in the order of their ids.  A keyed Feistel
network permutes the numbers, and the permuted number gives shard and slot, so
both can be computed for any row from its number alone, and the row of any
slot by running the network backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.session import checkpoint_root

ROUNDS = 6


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with ``_number``, counting from 0 in the given order, and how many there are.

    Rows are range-partitioned and sorted; each partition counts on from the
    sum of those before it (a list of one number per partition).
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    numbered = ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn("_number", F.col("_start") + within).drop("_at", "_part", "_start"), ranged.count()


def permute(number: Column, total: int, seed: int = 0) -> Column:
    """A pseudorandom permutation of 0 .. total - 1, by a Feistel network over two nearly equal digits.

    The digits span fewer than ``sqrt(total) + 1`` numbers too many; a number
    that lands there walks on through the network until it is back inside.
    """
    if total <= 1:
        return number
    left = int((total - 1) ** 0.5) + 1
    right = -(-total // left)

    def network(x: Column) -> Column:
        a, b = F.expr("0L") + F.floor(x / right), x % right
        for i in range(ROUNDS):
            if i % 2:
                b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(i)), F.lit(right)), F.lit(right))
            else:
                a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(i)), F.lit(left)), F.lit(left))
        return a * right + b

    # A walk stays outside for at most as many steps as there are numbers outside, and for large totals hardly ever for two.
    steps = min(left * right - total, 40) + 1
    walk = F.sequence(F.lit(1), F.lit(steps))
    return F.aggregate(walk, F.lit(-1).cast("long"), lambda x, i: F.when((x >= 0) & (x < total), x).otherwise(network(F.when(x < 0, number).otherwise(x))))


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) added.

    Row counts of shards differ by one at most.  The order depends on doc_id,
    on the other columns only where doc_ids repeat or are NULL, and on the
    seed; not on files or partitions.  Columns named shard or slot are
    replaced.
    """
    rows = docs.drop("shard", "slot")
    marked = rows.withColumn("_row", F.xxhash64(*[F.to_json(F.struct(F.col(f"`{c}`"))) if t.startswith("map") else F.col(f"`{c}`") for c, t in rows.dtypes]))
    numbered, total = number_rows(marked.select(F.col("doc_id").alias("_id"), "_row"), "_id", "_row")
    first = numbered.groupBy("_id", "_row").agg(F.min("_number").alias("_first"))
    same = Window.partitionBy("doc_id", "_row").orderBy("_first")
    placed = (
        marked.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (marked["_row"] == first["_row"]))
        .drop(first["_row"])
        .withColumn("_place", permute(F.col("_first") + F.row_number().over(same) - 1, total, seed))
    )
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn("slot", F.floor(F.col("_place") / shards)).drop(
        "_id", "_row", "_first", "_place"
    )


def shard_report(docs: DataFrame) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (plus one) and the checksum of its text."""
    data = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data.cast("binary")).alias("text_crc32"))
    return assign_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
