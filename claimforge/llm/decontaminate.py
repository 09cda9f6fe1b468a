"""Benchmark decontamination: find where documents repeat items of a benchmark.

Every document is compared with an item through windows of the item's length.
A window can only resemble an item if they share a shingle, so windows start
where a run of shared shingles starts.  Windows and items are fingerprinted
with SimHash; fingerprints are cut into one block more than ``RADIUS``, so a
window within that many bits of an item agrees with it in at least one block,
and no candidate is missed.  Candidates are then verified by the exact
similarity of their shingle sets, by count or with less weight on shingles that
many items share, whichever is greater.  By weight, a window must hold half of
the item, so that instructions common to many items are no match by themselves.

Everything runs as built-in functions.  Words are maximal runs of letters and
digits, lower-cased, so punctuation and line breaks do not hide a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm import bloom
from claimforge.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ. Sets
#: of 0.8 similarity differ in about 10 of 64 bits, give or take 3.
RADIUS = 24
#: Items' shingles up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(column: str, size: int = SHINGLE) -> Column:
    """Codes of all runs of ``size`` words in a word-list column; shorter lists have none."""
    hashed = ", ".join(f"{column}[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size({column}) >= {size} THEN transform(sequence(0, size({column}) - {size}), i -> xxhash64({hashed})) ELSE array() END")


def simhash(codes: Column) -> Column:
    """A 64-bit SimHash of an array of up to 65,535 codes.

    Sixteen counters of four lanes each count how many codes have each bit.
    """
    n = F.size(codes)
    bits = F.lit(0).cast("long")
    for shift in range(16):
        lanes = F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total + F.shiftrightunsigned(code, shift).bitwiseAND(F.lit(0x0001000100010001)))
        spread = F.aggregate(
            F.array(*[F.lit(k) for k in range(4)]),
            F.lit(0).cast("long"),
            lambda out, k: out.bitwiseOR(
                F.when(F.call_function("shiftrightunsigned", lanes, k * 16).bitwiseAND(F.lit(0xFFFF)) * 2 > n, F.call_function("shiftleft", F.lit(1).cast("long"), k * 16)).otherwise(F.lit(0).cast("long"))
            ),
        )
        bits = bits.bitwiseOR(F.shiftleft(spread, shift))
    return bits


def blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint as (block, value), one more than the radius."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_size, item_codes) of items with at least one shingle."""
    listed = benchmark.select("item_id", words(F.col("text")).alias("_words"))
    return listed.select("item_id", F.array_distinct(shingles("_words")).alias("item_codes"), (F.size("_words") - SHINGLE + 1).alias("item_size")).filter("item_size > 0")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): each item that a document repeats, at its best window.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Windows of a similarity of 0.8 or more count; ``first_word``
    counts from 0.  Documents without such a window have no row.  NULL or
    empty texts, and items of fewer than five words, match nothing.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark_items(benchmark).checkpoint()
    item_shingles = items.select("item_id", "item_size", F.explode("item_codes").alias("code"))
    spread = items.count() and item_shingles.count() <= BROADCAST_SHINGLES
    near = F.broadcast if spread else (lambda frame: frame)

    texts = docs.select("doc_id", words(F.col("text")).alias("_words"))
    placed = texts.select("doc_id", F.posexplode(shingles("_words")).alias("at", "code"))
    found = placed.join(near(item_shingles), "code").select("doc_id", "item_id", "item_size", "at").checkpoint()
    before = F.lag("at").over(Window.partitionBy("doc_id", "item_id").orderBy("at"))
    starts = found.withColumn("_before", before).filter("_before IS NULL OR _before < at - 1").select("doc_id", "item_size", "at").distinct()

    touched = bloom.filter_of_cells(found.select(bloom.cell("doc_id").alias("cell")).distinct())
    coded = bloom.keep_possible(docs.select("doc_id", "text"), touched, "doc_id").select("doc_id", words(F.col("text")).alias("_words"))
    windows = (
        coded.select("doc_id", shingles("_words").alias("codes"))
        .join(starts, "doc_id")
        .select("doc_id", "at", "item_size", F.array_distinct(F.slice("codes", F.col("at") + 1, F.col("item_size"))).alias("codes"))
        .filter("size(codes) > 0")
        .withColumn("fingerprint", simhash(F.col("codes")))
    )
    marked = items.withColumn("item_fingerprint", simhash(F.col("item_codes")))
    item_blocks = marked.select("item_id", "item_size", "item_fingerprint", F.explode(blocks("item_fingerprint")).alias("key"))
    alike = item_blocks.groupBy("item_size", "key").agg(F.collect_set(F.struct("item_id", "item_fingerprint")).alias("alike"))
    # One index per item size, so that looking up all blocks of a window leaves it one row.
    index = alike.groupBy("item_size").agg(F.map_from_entries(F.collect_list(F.struct("key", "alike"))).alias("index"))
    looked_up = F.array_distinct(F.flatten(F.filter(F.transform(blocks("fingerprint"), lambda key: F.col("index")[key]), lambda found: found.isNotNull())))
    close = F.filter(looked_up, lambda item: F.bit_count(item["item_fingerprint"].bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
    candidates = windows.join(near(index), "item_size").select("doc_id", "at", "item_size", "codes", F.explode(close).alias("item")).select(
        "doc_id", "at", "item_size", "codes", F.col("item.item_id").alias("item_id")
    )

    uses = item_shingles.groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
    weighted = item_shingles.join(uses, "code").groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("code", 1 / F.col("uses")))).alias("weights")
    )
    both = F.filter("codes", lambda code: F.col("weights")[code].isNotNull())
    held = F.aggregate(both, F.lit(0.0), lambda total, code: total + F.col("weights")[code])
    item_weight = F.aggregate(F.map_values("weights"), F.lit(0.0), lambda total, w: total + w)
    compared = candidates.join(near(weighted), "item_id").select(
        "doc_id", "item_id", "at", "item_size", F.size(both).alias("shared"), F.size("codes").alias("n"), F.size("weights").alias("item_n"), held.alias("held"), item_weight.alias("item_weight")
    )
    # A shingle that the item lacks weighs as much as the item's own do on average.
    foreign = F.col("n") - F.col("shared")
    by_weight = F.col("held") / (F.col("item_weight") * (1 + foreign / F.col("item_n")))
    by_count = F.col("shared") / (F.col("item_n") + foreign)
    similar = compared.filter("held >= item_weight / 2").withColumn("similarity", F.greatest(by_weight, by_count)).filter(F.col("similarity") >= SIMILARITY - 1e-9)
    best = similar.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("at")).alias("minus_at"), "item_size")).alias("best"))
    return best.select(
        "doc_id", "item_id", F.least(F.col("best.similarity"), F.lit(1.0)).alias("similarity"), (-F.col("best.minus_at")).alias("first_word"), (F.col("best.item_size") + SHINGLE - 1).alias("n_words")
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    return bloom.without_ids(docs, find_passages(docs, benchmark).select("doc_id").checkpoint())
