"""Connected components of an edge list, as iterated DataFrame aggregations.

Each round rewires the graph twice.  In the first step every node connects its
larger neighbours to its smallest neighbour; in the second step it connects
its smaller neighbours (and itself) to the smallest of them.  Components are
preserved, paths shorten by a constant factor per round, and the graph ends
as one star per component around its least node.  A chain of a thousand
nodes needs about ten rounds.

Minima are grouped aggregations with a partial step before the shuffle; they
are joined back to the edges with an ordinary join, which adaptive execution
splits when one node holds very many edges.  Every round ends in
``checkpoint()``, so a lost executor recomputes one round at most.  Between
shuffles, edges lie in partitions of about ``EDGES_PER_PARTITION``, so that
many rounds over few edges do not leave thousands of tiny shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.session import checkpoint_root

EDGES_PER_PARTITION = 100_000


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, parts: int) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).coalesce(parts).distinct().coalesce(parts)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its least node id.

    Rows with a NULL end are ignored; a node that only has an edge to itself
    is its own component.  ``max_rounds`` only guards against a
    non-terminating input and raises when reached.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter("u IS NOT NULL AND v IS NOT NULL").distinct().checkpoint()
    parts = max(1, given.count() // EDGES_PER_PARTITION)
    given = given.coalesce(parts)
    stars = given.filter("u != v")
    before, rounds = None, 0
    while True:
        stars = _small_star(_large_star(stars).coalesce(parts), parts).checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if state == before:
            break
        before, rounds = state, rounds + 1
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = given.filter("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
