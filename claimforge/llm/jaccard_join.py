"""Exact Jaccard similarity join of texts: who is linked, directly or in chains, at a similarity or more.

Jaccard distance is a metric on shingle sets, so the triangle inequality
bounds where partners can lie.  The join uses that at two levels.

Across the cluster, the empty set is the first pivot: a set's size is its
(symmetric-difference) distance from it, and linked sets differ little in
size.  Sizes are cut into rings, and a set near a ring's border is replicated
into the next ring too.  All sets of a ring are compared on the same random
part of the shingle codes, chosen so that each keeps about ``KEPT`` of them.
Linked sets miss few of each other's codes, so if the rarest codes of a set
are unique to it beyond that allowance, it has no partner; otherwise linked
sets share one of their rarest codes.  Sets that share one form a region.

Inside a region, pivot documents create Voronoi cells; a document is
replicated into every cell whose pivot is at most twice the linking distance
farther than its own, and cells are joined recursively.  Cells which pivots
no longer separate are compared document by document, so no link is lost.

Regions above ``CELL_SHINGLES`` shingles are dealt out in pairs of blocks
over several tasks, which bounds the memory of each.  Equal sets collapse
into one representative before any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm import bloom
from claimforge.llm.shingles import scramble, shingle_set
from claimforge.operators.graph import connected_components
from claimforge.session import checkpoint_root

#: Each ring holds sizes up to this times its smallest.
RING = 1.6
#: Codes that a set of a ring's smallest size keeps.
KEPT = 96
#: Standard deviations allowed to the number of missed codes: a link is
#: overlooked about as rarely as two 64-bit codes collide.
SURE = 7
#: Shingles that one task compares at once.
CELL_SHINGLES = 4_000_000
#: Documents below which pivots are not worth their distances.
LEAF = 24
PIVOTS = 6


def sketches(shingles: np.ndarray, percent: int) -> list[dict]:
    """For each ring where a set can have partners: its codes there and how many of them a partner may miss."""
    size, found, ring, low = len(shingles), [], 0, 1
    while size and low * percent <= size * 100:
        high = max(low + 1, int(low * RING))
        if size < high:
            share = min(1.0, KEPT / low)
            missed = size * (100 - percent) // 100
            if share < 1:
                expected = share * missed
                missed = min(missed, int(expected + SURE * expected**0.5) + SURE)
            codes = shingles[: np.searchsorted(shingles, np.uint64(share * (2**64 - 2**12)))] if share < 1 else shingles
            found.append({"missed": missed, "codes": scramble(codes ^ np.uint64(ring)).view(np.int64)})
        ring, low = ring + 1, high
    return found


def set_code(shingles: np.ndarray) -> int | None:
    """A signed 64-bit code of the whole set; None for the empty set."""
    if not len(shingles):
        return None
    return int(scramble(scramble(shingles).sum(keepdims=True)).view(np.int64)[0])


class _Cell:
    """Sets of one task and a union-find over them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.held = np.zeros(self.codes.max() + 1 if len(self.codes) else 1, bool)
        self.parent = list(range(len(sets)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def rows(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members' codes, one set after another, and where each begins."""
        sizes = self.sizes[members]
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        offsets = np.repeat(self.ends[members] - sizes - starts, sizes)
        return self.codes[offsets + np.arange(len(offsets))], starts

    def shared(self, pivot: int, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = self.codes[self.ends[pivot] - self.sizes[pivot] : self.ends[pivot]]
        self.held[own] = True
        both = np.add.reduceat(self.held[codes], starts, dtype=np.int64)
        self.held[own] = False
        return both

    def compare_all(self, members: np.ndarray) -> None:
        codes, starts = self.rows(members)
        for i, pivot in enumerate(members[:-1]):
            rest = members[i + 1 :]
            if i % 16 == 0 and len({self.root(m) for m in members[i:]}) == 1:
                return
            both = self.shared(pivot, codes[starts[i + 1] :], starts[i + 1 :] - starts[i + 1])
            union = self.sizes[pivot] + self.sizes[rest] - both
            for other in rest[100 * both >= self.percent * union]:
                a, b = self.root(pivot), self.root(other)
                self.parent[max(a, b)] = min(a, b)

    def join(self, members: np.ndarray) -> None:
        if len(members) <= LEAF:
            return self.compare_all(members)
        codes, starts = self.rows(members)
        distances = []
        nearest = np.full(len(members), 2.0)
        pivot = 0
        for _ in range(PIVOTS):
            both = self.shared(members[pivot], codes, starts)
            distances.append(1 - both / (self.sizes[members[pivot]] + self.sizes[members] - both))
            nearest = np.minimum(nearest, distances[-1])
            pivot = int(nearest.argmax())
        cells = [members[d <= nearest + 2 * self.radius + 1e-9] for d in distances]
        if max(map(len, cells)) > 0.9 * len(members) or sum(map(len, cells)) > 2 * len(members):
            return self.compare_all(members)
        for cell in cells:
            self.join(cell)


def linked_roots(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each non-empty set, the position of the first set it is linked with, directly or in chains."""
    cell = _Cell(sets, percent)
    cell.join(np.arange(len(sets)))
    return [cell.root(i) for i in range(len(sets))]


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` percent or more.  ``component_id`` is
    the smallest doc_id reachable over links, the document's own included.

    A NULL, empty or blank text has no shingles, links with nothing and is
    its own component.  Repeated rows each give a row.  Other columns are
    ignored; an empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                rows.append((len(shingles), set_code(shingles), sketches(shingles, percent)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [r[0] for r in rows],
                "set_id": pd.array([r[1] for r in rows], dtype="Int64"),
                "sketches": [r[2] for r in rows],
            })

    described = texts.mapInPandas(describe, "doc_id long, n_shingles long, set_id long, sketches array<struct<missed: int, codes: array<long>>>").checkpoint()
    sets = described.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")).checkpoint()

    codes = described.select("set_id", F.explode("sketches").alias("s")).select(
        "set_id", F.expr("size(s.codes) - s.missed").alias("needed"), F.explode("s.codes").alias("code")
    )
    shared = (
        codes.select("code", F.expr("int(set_id & 2147483647)").alias("mark"))
        .groupBy("code")
        .agg(F.min("mark").alias("a"), F.max("mark").alias("b"), F.count(F.lit(1)).alias("uses"))
        .filter("a < b")
        .select("code", "uses")
        .checkpoint()
    )
    seen = bloom.filter_of_cells(shared.select(bloom.cell("code").alias("cell")))
    repeated = bloom.keep_possible(codes, seen, "code").distinct().join(shared, "code")
    # A partner holds ``needed`` of a set's codes at least. Without the most used ``needed - 1``, one common code is left.
    most_used_first = Window.partitionBy("set_id", "needed").orderBy(F.desc("uses"), "code")
    rare = repeated.withColumn("place", F.row_number().over(most_used_first)).filter("place >= needed").select("set_id", "code")
    near = (
        rare.join(rare.groupBy("code").agg(F.min("set_id").alias("a")), "code")
        .select("set_id", "a")
        .distinct()
    )
    regions = connected_components(near, "set_id", "a").checkpoint()

    members = regions.join(sets, F.col("node") == F.col("set_id")).select("component", "set_id", "first_id", "n")
    weights = members.groupBy("component").agg(F.expr(f"int(ceil(sum(n) * 2 / {CELL_SHINGLES}))").alias("blocks"))
    placed = (
        members.join(weights, "component")
        .withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "first_id")
    ).checkpoint()
    wanted = bloom.filter_of_cells(placed.select(bloom.cell("first_id").alias("cell")))
    cells = (
        bloom.keep_possible(texts, wanted, "doc_id")
        .join(placed, F.col("doc_id") == F.col("first_id"))
        .select("component", "low", "high", "set_id", "text")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "set_id")
    )

    def join_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, held = None, [], []

        def links() -> pd.DataFrame:
            roots = linked_roots(held, percent) if held else []
            pairs = [(ids[i], ids[r]) for i, r in enumerate(roots) if r != i]
            return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row[:3] != key:
                    found.append(links())
                    key, ids, held = row[:3], [], []
                shingles = shingle_set(row.text, size)
                if row.set_id in ids[-1:] or set_code(shingles) != row.set_id:
                    continue  # a repeated row, or another text under the same doc_id
                ids.append(row.set_id)
                held.append(shingles)
            yield pd.concat(found) if found else links().head(0)
        yield links()

    links = cells.mapInPandas(join_cells, "a long, b long").checkpoint()
    if weights.filter("blocks > 1").isEmpty():  # each region was joined in one piece, so its links already lead to one node
        linked = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
            links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        )
    else:
        linked = connected_components(links, "a", "b")
    named = linked.join(sets, F.col("node") == F.col("set_id")).select("component", "set_id", "first_id")
    least = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    moved = named.join(least, "component").select("set_id", "least_id")
    classes = sets.join(moved, "set_id", "left").select("set_id", F.coalesce("least_id", "first_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest doc_id.

    All rows that repeat the doc_id of a document that stays, stay with it.
    """
    dropped = link_near_copies(docs, size, percent).filter("component_id != doc_id").select("doc_id").checkpoint()
    return bloom.without_ids(docs, dropped)
