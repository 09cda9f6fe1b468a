"""The trie of conversation beginnings: who shares which first turns, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by
their paths, so that a subtree lies in one stretch of rows however many
conversations share its first turns.  Each stretch becomes a table of flat
arrays, addressed by a minimal perfect hash of the nodes' digests: counts are
scattered into slots and then added up through the parents' slots, deepest
level first.  Only the paths at the two ends of a stretch can reach into its
neighbours; their nodes, at most two paths for each stretch, are added up in
a last small table by the same code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.session import checkpoint_root

ROOT = hashlib.sha256(b"").digest()[:16]
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Conversation ids that are joined to one string before a node's ids are hashed in order.
ID_RANGE = 65_536
#: Turns that one table of nodes is built from.
STRETCH_TURNS = 500_000

_NODE = "node binary, parent binary, depth long, bytes long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, open boolean"
_COLUMNS = [part.split()[0] for part in _NODE.split(", ")]


class PerfectSlots:
    """A minimal perfect hash of distinct 16-byte digests, given as two columns of 64 bits.

    Level by level, digests that are alone in their cell are placed there and
    the others go on to the next level; a digest's slot is the number of
    taken cells before its own.  Slots keep their digest, so a lookup of one
    that is not in the table is found out.
    """

    def __init__(self, digests: np.ndarray):
        self.levels, self.held = [], np.empty_like(digests)
        left, first = digests, 0
        while len(left):
            cells = self._cells(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            slots = first + np.cumsum(alone) - 1
            placed = alone[cells]
            self.held[slots[cells[placed]]] = left[placed]
            self.levels.append((alone, slots))
            first += int(alone.sum())
            left = left[~placed]

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest; all must be in the table."""
        found = np.full(len(digests), -1)
        waiting = np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            cells = self._cells(digests[waiting], level, len(alone))
            here = alone[cells]
            found[waiting[here]] = slots[cells[here]]
            waiting = waiting[~here]
        if len(waiting) or not np.array_equal(self.held[found], digests):
            raise LookupError("a digest is not in the table")
        return found


def _two_words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Merge rows of equal nodes and add every node's totals to its parent's, deepest level first.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in as the share of
    subtrees that are complete already, and go out for the whole subtree.
    """
    digests = _two_words(list(nodes["node"]))
    first = ~pd.DataFrame(digests).duplicated().to_numpy()
    table = PerfectSlots(digests[first])
    slot = table.find(digests)
    size = int(first.sum())
    merged = nodes[first].iloc[np.argsort(slot[first])].reset_index(drop=True)
    depth = merged["depth"].to_numpy()
    below = np.flatnonzero(depth > depth.min()) if size else np.empty(0, dtype=int)
    parent = np.full(size, -1)
    parent[below] = table.find(_two_words(list(merged["parent"].iloc[below]))) if len(below) else -1

    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, slot, nodes["conv_id"].to_numpy())
    sums = {}
    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
        sums[name] = np.zeros(size, dtype=np.int64)
        np.add.at(sums[name], slot, nodes[name].to_numpy())
    np.add.at(sums["n_children"], parent[below], 1)
    sums["n_leaves"] += sums["n_children"] == 0
    sums["saved_tokens"] += (sums["n_convs"] - 1) * merged["bytes"].to_numpy()
    for level in range(int(depth.max()), int(depth.min()), -1) if size else ():
        here = np.flatnonzero(depth == level)
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(sums[name], parent[here], sums[name][here])

    ends = np.full(size, NO_ENDS, dtype=object)
    ended = (nodes["ends_sha256"] != NO_ENDS).to_numpy()
    ends[slot[ended]] = nodes["ends_sha256"][ended]
    return merged.assign(conv_id=least, ends_sha256=ends, parent_slot=parent, **sums)


def trie_of_stretch(paths: pd.DataFrame) -> pd.DataFrame:
    """The nodes of consecutive sorted paths; those on the first and the last path stay open, without their open children."""
    rows = []
    for path, sizes, conv_id, n, ends in paths.itertuples(index=False):
        above = None
        for depth, (node, size) in enumerate(zip([ROOT, *path], [0, *sizes])):
            rows.append((bytes(node), above, depth, size, conv_id, n, 0, 0, 0, ends if depth == len(path) else NO_ENDS))
            above = bytes(node)
    found = add_up(pd.DataFrame(rows, columns=_COLUMNS[:-1]))
    edge = {ROOT, *map(bytes, paths["path"].iloc[0]), *map(bytes, paths["path"].iloc[-1])}
    found["open"] = [node in edge for node in found["node"]]
    # What an open node has from below counts only where the child is complete: open children are added up later.
    opened = np.flatnonzero(found["open"])
    closed = np.flatnonzero(~found["open"])
    for name, share in (("n_children", None), ("n_leaves", "n_leaves"), ("saved_tokens", "saved_tokens")):
        complete = np.zeros(len(found), dtype=np.int64)
        np.add.at(complete, found["parent_slot"].to_numpy()[closed], 1 if share is None else found[share].to_numpy()[closed])
        found.loc[found.index[opened], name] = complete[opened]
    return found[_COLUMNS]


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each conversation's path: for every turn, a digest of all turns up to it."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch["turns"]:
            path, here = [], ROOT
            for turn in turns:
                here = hashlib.sha256(here + bytes(turn["digest"])).digest()[:16]
                path.append(here)
            paths.append(path)
            sizes.append([turn["bytes"] for turn in turns])
        last = [path[-1] if path else ROOT for path in paths]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "last": last, "path": paths, "sizes": sizes})


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per distinct path from its sorted ranges of conversation ids, which are hashed as they pass."""
    columns = ["path", "sizes", "conv_id", "n_convs", "ends_sha256"]
    last, held, digest = None, None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.last != last:
                if held:
                    done.append([*held, digest.hexdigest()])
                last, held, digest = row.last, [row.path, row.sizes, row.conv_id, 0], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row.ids.encode())
            held[3] += row.n_convs
        yield pd.DataFrame(done, columns=columns)
    if held:
        yield pd.DataFrame([[*held, digest.hexdigest()]], columns=columns)


def _build(batches: Iterator[pd.DataFrame], stretch_turns: int) -> Iterator[pd.DataFrame]:
    held, turns = [], 0
    for batch in batches:
        lengths = batch["sizes"].map(len).to_numpy() + 1
        begin = 0
        while begin < len(batch):
            room = np.searchsorted(np.cumsum(lengths[begin:]), stretch_turns - turns, side="right")
            end = min(len(batch), begin + max(int(room), 0 if held else 1))
            if end > begin:
                held.append(batch.iloc[begin:end])
                turns += int(lengths[begin:end].sum())
            if end < len(batch):
                yield trie_of_stretch(pd.concat(held))
                held, turns = [], 0
            begin = end
    if held:
        yield trie_of_stretch(pd.concat(held))


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = list(batches)
    if held:
        yield add_up(pd.concat(held, ignore_index=True)).assign(open=True)[_COLUMNS]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by the smallest ``conv_id`` that starts with it and its
    ``depth``; the root, of depth 0, holds every conversation.  Returned are
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (for every
    node of the subtree, the UTF-8 bytes of its last text times the
    conversations beyond the first) and ``ends_sha256`` (of the ids of the
    conversations that end there, ascending, joined by commas).

    Turns are ordered by ``turn``, a NULL first; equal turns in an order that
    depends only on their content, and repeated rows are repeated turns.  A
    NULL role or text is empty.  ``conversations`` may name further ``conv_id``
    that have no turns.  Other columns are ignored; no rows give no nodes.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.length(role), F.lit(":"), role, text)
    rows = turns.select(
        "conv_id",
        F.struct("turn", F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("digest"), F.octet_length(text).cast("long").alias("bytes")).alias("said"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    followed = whole.mapInPandas(_follow, "conv_id long, last binary, path array<binary>, sizes array<long>")
    ids = (
        followed.groupBy("last", F.expr(f"conv_id div {ID_RANGE}").alias("range"))
        .agg(
            F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.first("path").alias("path"),
            F.first("sizes").alias("sizes"),
        )
        .repartition("last")
        .sortWithinPartitions("last", "range")
    )
    paths = ids.mapInPandas(_hash_ends, "path array<binary>, sizes array<long>, conv_id long, n_convs long, ends_sha256 string")
    nodes = paths.repartitionByRange("path").sortWithinPartitions("path")
    nodes = nodes.mapInPandas(lambda batches: _build(batches, stretch_turns), _NODE).checkpoint()

    complete = nodes.filter("open").repartition(1).mapInPandas(_finish, _NODE).checkpoint()
    every = nodes.filter("NOT open").unionByName(complete)
    named = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return every.join(named, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
