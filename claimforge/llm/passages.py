"""Passages that repeat across documents, marked byte by byte with a run-length index.

Every string of 50 bytes contains an anchor, its 28-byte part with the least
hash, so equal strings have equal anchors.  Anchors that occur in one document
only, most of them, settle their strings at once.  Around the others lie short
stretches of text.  Digests tell which of them are equal: all but the first
document's are repeats as a whole.  Only first stretches whose anchor has other
text around it elsewhere are brought together by anchor.  There a run-compressed
Burrows-Wheeler transform of the stretches is built, with the smallest document
sampled for each run of rows that begin alike; reading the stretches backwards
through it gives, for every string of 50 bytes, the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm import bloom
from claimforge.llm.code_filter import CodeFilter
from claimforge.session import checkpoint_root

LENGTH = 50
ANCHOR = 28
#: Strings of 50 bytes in one stretch, at most.
STRETCH = LENGTH - ANCHOR + 1
#: Bytes of text that a task looks at, and that one index holds, at a time.
BLOCK_BYTES = 1_000_000
#: Different stretches of one anchor that are indexed together; strings of others are grouped one by one.
CROWD = 10_000
#: Documents of one anchor whose digests one task compares; those of others are aggregated, then joined.
HOT = 1_000_000
#: Where a document's id enters the code by which its stretches are asked for.
DOC_SHIFT = 40

_RANDOM = np.random.default_rng(50)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the base and of its inverse."""
    return tuple(np.cumprod(np.full(2**bits, base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))


def running_sums(text: np.ndarray) -> np.ndarray:
    """Sums over the text up to each position, from which the hash of any part follows."""
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[text] * _powers(len(text).bit_length())[0][: len(text)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at every position, or at those given, of the text with these running sums."""
    back = _powers((len(sums) - 1).bit_length())[1]
    if at is None:
        found = (sums[size:] - sums[:-size]) * back[: len(sums) - size]
    else:
        found = (sums[at + size] - sums[at]) * back[at]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def stretches(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(begin, strings, anchor) of stretches whose strings of 50 bytes have one anchor, in the joined parts, and their running sums."""
    sums = running_sums(np.frombuffer(b"".join(parts), dtype=np.uint8))
    if len(sums) <= LENGTH:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), sums
    least, reach = window_hashes(sums, ANCHOR), 1
    while reach < STRETCH:
        step = min(reach, STRETCH - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    inside = part[: len(least)] == part[LENGTH - 1 :]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (part[1 : len(least)] != part[: len(least) - 1])])
    if np.diff(np.flatnonzero(new), append=len(least)).max() > STRETCH:  # only where a text repeats itself at once
        at = np.arange(len(least))
        new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % STRETCH == 0
    begin, stop = np.flatnonzero(new & inside), np.append(np.flatnonzero(new | ~inside), len(least))
    return begin, stop[np.searchsorted(stop, begin, side="right")] - begin, least[begin], sums


def stretch_digests(sums: np.ndarray, begin: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch, from its first and last string, which cover it, and their number."""
    first, last = window_hashes(sums, LENGTH, begin), window_hashes(sums, LENGTH, begin + strings - 1)
    mixed = (first ^ strings.astype(np.uint64)) * np.uint64(_BASE) + last
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _parts(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, offsets and bytes of texts in blocks of bounded size; parts of a long text overlap by 49 bytes."""
    ids, offsets, parts, size = [], [], [], 0
    for batch in batches:
        for doc_id, text in batch.itertuples(index=False):
            text = text.encode()
            for offset in range(0, max(1, len(text) - LENGTH + 1), block_bytes):
                part = text[offset : offset + block_bytes + LENGTH - 1]
                ids.append(doc_id)
                offsets.append(offset)
                parts.append(part)
                size += len(part)
                if size >= block_bytes:
                    yield ids, offsets, parts
                    ids, offsets, parts, size = [], [], [], 0
    if parts:
        yield ids, offsets, parts


def _count_anchors(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[pd.DataFrame]:
    """In how many documents of a block each anchor occurs."""
    for ids, _, parts in _parts(batches, block_bytes):
        begin, _, anchor, _ = stretches(parts)
        owner = np.searchsorted(np.cumsum([len(p) for p in parts]), begin, side="right")
        anchor = (anchor >> np.uint64(24)) << np.uint64(24)  # 40 bits tell anchors apart well enough to count them
        rows = pd.DataFrame({"code": anchor.view(np.int64), "doc": np.asarray(ids)[owner] if len(ids) else owner}).drop_duplicates()
        yield rows.groupby("code", sort=False).size().rename("n").reset_index()


def _row_order(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by the text from there to its terminator, ``left`` bytes on, and which rows begin with the same 50 bytes as the one before."""

    place = np.arange(len(text))
    bits = len(text).bit_length()

    def ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if int(key.max()) >> (63 - bits):
            order = np.argsort(key, kind="stable")
        else:  # sorting numbers that end with their place is several times as fast
            order = np.sort((key << bits) | place) & ((1 << bits) - 1)
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        return order, rank

    def ahead(values: np.ndarray, step: int) -> np.ndarray:
        moved = np.zeros(len(values), dtype=np.int64)
        moved[:-step] = values[step:]
        return np.where(left >= step, moved, 0)

    used = np.bincount(text) > 0
    width = int(used.sum()).bit_length()
    letters = np.cumsum(used)[text]  # numbered without gaps, so that more of them fit one number
    known = min(max((63 - bits) // width, 4), LENGTH // 2)  # bytes, and terminators
    key = letters
    for step in range(1, known):
        key = (key << width) | ahead(letters, step)
    order, rank = ranked(key)
    while known < LENGTH + STRETCH:
        order, longer = ranked(rank * (len(text) + 1) + ahead(rank, known))
        if known < LENGTH <= 2 * known:
            same = rank * (len(text) + 1) + ahead(rank, LENGTH - known)
        rank, known = longer, 2 * known
    return order, np.concatenate([[False], same[order][1:] == same[order][:-1]])


class RunIndex:
    """The run-compressed Burrows-Wheeler transform of many short texts, with the least of ``labels`` sampled for equal beginnings."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        lengths = np.array([len(t) for t in texts])
        joined = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8).astype(np.int64) + 1
        ends = np.cumsum(lengths + 1) - 1
        joined[ends] = 0
        owner = np.repeat(np.arange(len(texts)), lengths + 1)
        order, alike = _row_order(joined, ends[owner] - np.arange(len(joined)))
        before = np.where(order > 0, joined[order - 1], 0)
        self.runs = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        sizes = np.diff(np.append(self.runs, len(before)))
        by_byte = np.argsort(before[self.runs], kind="stable")
        self.target = np.empty(len(self.runs), dtype=np.int64)
        self.target[by_byte] = np.cumsum(sizes[by_byte]) - sizes[by_byte]
        self.samples = np.flatnonzero(~alike)
        self.least = np.minimum.reduceat(labels[owner[order]], self.samples)
        self.lengths = lengths

    def first_labels(self) -> np.ndarray:
        """For each text and position, the least label of the texts that hold its next 50 bytes."""
        found = np.zeros((len(self.lengths), STRETCH), dtype=np.int64)
        row = np.arange(len(self.lengths))  # of each text's terminator
        for read in range(1, int(self.lengths.max()) + 1):
            reading = np.flatnonzero(self.lengths >= read)
            run = np.searchsorted(self.runs, row[reading], side="right") - 1
            row[reading] += self.target[run] - self.runs[run]
            if read >= LENGTH:
                found[reading, self.lengths[reading] - read] = self.least[np.searchsorted(self.samples, row[reading], side="right") - 1]
        return found


def _search(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[pd.DataFrame]:
    """A bit for each string of a stretch that an earlier document has, from rows sorted by anchor; anchors are never split between indexes."""

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        owners = rows.groupby("code")["doc_id"]
        rows = rows[owners.transform("min") < owners.transform("max")]
        if rows.empty:
            return rows.assign(repeats=0)[["doc_id", "at", "repeats"]]
        text, texts = pd.factorize(rows["stretch"])
        doc_id = rows["doc_id"].to_numpy()
        least = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(least, text, doc_id)
        first = RunIndex(list(texts), least).first_labels()[text]
        strings = rows["stretch"].map(len).to_numpy() - LENGTH + 1
        place = np.arange(STRETCH)
        repeats = (((place < strings[:, None]) & (first < doc_id[:, None])) << place).sum(axis=1)
        return pd.DataFrame({"doc_id": doc_id, "at": rows["at"].to_numpy(), "repeats": repeats})[repeats != 0]

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) * (LENGTH + STRETCH) >= block_bytes:
            last = held["code"] == held["code"].iloc[-1]
            if not last.all():
                yield searched(held[~last])
                held = held[last].reset_index(drop=True)
    if held is not None and len(held):
        yield searched(held)


def _one_by_one(found: DataFrame) -> DataFrame:
    """The same for anchors with so many different stretches that they do not fit one index: every string is a group."""
    places = found.select("doc_id", "at", F.col("code"), F.xxhash64("stretch").alias("digest"))
    same = found.groupBy("code", "stretch").agg(F.min("doc_id").alias("first_id"))
    strings = same.select("code", F.xxhash64("stretch").alias("digest"), "first_id", "stretch", F.explode(F.expr(f"sequence(0, length(stretch) - {LENGTH})")).alias("place"))
    strings = strings.withColumn("string", F.expr(f"substring(stretch, place + 1, {LENGTH})")).drop("stretch")
    least = strings.groupBy("string").agg(F.min("first_id").alias("least_id"))
    firsts = strings.join(least, "string").groupBy("code", "digest").agg(F.sort_array(F.collect_list(F.struct("place", "least_id"))).alias("firsts"))
    earlier = F.expr("aggregate(firsts, 0L, (bits, f) -> bits | if(f.least_id < doc_id, shiftleft(1L, f.place), 0L))")
    return places.join(firsts, ["code", "digest"]).select("doc_id", "at", earlier.alias("repeats")).filter("repeats != 0")


def _first_ids(placed: DataFrame) -> DataFrame:
    """Adds the first document with an equal stretch, and whether the anchor has different ones."""
    by_anchor, by_text = Window.partitionBy("code"), Window.partitionBy("code", "digest")
    differ = F.min("digest").over(by_anchor) != F.max("digest").over(by_anchor)
    return placed.withColumn("first_id", F.min("doc_id").over(by_text)).withColumn("differ", differ)


def _first_ids_of_hot(placed: DataFrame) -> DataFrame:
    """The same for anchors of more documents than one task should take: groups shrink before they are shuffled."""
    firsts = placed.groupBy("code", "digest").agg(F.min("doc_id").alias("first_id"))
    anchors = firsts.groupBy("code").agg((F.min("digest") != F.max("digest")).alias("differ"))
    return placed.join(firsts.join(anchors, "code"), ["code", "digest"])


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    place = np.arange(STRETCH)
    for batch in batches:
        spans, kept, sizes = [], [], []
        for text, at, repeats in zip(batch["text"], batch["at"], batch["repeats"]):
            text = text.encode()
            change = np.zeros(len(text) + 1, dtype=np.int8)
            if at is not None:
                begin = (at[:, None] + place)[(repeats[:, None] >> place & 1).astype(bool)]
                change[begin] += 1
                change[begin + LENGTH] -= 1
            gone = np.cumsum(change[:-1], dtype=np.int64) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans.append([{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
            sizes.append(len(text))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "removed": spans, "kept": kept})


def without_later_copies(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(most, once, copies): the rows of ``texts`` whose whole text no smaller doc_id has, and the doc_id of all others.

    ``once`` holds just those rows; ``most`` may hold some copies too and costs
    less.  A copy is no string's first document, so it makes no difference to
    others, and nothing of 50 bytes or more stays of it.
    """
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest")).checkpoint()
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).checkpoint()
    copies = digests.join(first.filter("first_id < last_id"), "digest").filter("doc_id > first_id").select("doc_id").distinct().checkpoint()
    firsts = bloom.filter_of_cells(first.select(bloom.cell("first_id").alias("cell"))).checkpoint()
    most = bloom.keep_possible(texts, firsts, "doc_id")
    return most, bloom.without_ids(most, copies), copies


def remove_repeats(docs: DataFrame, crowd: int = CROWD, block_bytes: int = BLOCK_BYTES, hot: int = HOT) -> DataFrame:
    """Remove from every text the bytes of passages that a document with a smaller ``doc_id`` has, too.

    A byte goes when it lies in a string of 50 bytes that also starts in such a
    document, as given.  One row per row of ``docs`` (``doc_id``, ``text``):
    ``n_bytes``, ``removed`` (start and length of each gap, in bytes of the
    UTF-8 text) and ``kept``, the other bytes.  They can begin or end within a
    character.

    A NULL text is empty.  Rows without ``doc_id`` stay whole and take nothing
    from others.  Repeated rows leave each other alone; a ``doc_id`` names one text.
    """
    checkpoint_root(docs.sparkSession)
    given = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = given.filter("doc_id IS NOT NULL")
    most, once, copies = without_later_copies(texts)
    anchors = most.mapInPandas(lambda batches: _count_anchors(batches, block_bytes), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    several = anchors.filter("n > 1").checkpoint()
    hottest = several.filter(F.col("n") > hot).select("code")
    context = docs.sparkSession.sparkContext
    shared, split = context.broadcast(CodeFilter(several.select("code"))), context.broadcast(CodeFilter(hottest))

    def find(batches: Iterator[pd.DataFrame], split: Broadcast, in_split: bool, chosen: Broadcast | None = None) -> Iterator[pd.DataFrame]:
        """Stretches whose anchor is shared, and in ``split`` or not: all with their digest, or the chosen ones with their text."""
        for ids, offsets, parts in _parts(batches, block_bytes):
            begin, strings, anchor, sums = stretches(parts)
            wanted = shared.value.holds(anchor) & (split.value.holds(anchor) == in_split)
            begin, strings, anchor = begin[wanted], strings[wanted], anchor[wanted]
            if not len(begin):
                continue
            stops = np.cumsum([len(p) for p in parts])
            owner = np.searchsorted(stops, begin, side="right")
            found = pd.DataFrame(
                {
                    "code": anchor.view(np.int64),
                    "doc_id": np.asarray(ids, dtype=np.int64)[owner],
                    "at": begin - np.concatenate([[0], stops])[owner] + np.asarray(offsets, dtype=np.int64)[owner],
                }
            )
            digest = stretch_digests(sums, begin, strings)
            if chosen is None:
                yield found.assign(digest=digest.view(np.int64), strings=strings)
            else:
                asked = chosen.value.holds(digest ^ (found["doc_id"].to_numpy().view(np.uint64) << np.uint64(DOC_SHIFT)))
                text = b"".join(parts)
                spans = zip(begin[asked].tolist(), strings[asked].tolist())
                yield found[asked].assign(stretch=[text[b : b + n + LENGTH - 1] for b, n in spans])

    def digests(in_split: bool) -> DataFrame:
        return most.mapInPandas(lambda batches: find(batches, split, in_split), "code long, doc_id long, at long, digest long, strings int")

    placed = _first_ids(digests(False))
    if not hottest.isEmpty():
        placed = placed.unionByName(_first_ids_of_hot(digests(True)))
    repeated = F.col("doc_id") > F.col("first_id")
    settled = placed.filter(repeated | F.col("differ")).select(
        "doc_id",
        "at",
        F.when(repeated, F.expr("shiftleft(1L, strings) - 1")).alias("repeats"),
        F.when(~repeated, F.col("code")).alias("code"),
        F.when(~repeated, F.col("digest").bitwiseXOR(F.shiftleft("doc_id", DOC_SHIFT))).alias("asks"),
    ).checkpoint()
    open_ones = settled.filter("asks IS NOT NULL")
    chosen = context.broadcast(CodeFilter(open_ones.select(F.col("asks").alias("code"))))
    different = open_ones.groupBy("code", "asks").count().groupBy("code").agg(F.count(F.lit(1)).alias("texts"), F.sum("count").alias("places"))
    many = different.filter((F.col("texts") > crowd) | (F.col("places") > hot)).select("code").checkpoint()
    crowded = context.broadcast(CodeFilter(many))

    def with_text(in_crowd: bool) -> DataFrame:
        return most.mapInPandas(lambda batches: find(batches, crowded, in_crowd, chosen), "code long, doc_id long, at long, stretch binary")

    by_anchor = with_text(False).repartition("code").sortWithinPartitions("code")
    searched = by_anchor.mapInPandas(lambda batches: _search(batches, block_bytes), "doc_id long, at long, repeats long")
    repeats = settled.filter("repeats IS NOT NULL").select("doc_id", "at", "repeats").unionByName(searched)
    if not many.isEmpty():
        repeats = repeats.unionByName(_one_by_one(with_text(True)))
    hits = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "repeats")).alias("hits")).checkpoint()

    touched = bloom.filter_of_cells(hits.select(bloom.cell("doc_id").alias("cell")))
    gap = "array<struct<start: long, length: long>>"
    changed = bloom.keep_possible(once, touched, "doc_id").join(hits, "doc_id", "left")
    changed = changed.select("doc_id", "text", "hits.at", "hits.repeats").mapInPandas(_remove, f"doc_id long, n_bytes long, removed {gap}, kept binary")

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    whole = bloom.keep_possible(once, touched, "doc_id", absent=True).unionByName(given.filter("doc_id IS NULL"))
    whole = whole.select("doc_id", n_bytes, F.expr(f"CAST(array() AS {gap})").alias("removed"), F.encode("text", "UTF-8").alias("kept"))

    short = F.octet_length("text") < LENGTH
    copied = bloom.keep_possible(
        texts.select("doc_id", n_bytes, F.when(short, F.encode("text", "UTF-8")).otherwise(F.lit(b"")).alias("kept")),
        bloom.filter_of_cells(copies.select(bloom.cell("doc_id").alias("cell"))),
        "doc_id",
    ).join(copies, "doc_id")
    everything = F.expr(f"CAST(if(n_bytes < {LENGTH}, array(), array(struct(0L AS start, n_bytes AS length))) AS {gap})")
    return changed.unionByName(whole).unionByName(copied.select("doc_id", "n_bytes", everything.alias("removed"), "kept"))


def removal_report(docs: DataFrame, crowd: int = CROWD, block_bytes: int = BLOCK_BYTES, hot: int = HOT) -> DataFrame:
    """Bytes, removed bytes and gaps of each document, and a digest of what is left."""
    return remove_repeats(docs, crowd, block_bytes, hot).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
