"""Phrases whose words belong together, grown best first from their beginnings and ends.

A phrase scores by how often its parts occur together: at every cut between
two words, twice its count over the counts of the two parts, and the worst cut
decides.  A phrase occurs no more often than any part of it, so the count of a
part bounds the score of all longer phrases around it.  Starting from
counted words and pairs, only parts whose bound reaches a threshold are grown
by a word; the threshold falls until each language has settled its best
phrases, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.llm.code_filter import CodeFilter
from claimforge.session import checkpoint_root

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
SPACES = r"[\x20\x09]+"
MAX_WORDS = 4
#: A phrase is part of a longer one when that has at least this percentage of its occurrences.
PART_PERCENT = 80
#: Bytes of text that a task splits into words at a time; a longer text is split alone.
SPLIT_BYTES = 16_000_000


def _hash_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _extend(code: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The code of a phrase and one more word."""
    code = (code ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return code ^ (code >> np.uint64(29))


def phrase_filter(phrases: DataFrame) -> CodeFilter:
    """A filter of the phrases in a table (lang, phrase)."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = batch["phrase"].str.split(" ", expand=True)
                code = _hash_words(pa.array(batch["lang"]))
                for c in words:
                    code = _extend(code, _hash_words(pa.array(words[c])))
                yield pd.DataFrame({"code": code.view(np.int64)})

    return CodeFilter(phrases.select("lang", "phrase").mapInPandas(codes, "code long"))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, with A-Z in lower case, and the number of the piece that each lies in."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_ENDS).flatten()
    words = pc.split_pattern_regex(pieces, SPACES)
    piece = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    filled = pc.not_equal(words, "")
    return words.filter(filled), piece[filled.to_numpy(zero_copy_only=False)]


def count_phrases(lang: str, texts: pa.Array, size: int, grown: tuple | None) -> pa.Table:
    """(phrase, n) for phrases of ``size`` words.

    ``grown`` holds two filters of phrases one word shorter: both the beginning
    and the end of a counted phrase are in the first, one of them in the second.
    """
    words, piece = split_words(texts)
    coded = words.dictionary_encode()
    names, at = coded.dictionary, coded.indices.to_numpy()
    hashed = _hash_words(names)
    begin = np.arange(len(at) - size + 1) if len(at) >= size else np.empty(0, dtype=np.int64)
    begin = begin[piece[begin] == piece[begin + size - 1]]
    if grown and len(begin):
        seed = _hash_words(pa.array([lang]))
        passed = []
        for shift in (0, 1):
            code = seed
            for k in range(size - 1):
                code = _extend(code, hashed[at[begin + shift + k]])
            passed.append([one.holds(code) for one in grown])
        (first_frequent, first_open), (last_frequent, last_open) = passed
        begin = begin[first_frequent & last_frequent & (first_open | last_open)]
    key = at[begin].astype(np.int64)
    for k in range(1, size):
        _, key = np.unique(key, return_inverse=True)
        key = key * len(names) + at[begin + k]
    _, where, n = np.unique(key, return_index=True, return_counts=True)
    parts = [names.take(pa.array(at[begin[where] + k])) for k in range(size)]
    phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", names.type)) if size > 1 else parts[0]
    return pa.table({"phrase": phrase, "n": pa.array(n, pa.int64())})


def phrase_counts(docs: DataFrame, size: int, grown: tuple | None = None) -> DataFrame:
    """(lang, phrase, n) over ``docs`` (lang, text) for the phrases that ``count_phrases`` counts."""
    shared = docs.sparkSession.sparkContext.broadcast(grown)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            part = np.cumsum(pc.binary_length(table["text"]).to_numpy()) // SPLIT_BYTES
            for (lang, _), rows in pd.DataFrame({"lang": table["lang"].to_pandas(), "part": part}).groupby(["lang", "part"]).groups.items():
                texts = table["text"].take(pa.array(rows)).combine_chunks().cast(pa.large_string())
                found = count_phrases(lang, texts, size, shared.value)
                names = pa.repeat(pa.scalar(lang, pa.string()), len(found))
                yield from pa.table([names, found["phrase"].cast(pa.string()), found["n"]], schema=schema).to_batches(max_chunksize=100_000)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words_of(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("words", F.split("phrase", " "))


def with_bounds(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``bound``, which no longer phrase that begins or ends with one can exceed."""
    first, last = (words.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"n_{name}")) for name in ("first", "last"))
    ends = _words_of(phrases).select("lang", "phrase", "n", F.col("words")[0].alias("first"), F.element_at("words", -1).alias("last"))
    known = ends.join(first, ["lang", "first"]).join(last, ["lang", "last"])
    return known.select("lang", "phrase", F.expr("(CAST(n AS decimal(19, 0)) * 2000000) div (n + least(n_first, n_last))").alias("bound"))


def with_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, n) with the score, ``l`` and ``r`` of their worst cut, the first of equal ones.

    A phrase with an uncounted part, which was not worth growing, scores -1.
    """
    cut = (
        _words_of(phrases)
        .withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
        .withColumn("left", F.expr("array_join(slice(words, 1, k), ' ')"))
        .withColumn("right", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
    )
    for part, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], "left")
    score = F.expr("coalesce((CAST(n AS decimal(19, 0)) * 2000000) div (l + r), -1L)")
    worst = cut.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return worst.select("lang", "phrase", "n", "cut.score", "cut.l", "cut.r")


def without_parts(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer phrase.

    One more word on either side is enough to look at: a still longer phrase
    occurs no more often than the one between.
    """
    parts = _words_of(longer).select(
        "lang", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("part"), F.col("n").alias("n_longer")
    )
    most = parts.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n_longer").alias("n_longer"))
    inside = F.expr(f"CAST(n_longer AS decimal(19, 0)) * 100 >= CAST(n AS decimal(19, 0)) * {PART_PERCENT}")
    return scored.join(most, ["lang", "phrase"], "left").filter(~F.coalesce(inside, F.lit(False))).drop("n_longer")


def _best(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)


def _score_at(scored: DataFrame, place: int) -> DataFrame:
    """(lang, threshold): the score in a place of each language's list, 0 when the list is shorter."""
    found = _best(scored, place).groupBy("lang").agg(F.min("score").alias("least"), F.max("rank").alias("ranks"))
    return found.select("lang", F.when(F.col("ranks") == place, F.col("least")).otherwise(0).alias("threshold"))


def find_collocations(docs: DataFrame, top: int = 2000, min_count: int = 30) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words, from whole ``text`` by ``lang``.

    Texts are split at punctuation and line ends, and pieces at blanks; words
    are compared with A-Z in lower case.  Phrases with ``min_count``
    occurrences compete.  One that lies in a longer phrase with 80 % of its
    occurrences is left out.  Returned are ``rank`` (by score, count, then
    phrase), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts
    at the worst cut, the words ``n`` of the language, and ``score`` in
    millionths.

    A NULL text is empty and a NULL language is ``und``.  Repeated rows count
    each time; other columns are ignored; no phrases give no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = F.col("n") >= min_count
    every = phrase_counts(texts, 1).checkpoint()
    words = every.filter(frequent)
    known = phrase_filter(words)
    pairs = phrase_counts(texts, 2, (known, known)).filter(frequent).checkpoint()
    paired = with_scores(pairs, words).checkpoint()
    pair_bounds = with_bounds(pairs, words).checkpoint()
    pair_filter = phrase_filter(pairs)

    place = 2 * top
    thresholds = _score_at(paired, place).checkpoint()
    while True:
        grown, bounds, known = [], pair_bounds, pair_filter
        for size in range(3, MAX_WORDS + 1):
            open_ones = phrase_filter(bounds.join(thresholds, "lang").filter("bound >= threshold"))
            longer = phrase_counts(texts, size, (known, open_ones)).filter(frequent).checkpoint()
            grown.append(longer)
            if size < MAX_WORDS:
                bounds, known = with_bounds(longer, words), phrase_filter(longer)
        longer = grown[0].unionByName(grown[1])
        scored = with_scores(pairs.unionByName(longer), words.unionByName(pairs).unionByName(longer))
        sure = without_parts(scored.join(thresholds, "lang").filter("score >= threshold"), longer)
        best = _best(sure, top).checkpoint()
        settled = best.groupBy("lang").agg(F.max("rank").alias("ranks"))
        short = thresholds.filter("threshold > 0").join(settled, "lang", "left").filter(F.coalesce("ranks", F.lit(0)) < top).select("lang").checkpoint()
        if short.isEmpty():
            break
        place *= 4
        lower = _score_at(paired, place).join(short, "lang")
        thresholds = thresholds.join(short, "lang", "left_anti").unionByName(lower).checkpoint()

    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
