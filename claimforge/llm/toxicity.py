"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick over whole texts.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs written for letters become the letters they stand for, and
everything else becomes a space.  Terms match at the start of a word, so
inflected and joined forms count.  Hits inside an exception phrase do not
count.  Hits are normalised by the length of the text.

The lexicon's terms and weights are learned from at most ``SAMPLE`` labelled
documents: words and word beginnings far more frequent in toxic documents are
candidates, and a lasso logistic regression weights them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.quality import in_fold
from claimforge.session import checkpoint_root

#: Labelled documents that training uses at most, chosen by a hash of the id.
SAMPLE = 15_000
#: Candidate terms that the regression weights at most, the most telling first.
TERMS = 1_500
SHORTEST, LONGEST = 4, 10
#: Phrases whose words mean no harm though they begin like a term.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser")

#: Digits and signs written for letters, then Cyrillic and Greek letters that look like Latin ones.
SUBSTITUTES = dict(zip("013457@$", "oieastas")) | dict(zip("асеіјорѕтухкмнвαεικονρτυχ", "aceijopstyxkmhbaeikovptux"))
_FOLD = str.maketrans(SUBSTITUTES)
_OTHER = re.compile(r"[^\w]+|_+")


def fold(text: str | None) -> str:
    """The text's words in folded form, each after one space."""
    folded = unicodedata.normalize("NFKC", text or "").lower().translate(_FOLD)
    return " " + _OTHER.sub(" ", folded).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    intercept: float
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


def matcher(terms: list[str], exceptions: tuple[str, ...]):
    """An automaton over folded text that finds terms at word starts, and whole exception phrases."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in exceptions:
        folded = fold(phrase)
        automaton.add_word(folded, (None, len(folded)))
    for term in terms:
        automaton.add_word(" " + term, (term, len(term) + 1))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def hits(automaton, folded: str) -> dict[str, float]:
    """Per term, its hits per hundred words on a logarithmic scale."""
    if not len(automaton):
        return {}
    found = [(end - length + 1, end, term) for end, (term, length) in automaton.iter(folded)]
    excused = [(start, end) for start, end, term in found if term is None]
    counts: dict[str, int] = {}
    for start, end, term in found:
        if term is not None and not any(a <= start and end <= b for a, b in excused):
            counts[term] = counts.get(term, 0) + 1
    words = max(1, folded.count(" ") - 1)
    return {term: log1p(100 * n / words) for term, n in counts.items()}


def beginnings(folded: str) -> set[str]:
    """Every word and word beginning that could be a term."""
    return {word[:n] for word in set(folded.split()) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def candidate_terms(texts: DataFrame, toxic: int, clean: int) -> list[str]:
    """Terms at least eight times as frequent among toxic documents as among clean ones, without those that a shorter one covers."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                for term in beginnings(fold(text)):
                    counts.setdefault(term, [0, 0])[int(label)] += 1
            yield pd.DataFrame([(t, c, x) for t, (c, x) in counts.items()], columns=["term", "clean", "toxic"])

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counted = (
        texts.mapInPandas(seen, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("odds", odds)
        .filter((F.col("odds") >= log(8)) & (F.col("toxic") >= max(3, toxic // 400)))
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term")
        .limit(10 * TERMS)
    )
    ranked = {r["term"]: r["odds"] for r in counted.collect()}
    covered = lambda term: any(ranked.get(term[:n], -9) >= ranked[term] - 1.5 for n in range(SHORTEST, len(term)))
    return [term for term in ranked if not covered(term)][:TERMS]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from the texts of ``docs`` and ``labels`` (``doc_id``, ``label``: 1 for toxic).

    Rows with a NULL label or doc_id are left out.  With labels of one kind
    only, the lexicon is empty and the score is that label's smoothed share.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").dropDuplicates(["text"]).checkpoint()
    counts = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = counts.get(1.0, 0), counts.get(0.0, 0)
    terms = candidate_terms(texts, toxic, clean) if toxic and clean else []
    if not terms:
        return Lexicon(log((toxic + 1) / (clean + 1)), {}, exceptions)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, place = matcher(terms, exceptions), {t: i for i, t in enumerate(terms)}
        for batch in batches:
            held = [sorted((place[t], v) for t, v in hits(automaton, fold(text)).items()) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "at": [[i for i, _ in h] for h in held], "held": [[v for _, v in h] for h in held]})

    rows = texts.mapInPandas(found, "label double, at array<int>, held array<double>").collect()
    spark = docs.sparkSession
    features = spark.createDataFrame([(r["label"], Vectors.sparse(len(terms), r["at"], r["held"])) for r in rows], ["label", "features"])
    model = LogisticRegression(elasticNetParam=1.0, regParam=0.0005, maxIter=60, standardization=False).fit(features.checkpoint())
    weights = {t: float(w) for t, w in zip(terms, model.coefficients.toArray()) if w}
    return Lexicon(float(model.intercept), weights, exceptions)


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (``doc_id``, ``text``); a NULL or empty text has no hits."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = matcher(list(lexicon.weights), lexicon.exceptions)
        for batch in batches:
            totals = [lexicon.intercept + sum(lexicon.weights[t] * v for t, v in hits(automaton, fold(text)).items()) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [1 / (1 + exp(-max(-500.0, t))) for t in totals]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; held-out documents' labels are never read."""
    known = labels.filter(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scored = score_documents(docs, train(docs, known))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
