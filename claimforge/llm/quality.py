"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Small decision trees are grown on labelled documents; every path from a root
becomes a conjunction of comparisons.  A lasso logistic regression over those
rules keeps the few that matter, and the kept rules compile into one Spark
column expression, so scoring any number of documents runs no Python.

Only training reads labels, from at most ``SAMPLE`` labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.session import checkpoint_root

#: Labelled documents that training uses at most, chosen by a hash of the id.
SAMPLE = 20_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊÍÑÓÔÖÙÚÛÜ"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all zero for a NULL or empty one."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    count = F.size(words)
    return {
        "log_chars": F.log1p(F.length(text)),
        "word_chars": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "punctuation": 1 - F.length(F.translate(text, PUNCTUATION, "")) / chars,
        "sentence_marks": 1 - F.length(F.translate(text, ".,", "")) / chars,
        "capitals": 1 - F.length(F.translate(text, CAPITALS, "")) / chars,
        "digits": 1 - F.length(F.translate(text, "0123456789", "")) / chars,
        "lines": 1 - F.length(F.translate(text, "\n", "")) / chars,
    }


@dataclass(frozen=True)
class Rules:
    """Weighted conjunctions: each a weight and comparisons (statistic, above, limit)."""

    intercept: float
    weighted: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, text: Column) -> Column:
        """The probability of label 1 of a text.

        The statistics are bound to a lambda's variable, which keeps the
        optimizer from computing them again for every comparison.
        """
        statistics = F.struct(*[c.alias(n) for n, c in text_statistics(text).items()])

        def total(row: Column) -> Column:
            parts = [F.when(holds(rule, row), weight).otherwise(0.0) for weight, rule in self.weighted]
            return sum(parts, F.lit(self.intercept))

        return 1 / (1 + F.exp(-F.transform(F.array(statistics), total)[0]))


def holds(rule: tuple[tuple[str, bool, float], ...], row: Column) -> Column:
    out = F.lit(True)
    for name, above, limit in rule:
        out = out & (row[name] > limit if above else row[name] <= limit)
    return out


def tree_paths(description: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root to a node, read from a forest's printed trees."""
    paths, at = set(), {}
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            above = [step for d, step in sorted(at.items()) if d < depth]
            at = {d: step for d, step in at.items() if d < depth} | {depth: (names[int(found[2])], found[3] == ">", float(found[4]))}
            paths.add(tuple(sorted({*above, at[depth]})))
    return paths


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 8, depth: int = 3, penalty: float = 0.0005) -> Rules:
    """Rules from rows of statistics and ``label``, 0 or 1.

    With labels of one kind only, the score is constant: that label's share,
    smoothed; without any rows it is one half.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        ones, rows = counts.get(1.0, 0), sum(counts.values())
        share = (ones + 1) / (rows + 2)
        return Rules(log(share / (1 - share)), ())
    features = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7).fit(features)
    rules = sorted(tree_paths(forest.toDebugString, names))
    row = F.struct(*names)
    tested = labelled.select("label", F.array(*[holds(rule, row).cast("double") for rule in rules]).alias("held"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30, standardization=False)
    model = lasso.fit(tested.select("label", array_to_vector("held").alias("features")))
    kept = tuple((float(w), rule) for w, rule in zip(model.coefficients.toArray(), rules) if w)
    return Rules(float(model.intercept), kept)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Rules:
    """Rules for ``label`` (0 or 1) in ``labels`` (``doc_id``, ``label``) from the texts of ``docs``.

    Rows with a NULL label or doc_id are left out.
    """
    checkpoint_root(docs.sparkSession)
    chosen = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    statistics = text_statistics(F.col("text"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", *[c.alias(n) for n, c in statistics.items()])
    return fit_rules(rows.coalesce(4).checkpoint(), list(statistics))


def score_documents(docs: DataFrame, rules: Rules) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; a column of that name is replaced."""
    return docs.withColumn("score", rules.score(F.col("text")))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id, as text, falls into a fold."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def quality_report(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; held-out documents' labels are never read."""
    known = labels.filter(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("label"))
    scored = score_documents(docs.select("doc_id", "text"), train(docs, known))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
