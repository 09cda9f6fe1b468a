"""Exact token statistics of a corpus for every context limit at once.

Documents are encoded once and aggregated by encoded length.  Suffix sums
over that histogram then answer, for any limit, how many documents fit, how
many tokens a cut at the limit leaves, and every quantile.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the rank files' vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs``; ``vocabulary`` is a rank file that the driver can read.

    A NULL or empty text has 0 tokens.  Control strings in a text are encoded
    as ordinary text.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        pairs = (line.split() for line in ranks.value.splitlines() if line)
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(encoding.encode_ordinary(text or "")) for text in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per encoded length that occurs, read as a context limit.

    ``docs`` have that length; ``docs_within`` fit into the limit, the share
    ``quantile`` of all; ``tokens_within`` are the tokens of those, and
    ``tokens_truncated`` what all documents keep when cut at the limit.  An
    empty corpus gives no rows.  The sums run over one row per length.
    """
    histogram = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count(F.lit(1)).alias("docs"))
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("docs") * F.col("context_limit")
    summed = histogram.select(
        "context_limit",
        "docs",
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum(tokens).over(everything).alias("all_tokens"),
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_beyond"),
    )
    within = F.col("all_docs") - F.col("docs_beyond")
    return summed.select(
        "context_limit",
        "docs",
        within.alias("docs_within"),
        (within / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_beyond")).alias("tokens_within"),
        (F.col("all_tokens") - F.col("tokens_beyond") + F.col("docs_beyond") * F.col("context_limit")).alias("tokens_truncated"),
    )


def token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of ``docs``; vocabularies lie in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_histogram(encoded_lengths(docs, os.path.join(folder, VOCABULARY)))
