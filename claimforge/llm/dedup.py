"""Exact deduplication that shuffles only rows whose content may be repeated.

The first pass marks, in a fixed-size Bloom filter, the cells into which more
than one row falls.  The second pass tests every row against it: a row alone
in its cell is surely unique and passes straight through; only the others are
grouped by their full digest.  Texts are read once: both passes work on a
written table of ids and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import bloom
from claimforge.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical without ASCII white space; NULL counts as
    empty, so NULL, empty and blank texts form one group.  The row with the
    most code points stays, of those the smallest doc_id.  Rows that repeat a
    doc_id count as members; ``kept`` holds for each that has the kept id.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = docs.select(
        "doc_id", F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"), F.length(text).alias("n_chars")
    ).checkpoint()
    cells = digests.select(bloom.cell("text_sha256").alias("cell"))
    repeated = bloom.filter_of_cells(cells.groupBy("cell").count().filter("count > 1").select("cell"))

    single = bloom.keep_possible(digests, repeated, "text_sha256", absent=True).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    possible = bloom.keep_possible(digests, repeated, "text_sha256")
    groups = possible.groupBy("text_sha256").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = possible.join(groups, "text_sha256").select("doc_id", (-F.col("best.minus_id")).alias("keep_id"), "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
