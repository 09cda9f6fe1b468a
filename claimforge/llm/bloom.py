"""Bloom filters as small DataFrames of bit words, built and probed with built-in functions.

A filter has a fixed number of cells, so it is safe to broadcast whatever the
size of the data: ``2 ** CELL_BITS`` bits take 8 MB.  Data that overfill it
only make more rows pass; nothing that was put in is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_BITS = 26
#: Bit words (64 cells each) held by one row of a filter.
ROW_WORDS = 512


def cell(*key: str | Column) -> Column:
    """The cell of a filter that a key falls into."""
    return F.xxhash64(*key, F.lit("cell")).bitwiseAND(F.lit((1 << CELL_BITS) - 1))


def filter_of_cells(cells: DataFrame) -> DataFrame:
    """A filter holding the cells in the only column, ``cell``; at most 2048 rows."""
    words = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")).alias("bits")
    )
    rows = words.groupBy(F.expr(f"word div {ROW_WORDS}").alias("_bloom_row")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.expr(f"int(word % {ROW_WORDS})"), "bits"))).alias("held")
    )
    return rows.select(
        "_bloom_row", F.expr(f"transform(sequence(0, {ROW_WORDS - 1}), i -> coalesce(held[i], 0L))").alias("_bloom_bits")
    )


def keep_possible(rows: DataFrame, bloom: DataFrame, *key: str | Column, absent: bool = False) -> DataFrame:
    """Rows whose key may be in the filter, or with ``absent`` those whose key is surely not in it."""
    marked = rows.withColumn("_bloom_cell", cell(*key)).withColumn(
        "_bloom_row", F.expr(f"shiftright(_bloom_cell, 6) div {ROW_WORDS}")
    )
    found = F.expr(
        f"_bloom_bits IS NOT NULL AND getbit(_bloom_bits[int(shiftright(_bloom_cell, 6) % {ROW_WORDS})], int(_bloom_cell & 63)) = 1"
    )
    joined = marked.join(F.broadcast(bloom), "_bloom_row", "left" if absent else "inner")
    return joined.filter(~found if absent else found).drop("_bloom_cell", "_bloom_row", "_bloom_bits")


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``rows`` whose id is not in the only column of ``ids``; just those that may be in it are shuffled."""
    gone = ids.toDF("_gone").distinct()
    bloom = filter_of_cells(gone.select(cell("_gone").alias("cell")))
    # An anti join would be moved ahead of the filter, and shuffle all rows.
    doubtful = keep_possible(rows, bloom, column).join(gone, F.col(column) == F.col("_gone"), "left").filter("_gone IS NULL").drop("_gone")
    return keep_possible(rows, bloom, column, absent=True).unionByName(doubtful)
