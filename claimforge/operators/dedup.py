"""Keep the latest row per key.

``keep_latest`` is the one primitive behind every deduplication in the
pipeline: ``row_number()`` over a key, ordered greatest first with NULLs
last, keeping row 1.  Spark plans this shape as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot
key (one customer, or every NULL key together) reaches the exchange as one
row per map task, never as a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_RN = "__rank_in_key"


def newest_first(*cols: str) -> list[Column]:
    """Descending sort keys with NULLs ranked last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    tiebreak_rest: bool = True,
) -> DataFrame:
    """One row per ``keys`` value (NULL is a value of its own).

    The kept row has the greatest ``by`` values, compared in order with NULLs
    ranked last.  With ``tiebreak_rest`` every other column is appended as a
    further descending tie-breaker, so rows still tied are exact repeats and
    the result never depends on partitioning or task order.
    """
    order = list(by)
    if tiebreak_rest:
        order += [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*newest_first(*order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
