"""How claim totals of each service month develop as late and revised claims come in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.functions.parsing import month_start
from claimforge.plans import stages as pl


def development_triangle(claims: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Claims and incurred amount per service month, as known at the end of each month from ``first`` to ``last``.

    A claim counts by its latest version created by then.  Each version is
    therefore current from the month it was created in until the month of the
    next one; these intervals are summed up before they are spread over months,
    so what is spread grows with the months and not with the claims.
    """
    version = F.struct("created_timestamp", "source_file", "claim_amount", "claim_date")
    known = claims.dropna(subset=["claim_id", "claim_date", "created_timestamp", "claim_amount"])
    monthly = known.groupBy("claim_id", month_start("created_timestamp").alias("since")).agg(F.max(version).alias("v"))
    until = F.lead("since").over(Window.partitionBy("claim_id").orderBy("since"))
    intervals = monthly.select(
        month_start("v.claim_date").alias("claim_month"), "since", F.add_months(until, -1).alias("until"), F.col("v.claim_amount").alias("amount")
    )
    sums = intervals.groupBy("claim_month", "since", "until").agg(F.count("amount").alias("claims"), F.sum("amount").alias("amount"))
    begin, end = F.greatest("since", "claim_month", F.lit(first)), F.least("until", F.lit(last))
    months = F.when(begin <= end, F.sequence(begin, end, F.expr("INTERVAL 1 MONTH")))
    cells = (
        sums.select("claim_month", F.explode(months).alias("valuation_month"), "claims", "amount")
        .groupBy("claim_month", "valuation_month")
        .agg(F.sum("claims").alias("claims"), F.sum("amount").alias("incurred"))
    )
    along = Window.partitionBy("claim_month").orderBy("valuation_month")
    follows = F.lag("valuation_month").over(along) == F.add_months("valuation_month", -1)
    return cells.select(
        "claim_month",
        "valuation_month",
        F.months_between("valuation_month", "claim_month").cast("int").alias("lag_months"),
        "claims",
        "incurred",
        F.when(follows, F.try_divide("incurred", F.lag("incurred").over(along))).alias("growth"),
    )


def claims_development_triangle(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """The development of valid claims by service month and month of valuation."""
    return development_triangle(pl.validated_claims(spark, data_dir).filter("is_valid"), first, last)


#: Plain-SQL statement of the triangle: every month end looks at all versions again.
CLAIMS_DEVELOPMENT_TRIANGLE_SQL = """
WITH typed AS (
    SELECT claim_id, source_file,
        CASE WHEN regexp_matches(trim(claim_amount, ' \t'), '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(claim_amount, ' \t') AS DOUBLE) END AS amount,
        CASE WHEN regexp_matches(trim(claim_date, ' \t'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN TRY_CAST(left(trim(claim_date, ' \t'), 10) AS DATE) END AS day,
        CASE WHEN regexp_matches(trim(created_timestamp, ' \t'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?$')
            THEN TRY_CAST(replace(replace(trim(created_timestamp, ' \t'), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS created
    FROM claim_feed WHERE policy_id IS NOT NULL),
valued AS (
    SELECT m::DATE AS valuation_month, claim_id, day, amount,
        row_number() OVER (PARTITION BY m, claim_id ORDER BY created DESC, source_file DESC, amount DESC, day DESC) AS place
    FROM typed, range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS r(m)
    WHERE amount > 0 AND claim_id IS NOT NULL AND day IS NOT NULL AND created < m + INTERVAL 1 MONTH),
cells AS (
    SELECT date_trunc('month', day)::DATE AS claim_month, valuation_month, count(*) AS claims, sum(amount) AS incurred
    FROM valued WHERE place = 1 AND date_trunc('month', day) <= valuation_month GROUP BY ALL)
SELECT c.claim_month, c.valuation_month, date_diff('month', c.claim_month, c.valuation_month)::INT AS lag_months, c.claims, c.incurred, c.incurred / p.incurred AS growth
FROM cells c LEFT JOIN cells p ON p.claim_month = c.claim_month AND p.valuation_month = c.valuation_month - INTERVAL 1 MONTH
"""
