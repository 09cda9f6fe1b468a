"""Laws the pipeline keeps, on generated rows and on the small data set."""
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimforge.functions.rules import NORMAL
from claimforge.operators import claims as claim_ops
from claimforge.operators import kpi as kpi_ops
from claimforge.plans import core
from claimforge.plans import stages as pl
from claimforge.sources import feeds

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
values = st.sampled_from(["x", "y", "z"])


def test_rows_split_into_valid_rejected_and_deduplicated(spark, sf_small):
    validated = pl.validated_claims(spark, sf_small)
    refined = pl.refined_claims(spark, sf_small)
    silver, rejects = claim_ops.split_valid(refined)
    assert refined.count() == silver.count() + rejects.count()
    assert validated.count() == feeds.claim_feed(spark, sf_small).count() >= refined.count()


def test_join_keeps_every_silver_claim(spark, sf_small):
    assert pl.enriched_before_dedup(spark, sf_small).count() == pl.silver_claims(spark, sf_small).count()


def test_kpi_totals_equal_snapshot_totals(spark, sf_small):
    scored = pl.scored_claims(spark, sf_small)
    kpis = kpi_ops.daily_kpis(scored)
    a = kpis.agg(F.sum("total_claim_amount"), F.sum("fraud_cases"), F.sum("total_claims")).first()
    b = scored.agg(F.sum("claim_amount"), F.count_if(F.col("fraud_flag") != NORMAL), F.count("claim_id")).first()
    assert abs(a[0] - b[0]) < 1e-6 and a[1] == b[1] and a[2] == b[2]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        results = []
        for n in ["3", "17"]:
            spark.conf.set(key, n)
            results.append(sorted(map(tuple, core.flagship_daily_fraud_kpis(spark, sf_small).collect()), key=str))
            results.append(sorted(map(tuple, core.dedup_customer_day(spark, sf_small).collect()), key=str))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set(key, before)
