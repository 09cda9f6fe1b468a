"""The dashboard mart, the development triangle and repaired rejects.

Claims and policies written here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimforge.plans import claims_job, mart, reserving
from claimforge.plans.business_reports import policy_version_history
from frames import assert_same, duck

POLICY = "policy_id string, customer_id string, policy_start_date date, policy_end_date date"


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_triangle_matches_sql(spark, data_root, data):
    folder = f"{data_root}/{data}"
    assert_same(reserving.claims_development_triangle(spark, folder), duck(folder, reserving.CLAIMS_DEVELOPMENT_TRIANGLE_SQL))


def test_a_revised_date_moves_the_claim(spark):
    day = dt.date.fromisoformat
    rows = [("K", day("2024-01-20"), dt.datetime(2024, 1, 25), 10.0, "a"), ("K", day("2024-02-02"), dt.datetime(2024, 3, 5), 30.0, "b"), ("L", day("2024-01-02"), dt.datetime(2024, 2, 1), 5.0, "b")]
    claims = spark.createDataFrame(rows, "claim_id string, claim_date date, created_timestamp timestamp, claim_amount double, source_file string")
    found = {(r.claim_month.month, r.valuation_month.month): (r.claims, r.incurred, r.growth) for r in reserving.development_triangle(claims, day("2024-01-01"), day("2024-04-01")).collect()}
    assert found == {(1, 1): (1, 10, None), (1, 2): (2, 15, 1.5), (1, 3): (1, 5, 5 / 15), (1, 4): (1, 5, 1), (2, 3): (1, 30, None), (2, 4): (1, 30, 1)}


def test_facts_take_the_version_in_force(spark, sf_small):
    facts = mart.claims_dashboard_mart(spark, sf_small)
    versions = policy_version_history(spark, sf_small).alias("v")
    gold = claims_job.claims_gold_scoring(spark, sf_small)
    inside = "g.policy_id = v.policy_id AND v.valid_from <= g.claim_date AND (v.valid_to IS NULL OR v.valid_to >= g.claim_date)"
    covers = F.expr("IF(g.claim_date BETWEEN v.policy_start_date AND v.policy_end_date, 'YES', 'NO')")
    expected = gold.alias("g").join(versions, F.expr(inside), "left").select("g.claim_id", "g.policy_id", F.col("v.version").alias("policy_version"), "g.claim_date", "v.sum_insured", covers.alias("covered"), "risk_score")
    assert_same(facts.select(*expected.columns), expected.toPandas())
    assert facts.filter("policy_version IS NOT NULL").count() > 0


def test_facts_without_a_dimension_row_are_reported(spark):
    facts = spark.createDataFrame([("a",), (None,)], "hospital_id string")
    mart.check_keys(facts, facts.dropna(), ["hospital_id"], "dim_hospital")
    for wrong in (facts.limit(0), facts.unionAll(facts)):
        with pytest.raises(mart.MissingDimensionRows):
            mart.check_keys(facts, wrong, ["hospital_id"], "dim_hospital")
