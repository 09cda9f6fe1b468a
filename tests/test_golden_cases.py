"""Hand-sized claims and policies that pin rule order, lookbacks, NULLs and dedup order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimforge.operators import claims as claim_ops
from claimforge.operators import enrich as enrich_ops
from claimforge.operators import fraud as fraud_ops
from claimforge.operators import kpi as kpi_ops
from claimforge.operators import policies as policy_ops
from claimforge.plans import risk_models, stages
from claimforge.schemas import CLAIMS_BRONZE_SCHEMA

AS_OF = dt.date(2024, 4, 1)
RUN_TS = dt.datetime(2024, 4, 1, 2, 0, 0)
OLD = "landing/policies/ingestion_20240331/policies.json"
NEW = "landing/policies/ingestion_20240401/policies.json"

POLICIES = [
    ("P1", "C1", "2024-01-01", "2024-12-31", 1000.0, OLD),
    ("P1", "C1", "2024-01-01", "2024-12-31", 2000.0, NEW),
    ("P2", "C2", "2024-01-01", "2024-03-31", 1000.0, NEW),
    ("P3", "C3", "2024-02-01", "2024-04-01", 1000.0, OLD),
    ("P3", "C3", "2024-02-01", "2024-04-01", 0.0, NEW),
    ("P4", "C4", "2024-06-01", "2024-12-31", 1000.0, NEW),
    (None, "C5", "2024-01-01", "2024-12-31", 1000.0, NEW),
]


def _claim(cid, pid, cust, amount, day, hour):
    return (cid, pid, cust, amount, day, "OUTPATIENT", "H1", "D1", f"{day} {hour:02d}:00:00", "claims_0.csv")


CLAIMS = [
    _claim("A1", "P1", "C1", "100", "2024-01-01", 9),
    _claim("A2", "P1", "C1", "100", "2024-01-10", 9),
    _claim("A3", "P1", "C1", "100", "2024-01-20", 9),
    _claim("A4", "P1", "C1", "1000", "2024-01-31", 9),
    _claim("A5", "P1", "C1", "100", "2024-02-01", 9),
    _claim("A6", "P1", "C1", "100", "2024-03-15", 9),
    _claim("B1", "P2", "C2", "200", "2024-02-01", 9),
    _claim("D1", "P3", "C3", None, "2024-02-01", 9),
    _claim("D2", "P3", "C3", "300", "2024-03-01", 9),
    _claim("D3", "P3", "C3", "-5", "2024-03-01", 10),
    _claim("E1", None, "C4", "50", "2024-02-01", 9),
    _claim("E2", None, "C4", "0", "2024-02-02", 9),
    _claim("E3", "P4", "C4", "400", "2024-02-03", 9),
    _claim("E3", "P4", "C4", "500", "2024-02-04", 9),
]

EXPECTED_30 = {
    "A1": "NORMAL", "A2": "NORMAL", "A3": "NORMAL", "A4": "HIGH_AMOUNT", "A5": "FREQUENT_CLAIMS",
    "A6": "NORMAL", "B1": "OUTSIDE_POLICY", "D1": "NORMAL", "E3": "OUTSIDE_POLICY",
}
EXPECTED_ALL = dict(EXPECTED_30, A6="FREQUENT_CLAIMS")


@pytest.fixture(scope="module")
def frames(spark):
    records = spark.createDataFrame(
        POLICIES,
        "policy_id string, customer_id string, policy_start_date string, policy_end_date string, "
        "sum_insured double, source_file string",
    )
    bronze = spark.createDataFrame(CLAIMS, CLAIMS_BRONZE_SCHEMA)
    refined = policy_ops.refine_policies(policy_ops.type_policies(records), AS_OF)
    refined_claims = claim_ops.refine_batch(bronze, RUN_TS)
    active = policy_ops.split_status(refined)[0]
    silver = claim_ops.split_valid(refined_claims)[0]
    enriched = enrich_ops.latest_claim(enrich_ops.enrich_claims(silver, active, RUN_TS))
    return refined, refined_claims, enriched


def test_policy_outcomes(frames):
    refined = {r.policy_id: (r.policy_status, r.sum_insured) for r in frames[0].collect()}
    assert refined == {"P1": ("active", 2000.0), "P2": ("inactive", 1000.0), "P3": ("active", 1000.0), "P4": ("active", 1000.0)}


def test_claim_routing(frames):
    rows = {(r.claim_id, str(r.claim_date)): (r.is_valid, r.error_reason) for r in frames[1].collect()}
    assert ("D2", "2024-03-01") not in rows
    assert rows[("D3", "2024-03-01")] == (False, "Invalid claim amount")
    assert rows[("E1", "2024-02-01")] == (False, "Missing policy_id")
    assert rows[("E2", "2024-02-02")] == (False, "Invalid claim amount")
    assert rows[("D1", "2024-02-01")] == (True, None)


@pytest.mark.parametrize("lookback,expected", [(30, EXPECTED_30), (fraud_ops.WHOLE_HISTORY_LOOKBACK_DAYS, EXPECTED_ALL)])
def test_fraud_flags(frames, lookback, expected):
    scored = fraud_ops.score_claims(frames[2], lookback)
    got = {r.claim_id: r.fraud_flag for r in scored.collect()}
    assert got == expected
    e3 = scored.filter(F.col("claim_id") == "E3").first()
    assert e3.claim_to_sum_ratio == 0.5 and e3.risk_score == 95


def test_average_includes_the_claim(frames):
    a4 = fraud_ops.score_claims(frames[2]).filter(F.col("claim_id") == "A4").first()
    assert a4.avg_claim_amount == 325.0 and a4.claim_count_30d == 4


def test_kpi_day(frames):
    kpis = kpi_ops.daily_kpis(fraud_ops.score_claims(frames[2]))
    day = kpis.filter(F.col("claim_date") == dt.date(2024, 2, 1)).first()
    assert (day.total_claims, day.total_claim_amount, day.fraud_cases) == (3, 300.0, 2)


def test_policy_expiry_moves_coverage(spark):
    records = spark.createDataFrame(
        POLICIES,
        "policy_id string, customer_id string, policy_start_date string, policy_end_date string, "
        "sum_insured double, source_file string",
    )
    later = policy_ops.refine_policies(policy_ops.type_policies(records), dt.date(2024, 4, 2))
    status = {r.policy_id: r.policy_status for r in later.collect()}
    assert status["P3"] == "inactive"


def test_uncovered_frequent_claims_score_by_rule_order(spark):
    # Four uncovered claims on consecutive days with equal amounts.
    rows = [(f"X{i}", "PX", "CX", 10.0, dt.date(2024, 1, i), "NO") for i in range(1, 5)]
    df = spark.createDataFrame(
        rows, "claim_id string, policy_id string, customer_id string, claim_amount double, claim_date date, claim_within_policy string"
    )
    scored = fraud_ops.apply_fraud_rules(fraud_ops.trailing_metrics(df))
    got = {r.claim_id: r.risk_score for r in scored.collect()}
    assert got == {"X1": 95, "X2": 95, "X3": 95, "X4": 75}


def test_only_the_latest_row_of_a_claim_meets_its_policy(spark, monkeypatch):
    claims = spark.createDataFrame([*CLAIMS, _claim("E3", "P2", "C9", "500", "2024-02-04", 9), _claim(None, "P1", "C8", "1", "2024-02-04", 9)], CLAIMS_BRONZE_SCHEMA)
    active = policy_ops.split_status(stages.refined_policy_frame(spark.createDataFrame(POLICIES, "policy_id string, customer_id string, policy_start_date string, policy_end_date string, sum_insured double, source_file string"), AS_OF))[0]
    silver = claim_ops.split_valid(claim_ops.refine_batch(claims, RUN_TS))[0]
    expected = enrich_ops.latest_claim(enrich_ops.enrich_claims(silver, active, RUN_TS))
    joined, join = [], enrich_ops.join_claims_policies
    monkeypatch.setattr(enrich_ops, "join_claims_policies", lambda rows, policies: (joined.append(rows), join(rows, policies))[1])
    enriched = stages.enriched_frame(claims, active, RUN_TS)
    assert enriched.columns == expected.columns
    assert sorted(map(str, enriched.collect())) == sorted(map(str, expected.collect()))
    assert joined[0].count() == silver.select("claim_id").distinct().count() < silver.count()


def test_model_inputs_leave_file_names_behind():
    assert not [c for c in risk_models.SCORED_INPUTS if c.endswith("source_file")]
