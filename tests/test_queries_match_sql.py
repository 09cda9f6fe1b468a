"""Each query equals its plain-SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from claimforge.plans import business_reports as biz
from claimforge.plans import core
from claimforge.plans import expected_sql as sql
from claimforge.plans import quality_reports as quality
from frames import assert_same, duck

CASES = {
    "flagship_daily_fraud_kpis": (core.flagship_daily_fraud_kpis, sql.FLAGSHIP_DAILY_FRAUD_KPIS_SQL),
    "type_claims": (core.type_claims, sql.TYPE_CLAIMS_SQL),
    "validate_claims": (core.validate_claims, sql.VALIDATE_CLAIMS_SQL),
    "dedup_customer_day": (core.dedup_customer_day, sql.DEDUP_CUSTOMER_DAY_SQL),
    "fraud_rules_reference_frame": (core.fraud_rules_reference_frame, sql.FRAUD_RULES_REFERENCE_FRAME_SQL),
    "fraud_rules_severity_first": (core.fraud_rules_severity_first, sql.FRAUD_RULES_SEVERITY_FIRST_SQL),
    "lookback_flag_comparison": (core.lookback_flag_comparison, sql.LOOKBACK_FLAG_COMPARISON_SQL),
    "reject_summary_daily": (quality.reject_summary_daily, sql.REJECT_SUMMARY_DAILY_SQL),
    "claim_resubmissions": (quality.claim_resubmissions, sql.CLAIM_RESUBMISSIONS_SQL),
    "exact_duplicate_lines": (quality.exact_duplicate_lines, sql.EXACT_DUPLICATE_LINES_SQL),
    "dedup_collision_report": (quality.dedup_collision_report, sql.DEDUP_COLLISION_REPORT_SQL),
    "late_claims_report": (quality.late_claims_report, sql.LATE_CLAIMS_REPORT_SQL),
    "claims_schema_drift_guard": (quality.claims_schema_drift_guard, sql.CLAIMS_SCHEMA_DRIFT_GUARD_SQL),
    "dedup_row_count_audit": (quality.dedup_row_count_audit, sql.DEDUP_ROW_COUNT_AUDIT_SQL),
    "claim_type_daily_mix": (quality.claim_type_daily_mix, sql.CLAIM_TYPE_DAILY_MIX_SQL),
    "customer_claim_frequency": (quality.customer_claim_frequency, sql.CUSTOMER_CLAIM_FREQUENCY_SQL),
    "diagnosis_amount_outliers": (quality.diagnosis_amount_outliers, sql.DIAGNOSIS_AMOUNT_OUTLIERS_SQL),
    "coverage_all_policies": (biz.coverage_all_policies, sql.COVERAGE_ALL_POLICIES_SQL),
    "unmatched_policy_claims": (biz.unmatched_policy_claims, sql.UNMATCHED_POLICY_CLAIMS_SQL),
    "customer_policy_mismatch": (biz.customer_policy_mismatch, sql.CUSTOMER_POLICY_MISMATCH_SQL),
    "out_of_term_claims": (biz.out_of_term_claims, sql.OUT_OF_TERM_CLAIMS_SQL),
    "policy_utilization": (biz.policy_utilization, sql.POLICY_UTILIZATION_SQL),
    "annual_limit_breaches": (biz.annual_limit_breaches, sql.ANNUAL_LIMIT_BREACHES_SQL),
    "hospital_monthly_claims": (biz.hospital_monthly_claims, sql.HOSPITAL_MONTHLY_CLAIMS_SQL),
    "hospital_flag_ranking": (biz.hospital_flag_ranking, sql.HOSPITAL_FLAG_RANKING_SQL),
    "risk_score_monthly_histogram": (biz.risk_score_monthly_histogram, sql.RISK_SCORE_MONTHLY_HISTOGRAM_SQL),
    "rule_precision_vs_reviews": (biz.rule_precision_vs_reviews, sql.RULE_PRECISION_VS_REVIEWS_SQL),
    "review_backlog_monthly": (biz.review_backlog_monthly, sql.REVIEW_BACKLOG_MONTHLY_SQL),
    "review_turnaround_by_outcome": (biz.review_turnaround_by_outcome, sql.REVIEW_TURNAROUND_BY_OUTCOME_SQL),
    "top_risk_customers": (biz.top_risk_customers, sql.TOP_RISK_CUSTOMERS_SQL),
    "customer_risk_profile": (biz.customer_risk_profile, sql.CUSTOMER_RISK_PROFILE_SQL),
    "kpi_monthly_rollup": (biz.kpi_monthly_rollup, sql.KPI_MONTHLY_ROLLUP_SQL),
    "policy_expiry_rescoring": (biz.policy_expiry_rescoring, sql.POLICY_EXPIRY_RESCORING_SQL),
    "policy_version_history": (biz.policy_version_history, sql.POLICY_VERSION_HISTORY_SQL),
    "policy_load_summary": (biz.policy_load_summary, sql.POLICY_LOAD_SUMMARY_SQL),
    "claim_burst_episodes": (biz.claim_burst_episodes, sql.CLAIM_BURST_EPISODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, data):
    data_dir = os.path.join(data_root, data)
    fn, statement = CASES[name]
    assert_same(fn(spark, data_dir), duck(data_dir, statement))
