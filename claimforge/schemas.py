"""Schemas of the landed feeds and of the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine standard columns of a claims CSV file, in their usual order.
CLAIM_TEXT_COLUMNS = [
    "claim_id",
    "policy_id",
    "customer_id",
    "claim_amount",
    "claim_date",
    "claim_type",
    "hospital_id",
    "diagnosis_code",
    "created_timestamp",
]

CLAIM_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLAIM_TEXT_COLUMNS])

CLAIMS_BRONZE_SCHEMA = T.StructType(CLAIM_TEXT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

# Fields of a policy JSON record that the policy jobs use.
POLICY_JSON_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("policy_start_date", T.StringType()),
        T.StructField("policy_end_date", T.StringType()),
        T.StructField("sum_insured", T.DoubleType()),
    ]
)

POLICY_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("policy_start_date", T.DateType()),
        T.StructField("policy_end_date", T.DateType()),
        T.StructField("sum_insured", T.DoubleType()),
        T.StructField("ingestion_date", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

POLICY_TABLE_SCHEMA = T.StructType(POLICY_BRONZE_SCHEMA.fields + [T.StructField("policy_status", T.StringType())])

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("policy_start_date", T.DateType()),
        T.StructField("policy_end_date", T.DateType()),
        T.StructField("sum_insured", T.DoubleType()),
        T.StructField("policy_status", T.StringType()),
        T.StructField("claim_within_policy", T.StringType()),
        T.StructField("claim_to_sum_ratio", T.DoubleType()),
        T.StructField("is_valid_claim", T.BooleanType()),
        T.StructField("is_valid_policy", T.BooleanType()),
        T.StructField("is_joined_successfully", T.BooleanType()),
        T.StructField("claim_source_file", T.StringType()),
        T.StructField("policy_source_file", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)
ENRICHED_COLUMNS = ENRICHED_SCHEMA.names

GOLD_COLUMNS = [
    "claim_id",
    "customer_id",
    "policy_id",
    "claim_amount",
    "claim_date",
    "avg_claim_amount",
    "claim_count_30d",
    "fraud_flag",
    "risk_score",
    "claim_to_sum_ratio",
    "policy_status",
    "claim_within_policy",
    "ingestion_time",
]

KPI_COLUMNS = ["claim_date", "total_claims", "total_claim_amount", "fraud_cases"]
