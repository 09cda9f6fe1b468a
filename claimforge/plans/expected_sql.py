"""Plain SQL statements of what the core queries return.

Each constant is a self-contained DuckDB query over views named after the
feed tables (``claim_feed``, ``policy_feed``, ``landed_files``,
``fraud_reviews``).  They restate the business rules row by row with window
functions, independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_AMOUNT_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE_RE = r"(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?"
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?"


def _amount(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '{_AMOUNT_RE}') THEN CAST({s} AS DOUBLE) END"


def _date(c: str) -> str:
    s = _STRIP.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '{_DATE_RE}') THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END"


def _ts(c: str) -> str:
    s = _STRIP.format(c=c)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_TS_RE}') "
        f"THEN TRY_CAST(replace(replace({s}, 'Z', ''), 'T', ' ') AS TIMESTAMP) END"
    )


def _folder_date(c: str) -> str:
    return f"CAST(try_strptime(regexp_extract({c}, 'ingestion_([0-9]{{8}})', 1), '%Y%m%d') AS DATE)"


TYPED_CTE = f"""
typed AS (
  SELECT claim_id, policy_id, customer_id,
         {_amount('claim_amount')} AS claim_amount,
         {_date('claim_date')} AS claim_date,
         claim_type, hospital_id, diagnosis_code,
         {_ts('created_timestamp')} AS created_timestamp,
         source_file
  FROM claim_feed
)"""

VALIDATED_CTE = """
validated AS (
  SELECT *, error_reason IS NULL AS is_valid FROM (
    SELECT *, CASE WHEN claim_amount <= 0 THEN 'Invalid claim amount'
                   WHEN policy_id IS NULL THEN 'Missing policy_id' END AS error_reason
    FROM typed)
)"""

DEDUP_CTE = """
dedup AS (
  SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id,
         diagnosis_code, created_timestamp, source_file, is_valid, error_reason
  FROM validated
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, claim_date
    ORDER BY created_timestamp DESC NULLS LAST, claim_id DESC NULLS LAST, source_file DESC NULLS LAST,
             policy_id DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_type DESC NULLS LAST,
             hospital_id DESC NULLS LAST, diagnosis_code DESC NULLS LAST) = 1
)"""


def policies_cte(as_of: str = "2024-12-31") -> str:
    return f"""
pol_bronze AS (
  SELECT policy_id, customer_id,
         {_date('policy_start_date')} AS policy_start_date,
         {_date('policy_end_date')} AS policy_end_date,
         CAST(sum_insured AS DOUBLE) AS sum_insured,
         CAST({_folder_date('source_file')} AS TIMESTAMP) + INTERVAL 2 HOUR AS ingestion_date,
         source_file
  FROM policy_feed
  WHERE {_folder_date('source_file')} <= DATE '{as_of}'
),
pol AS (
  SELECT *, CASE WHEN policy_end_date >= DATE '{as_of}' THEN 'active' ELSE 'inactive' END AS policy_status
  FROM pol_bronze
  WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_start_date IS NOT NULL
    AND policy_end_date IS NOT NULL AND sum_insured > 0
  QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY ingestion_date DESC, source_file DESC, sum_insured DESC, policy_end_date DESC,
             policy_start_date DESC, customer_id DESC) = 1
)"""


def enriched_cte(run_ts: str = "2024-12-31 23:59:59", partner: str = "active") -> str:
    where = "WHERE policy_status = 'active'" if partner == "active" else ""
    return f"""
silver AS (SELECT * FROM dedup WHERE is_valid),
joined AS (
  SELECT c.claim_id, c.policy_id, c.customer_id, c.claim_amount, c.claim_date, c.claim_type,
         c.hospital_id, c.diagnosis_code, c.created_timestamp,
         p.policy_start_date, p.policy_end_date, p.sum_insured, p.policy_status,
         CASE WHEN c.claim_date >= p.policy_start_date AND c.claim_date <= p.policy_end_date
              THEN 'YES' ELSE 'NO' END AS claim_within_policy,
         c.claim_amount / p.sum_insured AS claim_to_sum_ratio,
         c.is_valid AS is_valid_claim,
         p.policy_id IS NOT NULL AS is_valid_policy,
         p.policy_id IS NOT NULL AS is_joined_successfully,
         c.source_file AS claim_source_file, p.source_file AS policy_source_file,
         TIMESTAMP '{run_ts}' AS ingestion_time
  FROM silver c LEFT JOIN (SELECT * FROM pol {where}) p ON c.policy_id = p.policy_id
),
enriched AS (
  SELECT * FROM joined
  QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY created_timestamp DESC NULLS LAST, claim_date DESC NULLS LAST,
             claim_source_file DESC NULLS LAST, customer_id DESC NULLS LAST, policy_id DESC NULLS LAST,
             claim_amount DESC NULLS LAST, claim_type DESC NULLS LAST, hospital_id DESC NULLS LAST,
             diagnosis_code DESC NULLS LAST) = 1
)"""


_FLAG_TESTS = {
    "HIGH_AMOUNT": "claim_amount > 3 * avg_claim_amount",
    "FREQUENT_CLAIMS": "claim_count_30d > 3",
    "OUTSIDE_POLICY": "claim_within_policy = 'NO'",
}


def scored_cte(lookback: int = 30, order: tuple[str, ...] = ("HIGH_AMOUNT", "FREQUENT_CLAIMS", "OUTSIDE_POLICY")) -> str:
    flag = "CASE " + " ".join(f"WHEN {_FLAG_TESTS[o]} THEN '{o}'" for o in order) + " ELSE 'NORMAL' END"
    return f"""
metrics AS (
  SELECT *,
         avg(claim_amount) OVER w AS avg_claim_amount,
         count(claim_id) OVER w AS claim_count_30d
  FROM enriched
  WINDOW w AS (PARTITION BY customer_id ORDER BY date_diff('day', DATE '1970-01-01', claim_date)
               RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW)
),
flagged AS (SELECT *, {flag} AS fraud_flag FROM metrics),
scored AS (
  SELECT claim_id, customer_id, policy_id, claim_amount, claim_date, avg_claim_amount,
         CAST(claim_count_30d AS BIGINT) AS claim_count_30d, fraud_flag,
         CAST(CASE fraud_flag WHEN 'HIGH_AMOUNT' THEN 90 WHEN 'FREQUENT_CLAIMS' THEN 75
                              WHEN 'OUTSIDE_POLICY' THEN 95 ELSE 10 END AS INTEGER) AS risk_score,
         claim_to_sum_ratio, policy_status, claim_within_policy, ingestion_time, hospital_id
  FROM flagged
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_CLAIM_CHAIN = (TYPED_CTE, VALIDATED_CTE, DEDUP_CTE)

TYPE_CLAIMS_SQL = _with(TYPED_CTE) + "SELECT * FROM typed"

VALIDATE_CLAIMS_SQL = _with(TYPED_CTE, VALIDATED_CTE) + (
    "SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id, "
    "diagnosis_code, created_timestamp, source_file, is_valid, error_reason FROM validated"
)

DEDUP_CUSTOMER_DAY_SQL = _with(*_CLAIM_CHAIN) + "SELECT * FROM dedup"

POLICY_DAILY_LOAD_SQL = _with(policies_cte()) + "SELECT * FROM pol"

CLAIMS_POLICY_ENRICHMENT_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte()) + "SELECT * FROM enriched"

_GOLD_SELECT = (
    "SELECT claim_id, customer_id, policy_id, claim_amount, claim_date, avg_claim_amount, claim_count_30d, "
    "fraud_flag, risk_score, claim_to_sum_ratio, policy_status, claim_within_policy, ingestion_time FROM scored"
)

CLAIMS_GOLD_SCORING_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte()) + _GOLD_SELECT

FRAUD_RULES_REFERENCE_FRAME_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte(2_592_000)) + (
    "SELECT claim_id, customer_id, claim_date, claim_amount, avg_claim_amount, claim_count_30d, fraud_flag, "
    "risk_score FROM scored"
)

FRAUD_RULES_SEVERITY_FIRST_SQL = _with(
    *_CLAIM_CHAIN,
    policies_cte(),
    enriched_cte(),
    scored_cte(30, ("OUTSIDE_POLICY", "HIGH_AMOUNT", "FREQUENT_CLAIMS")),
) + "SELECT claim_id, customer_id, claim_date, fraud_flag, risk_score FROM scored"

FLAGSHIP_DAILY_FRAUD_KPIS_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte()) + """
SELECT claim_date, CAST(count(claim_id) AS BIGINT) AS total_claims,
       CAST(count_if(fraud_flag <> 'NORMAL') AS BIGINT) AS fraud_cases,
       count_if(fraud_flag <> 'NORMAL') / count(*) AS flagged_share
FROM scored GROUP BY claim_date"""

CLAIMS_KPI_PUBLISH_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte()) + """
SELECT claim_date, CAST(count(claim_id) AS BIGINT) AS total_claims, sum(claim_amount) AS total_claim_amount,
       CAST(count_if(fraud_flag <> 'NORMAL') AS BIGINT) AS fraud_cases
FROM scored GROUP BY claim_date"""

LOOKBACK_FLAG_COMPARISON_SQL = (
    _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte(30))
    + """, whole AS (SELECT claim_id AS id_all, fraud_flag AS flag_all FROM ("""
    + _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(), scored_cte(2_592_000))
    + """SELECT * FROM scored))
SELECT s.fraud_flag AS flag_30, w.flag_all, CAST(count(*) AS BIGINT) AS claims, sum(s.claim_amount) AS total_amount
FROM scored s JOIN whole w ON s.claim_id IS NOT DISTINCT FROM w.id_all
GROUP BY s.fraud_flag, w.flag_all"""
)

_BASE = (*_CLAIM_CHAIN, policies_cte(), enriched_cte())
_SCORED = (*_BASE, scored_cte())

CLAIMS_SILVER_ROUTING_SQL = _with(*_CLAIM_CHAIN) + """
SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id, diagnosis_code,
       created_timestamp, source_file, TIMESTAMP '2024-12-31 23:59:59' AS ingestion_time, is_valid, error_reason
FROM dedup"""

REJECT_SUMMARY_DAILY_SQL = _with(*_CLAIM_CHAIN) + """
SELECT CAST(l.landed_at AS DATE) AS landed_date, d.error_reason, CAST(count(*) AS BIGINT) AS rejects,
       CAST(count(DISTINCT d.customer_id) AS BIGINT) AS customers, sum(d.claim_amount) AS amount
FROM dedup d LEFT JOIN landed_files l ON d.source_file = l.file_path
WHERE NOT d.is_valid
GROUP BY 1, 2"""

CLAIM_RESUBMISSIONS_SQL = _with(TYPED_CTE) + """,
d AS (SELECT DISTINCT * FROM typed WHERE claim_id IS NOT NULL),
firsts AS (
  SELECT claim_id, claim_amount AS first_amount FROM d WHERE created_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_timestamp ASC, source_file DESC,
                             claim_amount DESC NULLS LAST) = 1),
lasts AS (
  SELECT claim_id, claim_amount AS last_amount FROM d WHERE created_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_timestamp DESC, source_file DESC,
                             claim_amount DESC NULLS LAST) = 1),
g AS (
  SELECT claim_id, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
         min(created_timestamp) AS first_created, max(created_timestamp) AS last_created,
         CAST(count(DISTINCT claim_date) AS BIGINT) AS dates
  FROM d GROUP BY claim_id HAVING count(*) >= 2)
SELECT g.claim_id, versions, files, first_created, last_created, first_amount, last_amount, dates
FROM g LEFT JOIN firsts USING (claim_id) LEFT JOIN lasts USING (claim_id)"""

EXACT_DUPLICATE_LINES_SQL = """
WITH f AS (
  SELECT source_file, claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id,
         diagnosis_code, created_timestamp, count(*) AS n
  FROM claim_feed GROUP BY ALL),
l AS (
  SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id, diagnosis_code,
         created_timestamp, count(*) AS files
  FROM f GROUP BY ALL),
j AS (
  SELECT f.source_file, f.n, l.files FROM f JOIN l ON
    f.claim_id IS NOT DISTINCT FROM l.claim_id AND f.policy_id IS NOT DISTINCT FROM l.policy_id AND
    f.customer_id IS NOT DISTINCT FROM l.customer_id AND f.claim_amount IS NOT DISTINCT FROM l.claim_amount AND
    f.claim_date IS NOT DISTINCT FROM l.claim_date AND f.claim_type IS NOT DISTINCT FROM l.claim_type AND
    f.hospital_id IS NOT DISTINCT FROM l.hospital_id AND f.diagnosis_code IS NOT DISTINCT FROM l.diagnosis_code AND
    f.created_timestamp IS NOT DISTINCT FROM l.created_timestamp)
SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated_in_file,
       CAST(count_if(files > 1) AS BIGINT) AS seen_elsewhere
FROM j GROUP BY source_file HAVING sum(n) - count(*) > 0 OR count_if(files > 1) > 0"""

DEDUP_COLLISION_REPORT_SQL = _with(*_CLAIM_CHAIN) + """,
g AS (
  SELECT customer_id, claim_date, CAST(count(DISTINCT claim_id) AS BIGINT) AS claim_ids, CAST(count(*) AS BIGINT) AS rows
  FROM validated GROUP BY ALL HAVING count(DISTINCT claim_id) >= 2)
SELECT g.customer_id, g.claim_date, g.claim_ids, g.rows, k.claim_id AS kept_claim_id, k.is_valid AS kept_valid,
       CAST((SELECT count(DISTINCT v.claim_id) FROM validated v
             WHERE v.customer_id IS NOT DISTINCT FROM g.customer_id AND v.claim_date IS NOT DISTINCT FROM g.claim_date
               AND v.is_valid AND v.claim_id IS NOT NULL AND v.claim_id IS DISTINCT FROM k.claim_id) AS BIGINT) AS lost_valid
FROM g JOIN dedup k ON k.customer_id IS NOT DISTINCT FROM g.customer_id AND k.claim_date IS NOT DISTINCT FROM g.claim_date"""

LATE_CLAIMS_REPORT_SQL = _with(TYPED_CTE) + """,
j AS (
  SELECT CAST(date_trunc('month', l.landed_at) AS DATE) AS landed_month,
         date_diff('day', t.claim_date, CAST(t.created_timestamp AS DATE)) AS submit_lag,
         (epoch_us(CAST(l.landed_at AS TIMESTAMP)) - epoch_us(t.created_timestamp)) / 3600000000.0 AS land_lag
  FROM typed t JOIN landed_files l ON t.source_file = l.file_path
  WHERE t.claim_date IS NOT NULL AND t.created_timestamp IS NOT NULL)
SELECT landed_month, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(submit_lag > 30) AS BIGINT) AS late_30,
       CAST(count_if(submit_lag > 90) AS BIGINT) AS late_90, CAST(max(submit_lag) AS INTEGER) AS max_submit_lag,
       CAST(count_if(land_lag > 24) AS BIGINT) AS land_over_24h, max(land_lag) AS max_land_lag_hours
FROM j GROUP BY landed_month"""

_HEADER_OK = """coalesce(list_bool_and(list_transform(string_split(header, ','), lambda x: x IN
  ('claim_id','policy_id','customer_id','claim_amount','claim_date','claim_type','hospital_id','diagnosis_code',
   'created_timestamp'))), false)"""

CLAIMS_SCHEMA_DRIFT_GUARD_SQL = f"""
WITH c AS (SELECT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at, {_HEADER_OK} AS header_ok
           FROM landed_files WHERE feed = 'claims'),
b AS (SELECT landed_at AS bl, file_path AS bp FROM c WHERE NOT header_ok ORDER BY landed_at, file_path LIMIT 1)
SELECT file_path, landed_at, header_ok,
       (SELECT count(*) FROM b) = 0 OR (landed_at, file_path) < (SELECT (bl, bp) FROM b) AS ingested,
       coalesce((landed_at, file_path) = (SELECT (bl, bp) FROM b), false) AS first_bad
FROM c"""

DEDUP_ROW_COUNT_AUDIT_SQL = _with(*_BASE) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM claim_feed) AS feed_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS after_customer_day,
       (SELECT CAST(count_if(is_valid) AS BIGINT) FROM dedup) AS silver_rows,
       (SELECT CAST(count_if(NOT is_valid) AS BIGINT) FROM dedup) AS reject_rows,
       (SELECT CAST(count_if(error_reason = 'Invalid claim amount') AS BIGINT) FROM dedup) AS rejected_amount,
       (SELECT CAST(count_if(error_reason = 'Missing policy_id') AS BIGINT) FROM dedup) AS rejected_policy,
       (SELECT CAST(count(*) AS BIGINT) FROM joined) AS enriched_before,
       (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS enriched_after"""

CLAIM_TYPE_DAILY_MIX_SQL = _with(*_CLAIM_CHAIN) + r""",
s AS (SELECT claim_date, upper(regexp_replace(claim_type, '^\s+|\s+$', '', 'g')) AS claim_type, claim_amount
      FROM dedup WHERE is_valid AND claim_date IS NOT NULL)
SELECT claim_date, claim_type, CAST(count(*) AS BIGINT) AS claims, sum(claim_amount) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY claim_date) AS share
FROM s GROUP BY claim_date, claim_type"""

CUSTOMER_CLAIM_FREQUENCY_SQL = _with(*_CLAIM_CHAIN) + """,
c AS (SELECT customer_id, count(*) AS n FROM dedup WHERE is_valid AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(n AS BIGINT) AS claims_per_customer, CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS claims
FROM c GROUP BY n"""

DIAGNOSIS_AMOUNT_OUTLIERS_SQL = _with(*_CLAIM_CHAIN) + """,
s AS (SELECT * FROM dedup WHERE is_valid AND diagnosis_code IS NOT NULL AND claim_amount IS NOT NULL),
r AS (SELECT diagnosis_code, claim_amount, row_number() OVER (PARTITION BY diagnosis_code ORDER BY claim_amount) AS pos,
             count(*) OVER (PARTITION BY diagnosis_code) AS n FROM s),
m AS (SELECT diagnosis_code, claim_amount AS median FROM r WHERE n >= 20 AND pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT s.claim_id, s.customer_id, s.diagnosis_code, s.claim_amount, m.median, s.claim_amount / m.median AS ratio
FROM s JOIN m USING (diagnosis_code) WHERE s.claim_amount > 10 * m.median"""

POLICY_DAILY_LOAD_ALL_SQL = POLICY_DAILY_LOAD_SQL

CLAIMS_GOLD_SNAPSHOT_SQL = CLAIMS_GOLD_SCORING_SQL

COVERAGE_ALL_POLICIES_SQL = _with(*_CLAIM_CHAIN, policies_cte(), enriched_cte(partner="all")) + (
    "SELECT claim_id, policy_id, customer_id, claim_date, policy_status, claim_within_policy FROM enriched"
)

UNMATCHED_POLICY_CLAIMS_SQL = _with(*_BASE) + r""",
u AS (SELECT e.*,
        CASE WHEN e.policy_id IN (SELECT policy_id FROM pol WHERE policy_status = 'inactive') THEN 'inactive'
             WHEN upper(regexp_replace(e.policy_id, '^\s+|\s+$', '', 'g')) IN
                  (SELECT policy_id FROM pol WHERE policy_status = 'active') THEN 'format'
             WHEN e.policy_id IN (SELECT policy_id FROM policy_feed WHERE policy_id IS NOT NULL) THEN 'dropped'
             ELSE 'unknown' END AS reason
      FROM enriched e WHERE NOT is_joined_successfully)
SELECT reason, CAST(count(*) AS BIGINT) AS claims, sum(claim_amount) AS amount FROM u GROUP BY reason"""

CUSTOMER_POLICY_MISMATCH_SQL = _with(*_BASE) + """
SELECT e.claim_id, e.policy_id, e.customer_id AS claim_customer, p.customer_id AS holder_customer, e.claim_amount, e.claim_date
FROM enriched e JOIN pol p ON e.policy_id = p.policy_id AND p.policy_status = 'active'
WHERE e.is_joined_successfully AND e.customer_id IS DISTINCT FROM p.customer_id"""

OUT_OF_TERM_CLAIMS_SQL = _with(*_BASE) + """
SELECT claim_id, policy_id, claim_date, policy_start_date, policy_end_date,
       CASE WHEN claim_date IS NULL THEN 'no_date' WHEN claim_date < policy_start_date THEN 'before_start'
            WHEN claim_date > policy_end_date THEN 'after_end' END AS side,
       CAST(CASE WHEN claim_date < policy_start_date THEN date_diff('day', claim_date, policy_start_date)
                 WHEN claim_date > policy_end_date THEN date_diff('day', policy_end_date, claim_date) END AS INTEGER) AS days_outside
FROM enriched WHERE is_joined_successfully AND claim_within_policy = 'NO'"""

POLICY_UTILIZATION_SQL = _with(*_BASE) + """
SELECT p.policy_id, p.sum_insured, CAST(count(e.claim_date IS NOT NULL OR e.is_joined_successfully) AS BIGINT) AS claims,
       coalesce(sum(e.claim_amount), 0.0) AS claimed,
       coalesce(sum(CASE WHEN e.claim_within_policy = 'YES' THEN e.claim_amount END), 0.0) AS in_term_claimed,
       coalesce(sum(e.claim_amount), 0.0) / p.sum_insured AS utilization,
       CAST(count(DISTINCT e.customer_id) AS BIGINT) AS customers
FROM pol p LEFT JOIN enriched e ON e.policy_id = p.policy_id AND e.is_joined_successfully
WHERE p.policy_status = 'active'
GROUP BY p.policy_id, p.sum_insured"""

ANNUAL_LIMIT_BREACHES_SQL = _with(*_BASE) + """,
r AS (SELECT policy_id, year(claim_date) AS year, sum_insured, claim_date, claim_amount,
             sum(claim_amount) OVER (PARTITION BY policy_id, year(claim_date) ORDER BY claim_date, claim_id NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM enriched WHERE claim_within_policy = 'YES' AND claim_amount IS NOT NULL)
SELECT policy_id, CAST(year AS INTEGER) AS year, sum(claim_amount) AS claimed, any_value(sum_insured) AS sum_insured,
       sum(claim_amount) - any_value(sum_insured) AS excess, CAST(count(*) AS BIGINT) AS claims,
       min(CASE WHEN running > sum_insured THEN claim_date END) AS first_breach_date
FROM r GROUP BY policy_id, year HAVING sum(claim_amount) > any_value(sum_insured)"""

HOSPITAL_MONTHLY_CLAIMS_SQL = _with(*_SCORED) + """
SELECT hospital_id, CAST(date_trunc('month', claim_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS claims,
       sum(claim_amount) AS amount, CAST(count_if(fraud_flag <> 'NORMAL') AS BIGINT) AS flagged, avg(risk_score) AS avg_risk
FROM scored WHERE hospital_id IS NOT NULL AND claim_date IS NOT NULL GROUP BY 1, 2"""

HOSPITAL_FLAG_RANKING_SQL = _with(*_SCORED) + """,
h AS (SELECT hospital_id, CAST(count(*) AS BIGINT) AS claims, CAST(count_if(fraud_flag <> 'NORMAL') AS BIGINT) AS flagged
      FROM scored WHERE hospital_id IS NOT NULL GROUP BY hospital_id HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY flagged / claims DESC, claims DESC, hospital_id) AS INTEGER) AS rank,
       hospital_id, claims, flagged, flagged / claims AS flag_rate FROM h"""

RISK_SCORE_MONTHLY_HISTOGRAM_SQL = _with(*_SCORED) + """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, risk_score, CAST(count(*) AS BIGINT) AS claims,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', claim_date) AS DATE)) AS share
FROM scored WHERE claim_date IS NOT NULL GROUP BY 1, 2"""

_LATEST_REVIEW = """
rv AS (SELECT claim_id, outcome FROM fraud_reviews WHERE outcome IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY closed_at DESC NULLS LAST, review_id DESC) = 1)"""

RULE_PRECISION_VS_REVIEWS_SQL = _with(*_SCORED, _LATEST_REVIEW) + """
SELECT fraud_flag, CAST(count(*) AS BIGINT) AS reviewed, CAST(count_if(outcome = 'confirmed_fraud') AS BIGINT) AS confirmed,
       CAST(count_if(outcome = 'no_fraud') AS BIGINT) AS cleared, CAST(count_if(outcome = 'inconclusive') AS BIGINT) AS inconclusive,
       CASE WHEN count_if(outcome IN ('confirmed_fraud', 'no_fraud')) = 0 THEN NULL
            ELSE count_if(outcome = 'confirmed_fraud') / count_if(outcome IN ('confirmed_fraud', 'no_fraud')) END AS precision
FROM scored JOIN rv USING (claim_id) GROUP BY fraud_flag"""

REVIEW_BACKLOG_MONTHLY_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS m_end
           FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
r AS (SELECT CAST(opened_at AS TIMESTAMP) AS o, CAST(closed_at AS TIMESTAMP) AS c FROM fraud_reviews)
SELECT last_day(m.month) AS month_end,
       CAST((SELECT count(*) FROM r WHERE o <= m_end AND (c IS NULL OR c > m_end)) AS BIGINT) AS open_reviews,
       CAST((SELECT count(*) FROM r WHERE date_trunc('month', o) = m.month) AS BIGINT) AS opened,
       CAST((SELECT count(*) FROM r WHERE date_trunc('month', c) = m.month) AS BIGINT) AS closed,
       (SELECT avg((epoch_us(m_end) - epoch_us(o)) / 86400000000.0) FROM r WHERE o <= m_end AND (c IS NULL OR c > m_end)) AS avg_open_days
FROM m"""

REVIEW_TURNAROUND_BY_OUTCOME_SQL = """
WITH r AS (SELECT review_id, claim_id, CAST(opened_at AS TIMESTAMP) AS o, CAST(closed_at AS TIMESTAMP) AS c, outcome FROM fraud_reviews)
SELECT CAST(date_trunc('month', c) AS DATE) AS month, outcome, CAST(count(*) AS BIGINT) AS closed,
       avg((epoch_us(c) - epoch_us(o)) / 86400000000.0) AS avg_days, max((epoch_us(c) - epoch_us(o)) / 86400000000.0) AS max_days,
       CAST(count_if(EXISTS (SELECT 1 FROM r r2 WHERE r2.claim_id = r.claim_id AND r2.o < r.o)) AS BIGINT) AS reopened
FROM r WHERE c IS NOT NULL AND outcome IS NOT NULL GROUP BY 1, 2"""

TOP_RISK_CUSTOMERS_SQL = _with(*_SCORED) + """,
c AS (SELECT customer_id, CAST(count_if(fraud_flag <> 'NORMAL') AS BIGINT) AS flagged, CAST(count(*) AS BIGINT) AS claims,
             max(risk_score) AS max_risk, sum(CASE WHEN fraud_flag <> 'NORMAL' THEN claim_amount END) AS flagged_amount
      FROM scored WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, flagged_amount DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, flagged, claims, max_risk, flagged_amount
FROM c ORDER BY rank LIMIT 100"""

CUSTOMER_RISK_PROFILE_SQL = _with(*_SCORED) + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS claims, sum(claim_amount) AS total_amount,
       CAST(count_if(fraud_flag = 'HIGH_AMOUNT') AS BIGINT) AS high_amount,
       CAST(count_if(fraud_flag = 'FREQUENT_CLAIMS') AS BIGINT) AS frequent,
       CAST(count_if(fraud_flag = 'OUTSIDE_POLICY') AS BIGINT) AS outside,
       max(risk_score) AS max_risk, min(claim_date) AS first_claim, max(claim_date) AS last_claim
FROM scored GROUP BY customer_id"""

KPI_MONTHLY_ROLLUP_SQL = _with(*_SCORED) + """,
d AS (SELECT claim_date, count(claim_id) AS total_claims, sum(claim_amount) AS total_claim_amount,
             count_if(fraud_flag <> 'NORMAL') AS fraud_cases FROM scored WHERE claim_date IS NOT NULL GROUP BY claim_date)
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, sum(total_claim_amount) AS total_claim_amount,
       CAST(sum(fraud_cases) AS BIGINT) AS fraud_cases,
       CASE WHEN sum(total_claims) = 0 THEN NULL ELSE sum(fraud_cases) / sum(total_claims) END AS fraud_rate
FROM d GROUP BY 1"""

POLICY_VERSION_HISTORY_SQL = _with(policies_cte("9999-12-31")) + """,
v AS (SELECT policy_id, CAST(ingestion_date AS DATE) AS valid_from, policy_start_date, policy_end_date, sum_insured
      FROM pol_bronze
      WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_start_date IS NOT NULL
        AND policy_end_date IS NOT NULL AND sum_insured > 0
      QUALIFY row_number() OVER (PARTITION BY policy_id, CAST(ingestion_date AS DATE)
        ORDER BY source_file DESC, sum_insured DESC, policy_end_date DESC, policy_start_date DESC, customer_id DESC) = 1)
SELECT policy_id, valid_from, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       CAST(row_number() OVER w AS INTEGER) AS version, policy_start_date, policy_end_date, sum_insured,
       row_number() OVER w = 1 OR policy_start_date IS DISTINCT FROM lag(policy_start_date) OVER w
         OR policy_end_date IS DISTINCT FROM lag(policy_end_date) OVER w
         OR sum_insured IS DISTINCT FROM lag(sum_insured) OVER w AS changed
FROM v WINDOW w AS (PARTITION BY policy_id ORDER BY valid_from)"""

POLICY_LOAD_SUMMARY_SQL = _with(policies_cte("9999-12-31")) + """,
raw AS (SELECT *, CAST(try_strptime(regexp_extract(source_file, 'ingestion_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS load_date
        FROM policy_feed),
ok AS (SELECT policy_id, CAST(ingestion_date AS DATE) AS load_date FROM pol_bronze
       WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL AND policy_start_date IS NOT NULL
         AND policy_end_date IS NOT NULL AND sum_insured > 0),
firsts AS (SELECT policy_id, min(load_date) AS f FROM ok GROUP BY policy_id),
pairs AS (SELECT DISTINCT ok.policy_id, ok.load_date, f FROM ok JOIN firsts USING (policy_id))
SELECT r.load_date, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) - (SELECT count(*) FROM ok WHERE ok.load_date = r.load_date) AS BIGINT) AS rejected,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT policy_id, customer_id, policy_start_date, policy_end_date,
              sum_insured, plan_code, premium, riders, holder, remarks, source_file FROM raw r2 WHERE r2.load_date = r.load_date)) AS BIGINT) AS exact_repeats,
       CAST((SELECT count(*) FROM pairs p WHERE p.load_date = r.load_date AND p.load_date = p.f) AS BIGINT) AS new_policies,
       CAST((SELECT count(*) FROM pairs p WHERE p.load_date = r.load_date AND p.load_date > p.f) AS BIGINT) AS revised_policies
FROM raw r GROUP BY r.load_date"""

POLICY_EXPIRY_RESCORING_SQL = (
    _with(*_CLAIM_CHAIN, policies_cte("2024-06-30"), enriched_cte(), scored_cte())
    + """, after AS (SELECT claim_id AS id2, claim_within_policy AS within_after, fraud_flag AS flag_after FROM ("""
    + _with(*_SCORED)
    + """SELECT * FROM scored))
SELECT claim_id, policy_id, claim_within_policy AS within_before, within_after, fraud_flag AS flag_before, flag_after
FROM scored JOIN after ON claim_id IS NOT DISTINCT FROM id2
WHERE claim_within_policy IS DISTINCT FROM within_after OR fraud_flag IS DISTINCT FROM flag_after"""
)

POLICY_DAILY_LOAD_SQL = _with(policies_cte()) + "SELECT * FROM pol"

CLAIMS_GOLD_EXPORT_SQL = CLAIMS_GOLD_SCORING_SQL

UPSERT_BY_KEY_SQL = _with(policies_cte("9999-12-31")) + (
    "SELECT policy_id, customer_id, policy_start_date, policy_end_date, sum_insured, ingestion_date, source_file FROM pol"
)

POLICY_BRONZE_APPEND_SQL = _with(policies_cte("9999-12-31")) + "SELECT * FROM pol_bronze"

DATED_POLICY_LOAD_SQL = f"""
SELECT policy_id, customer_id, {_date('policy_start_date')} AS policy_start_date,
       {_date('policy_end_date')} AS policy_end_date, CAST(sum_insured AS DOUBLE) AS sum_insured,
       TIMESTAMP '2024-06-30 02:00:00' AS ingestion_date, source_file
FROM policy_feed WHERE regexp_extract(source_file, '(ingestion_[0-9]{{8}})', 1) = 'ingestion_20240630'"""

POLICY_FRESHNESS_GATE_SQL = _with(policies_cte()) + """
SELECT max(ingestion_date) AS latest_load,
       CASE WHEN count(*) = 0 THEN 'empty' WHEN CAST(max(ingestion_date) AS DATE) >= DATE '2024-12-31' THEN 'fresh'
            ELSE 'stale' END AS status
FROM pol WHERE policy_status = 'active'"""

POLICY_HISTORY_REPLAY_SQL = _with(policies_cte("9999-12-31")) + """,
runs AS (SELECT DISTINCT CAST(strptime(regexp_extract(folder, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date
         FROM landed_files WHERE feed = 'policies'),
ok AS (SELECT * FROM pol_bronze WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL
         AND policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL AND sum_insured > 0),
cur AS (SELECT r.run_date, o.policy_id, o.policy_end_date FROM runs r JOIN ok o ON CAST(o.ingestion_date AS DATE) <= r.run_date
        QUALIFY row_number() OVER (PARTITION BY r.run_date, o.policy_id ORDER BY o.ingestion_date DESC, o.source_file DESC,
                 o.sum_insured DESC, o.policy_end_date DESC, o.policy_start_date DESC, o.customer_id DESC) = 1)
SELECT r.run_date,
       CAST((SELECT count(*) FROM pol_bronze b WHERE CAST(b.ingestion_date AS DATE) <= r.run_date) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM cur c WHERE c.run_date = r.run_date AND c.policy_end_date >= r.run_date) AS BIGINT) AS active_policies,
       CAST((SELECT count(*) FROM cur c WHERE c.run_date = r.run_date AND c.policy_end_date < r.run_date) AS BIGINT) AS inactive_policies
FROM runs r"""

UPSERT_NULL_SAFE_SQL = _with(*_BASE) + """
SELECT 'equal' AS mode, CAST(count(claim_id) + 2 * count_if(claim_id IS NULL) AS BIGINT) AS total_rows,
       CAST(2 * count_if(claim_id IS NULL) AS BIGINT) AS null_key_rows, CAST(count(DISTINCT claim_id) AS BIGINT) AS distinct_keys
FROM enriched
UNION ALL
SELECT 'null_safe', CAST(count(claim_id) + count_if(claim_id IS NULL) AS BIGINT),
       CAST(count_if(claim_id IS NULL) AS BIGINT), CAST(count(DISTINCT claim_id) AS BIGINT)
FROM enriched"""

CLAIMS_BRONZE_INGEST_SQL = f"""
WITH c AS (SELECT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at, {_HEADER_OK} AS header_ok
           FROM landed_files WHERE feed = 'claims'),
b AS (SELECT landed_at AS bl, file_path AS bp FROM c WHERE NOT header_ok ORDER BY landed_at, file_path LIMIT 1),
ok AS (SELECT file_path FROM c WHERE (SELECT count(*) FROM b) = 0 OR (landed_at, file_path) < (SELECT (bl, bp) FROM b))
SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id, diagnosis_code,
       created_timestamp, source_file
FROM claim_feed WHERE source_file IN (SELECT file_path FROM ok)"""

STREAMING_DAILY_KPIS_SQL = _with(TYPED_CTE, VALIDATED_CTE) + """
SELECT claim_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT claim_id) AS BIGINT) AS claims,
       sum(claim_amount) AS amount
FROM validated WHERE is_valid GROUP BY claim_date"""

_INGESTIBLE_CTE = f"""
lf AS (SELECT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at, {_HEADER_OK} AS header_ok
       FROM landed_files WHERE feed = 'claims'),
lb AS (SELECT landed_at AS bl, file_path AS bp FROM lf WHERE NOT header_ok ORDER BY landed_at, file_path LIMIT 1),
ingestible AS (SELECT file_path, landed_at FROM lf
               WHERE (SELECT count(*) FROM lb) = 0 OR (landed_at, file_path) < (SELECT (bl, bp) FROM lb))"""

CLAIMS_INGEST_RESTART_SQL = _with(_INGESTIBLE_CTE) + """
SELECT c.claim_id, c.policy_id, c.customer_id, c.claim_amount, c.claim_date, c.claim_type, c.hospital_id,
       c.diagnosis_code, c.created_timestamp, c.source_file,
       CAST(CASE WHEN i.landed_at <= TIMESTAMP '2023-07-01 00:00:00' THEN 1 ELSE 2 END AS INTEGER) AS run_number
FROM claim_feed c JOIN ingestible i ON c.source_file = i.file_path
WHERE i.landed_at <= TIMESTAMP '2023-12-01 00:00:00'"""

STREAMING_FIRST_SEEN_CLAIMS_SQL = f"""
WITH f AS (SELECT file_path, CAST(landed_at AS TIMESTAMP) AS landed_at FROM landed_files WHERE feed = 'claims')
SELECT claim_id, policy_id, customer_id, claim_amount, claim_date, claim_type, hospital_id, diagnosis_code,
       created_timestamp, source_file
FROM claim_feed c JOIN f ON c.source_file = f.file_path
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY f.landed_at, f.file_path,
        {_ts('created_timestamp')} NULLS LAST, claim_amount NULLS LAST, claim_date NULLS LAST) = 1"""

STREAMING_HOURLY_INTAKE_SQL = f"""
WITH f AS (SELECT file_path, row_number() OVER (ORDER BY landed_at, file_path) AS k
           FROM landed_files WHERE feed = 'claims'),
e AS (SELECT f.k, {_ts('created_timestamp')} AS t FROM claim_feed c JOIN f ON c.source_file = f.file_path),
m AS (SELECT k, max(t) AS mt FROM e GROUP BY k),
w AS (SELECT f.k, (SELECT max(mt) FROM m WHERE m.k < f.k) - INTERVAL 48 HOUR AS wm FROM f)
SELECT date_trunc('hour', e.t) AS window_start, CAST(count(*) AS BIGINT) AS submissions
FROM e JOIN w USING (k)
WHERE e.t IS NOT NULL AND (w.wm IS NULL OR date_trunc('hour', e.t) + INTERVAL 1 HOUR > w.wm)
GROUP BY 1"""

STREAMING_REJECT_ALERTS_SQL = _with(TYPED_CTE, VALIDATED_CTE) + """
SELECT l.file_path, CAST(l.landed_at AS TIMESTAMP) AS landed_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(NOT v.is_valid) AS BIGINT) AS invalid,
       CAST(count_if(v.error_reason = 'Invalid claim amount') AS BIGINT) AS bad_amount,
       count_if(NOT v.is_valid) / count(*) AS share
FROM validated v JOIN landed_files l ON v.source_file = l.file_path AND l.feed = 'claims'
GROUP BY l.file_path, l.landed_at
HAVING count(*) >= 10 AND count_if(NOT v.is_valid) / count(*) > 0.05"""

_E2E_TYPED = TYPED_CTE.replace(
    "FROM claim_feed",
    "FROM claim_feed WHERE source_file IN (SELECT file_path FROM ingestible "
    "WHERE landed_at <= TIMESTAMP '2024-12-31 23:59:59')",
)

CLAIMS_RUN_END_TO_END_SQL = _with(_INGESTIBLE_CTE, _E2E_TYPED, VALIDATED_CTE, DEDUP_CTE, policies_cte(), enriched_cte(), scored_cte()) + _GOLD_SELECT


CUSTOMER_POLICY_COMPONENTS_SQL = _with(*_CLAIM_CHAIN, policies_cte()) + """,
e AS (SELECT 'c:' || customer_id AS a, 'p:' || policy_id AS b FROM dedup
      WHERE is_valid AND customer_id IS NOT NULL AND policy_id IS NOT NULL
      UNION SELECT 'c:' || customer_id, 'p:' || policy_id FROM pol WHERE policy_status = 'active'),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach AS (SELECT * FROM (WITH RECURSIVE r(node, label) AS (
            SELECT DISTINCT a, a FROM u
            UNION SELECT u.b, r.label FROM r JOIN u ON r.node = u.a)
          SELECT node, min(label) AS comp FROM r GROUP BY node)),
sizes AS (SELECT comp, count_if(node LIKE 'c:%') AS customers, count_if(node LIKE 'p:%') AS policies FROM reach GROUP BY comp)
SELECT substr(node, 3) AS customer_id, substr(comp, 3) AS component, CAST(customers AS BIGINT) AS customers,
       CAST(policies AS BIGINT) AS policies
FROM reach JOIN sizes USING (comp) WHERE node LIKE 'c:%' AND customers >= 2"""

CLAIM_BURST_EPISODES_SQL = _with(*_CLAIM_CHAIN) + """,
s AS (SELECT customer_id, claim_date, claim_amount FROM dedup
      WHERE is_valid AND customer_id IS NOT NULL AND claim_date IS NOT NULL),
d AS (SELECT DISTINCT customer_id, claim_date FROM s),
e AS (SELECT customer_id, claim_date,
             CAST(sum(CASE WHEN prev IS NULL OR date_diff('day', prev, claim_date) > 25 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY claim_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode
      FROM (SELECT *, lag(claim_date) OVER (PARTITION BY customer_id ORDER BY claim_date) AS prev FROM d))
SELECT s.customer_id, e.episode, min(s.claim_date) AS first_claim, max(s.claim_date) AS last_claim,
       CAST(date_diff('day', min(s.claim_date), max(s.claim_date)) AS INTEGER) AS span_days,
       CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT s.claim_date) AS BIGINT) AS claim_days,
       sum(s.claim_amount) AS amount, count(*) >= 4 AS is_burst
FROM s JOIN e USING (customer_id, claim_date) GROUP BY s.customer_id, e.episode"""
