"""Ordered business rules, expressed as data and compiled to ``when`` chains.

A rule list is tried top to bottom and the first rule that holds decides the
value; a comparison with NULL never holds.  Keeping the order as data lets a
caller reorder or extend rules without touching the operators.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Callable[[], Column]]

# Claim validation, in the order the reasons are reported.
INVALID_AMOUNT = "Invalid claim amount"
MISSING_POLICY = "Missing policy_id"
VALIDATION_RULES: list[Rule] = [
    (INVALID_AMOUNT, lambda: F.col("claim_amount") <= 0),
    (MISSING_POLICY, lambda: F.col("policy_id").isNull()),
]

# Fraud flags and the risk score each one carries.
HIGH_AMOUNT = "HIGH_AMOUNT"
FREQUENT_CLAIMS = "FREQUENT_CLAIMS"
OUTSIDE_POLICY = "OUTSIDE_POLICY"
NORMAL = "NORMAL"
RISK_SCORES = {HIGH_AMOUNT: 90, FREQUENT_CLAIMS: 75, OUTSIDE_POLICY: 95}
DEFAULT_RISK_SCORE = 10

# Thresholds of the fraud rules.
HIGH_AMOUNT_FACTOR = 3.0
FREQUENT_CLAIMS_LIMIT = 3


def fraud_rules(
    amount_factor: float = HIGH_AMOUNT_FACTOR, count_limit: int = FREQUENT_CLAIMS_LIMIT
) -> dict[str, Callable[[], Column]]:
    """The three fraud tests over the trailing-window columns."""
    return {
        HIGH_AMOUNT: lambda: F.col("claim_amount") > F.lit(amount_factor) * F.col("avg_claim_amount"),
        FREQUENT_CLAIMS: lambda: F.col("claim_count_30d") > F.lit(count_limit),
        OUTSIDE_POLICY: lambda: F.col("claim_within_policy") == F.lit("NO"),
    }


# The order the pipeline applies the fraud rules in: amount, frequency, coverage.
DEFAULT_FRAUD_ORDER = [HIGH_AMOUNT, FREQUENT_CLAIMS, OUTSIDE_POLICY]
# Most severe first (by risk score): coverage, amount, frequency.
SEVERITY_FRAUD_ORDER = [OUTSIDE_POLICY, HIGH_AMOUNT, FREQUENT_CLAIMS]


def first_match(rules: Sequence[Rule], otherwise: object = None) -> Column:
    """Compile an ordered rule list into one ``CASE WHEN`` expression."""
    if not rules:
        return F.lit(otherwise)
    label, test = rules[0]
    expr = F.when(test(), F.lit(label))
    for label, test in rules[1:]:
        expr = expr.when(test(), F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def fraud_flag_expr(order: Sequence[str] = DEFAULT_FRAUD_ORDER, **thresholds) -> Column:
    tests = fraud_rules(**thresholds)
    return first_match([(name, tests[name]) for name in order], NORMAL)


def risk_score_expr(flag: Column | str = "fraud_flag") -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    expr = None
    for name, score in RISK_SCORES.items():
        expr = F.when(c == name, F.lit(score)) if expr is None else expr.when(c == name, F.lit(score))
    return expr.otherwise(F.lit(DEFAULT_RISK_SCORE)).cast("int")
