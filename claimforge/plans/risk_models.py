"""Fraud-ring grouping and a learned fraud score.

``customer_policy_components`` links customers through the policies they
claim against or hold.  ``fraud_model_scoring`` trains a gradient-boosted
tree classifier (Spark ML, distributed) on closed investigation outcomes,
with features taken from the scored gold snapshot and the enriched claims.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.functions.rules import FREQUENT_CLAIMS, HIGH_AMOUNT, OUTSIDE_POLICY
from claimforge.operators.dedup import keep_latest
from claimforge.operators.graph import connected_components
from claimforge.plans import stages as pl
from claimforge.session import checkpoint_root
from claimforge.sources import feeds


def customer_policy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared policies, directly or in chains.

    Nodes are tagged ``c:`` (customer) or ``p:`` (policy) so ids from the two
    namespaces never merge; ``c:`` sorts before ``p:``, so a component's
    least label is its least customer id.
    """
    checkpoint_root(spark)
    silver = pl.silver_claims(spark, data_dir).filter(F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull())
    holders = pl.active_policies(spark, data_dir)
    edges = silver.select(
        F.concat(F.lit("c:"), "customer_id").alias("src"), F.concat(F.lit("p:"), "policy_id").alias("dst")
    ).unionByName(
        holders.select(F.concat(F.lit("c:"), "customer_id").alias("src"), F.concat(F.lit("p:"), "policy_id").alias("dst"))
    )
    comp = connected_components(edges)
    is_customer = F.col("node").startswith("c:")
    sizes = comp.groupBy("component").agg(
        F.count_if(is_customer).alias("customers"), F.count_if(~is_customer).alias("policies")
    )
    return (
        comp.filter(is_customer)
        .join(sizes.filter(F.col("customers") >= 2), "component")
        .select(
            F.substring("node", 3, 1 << 30).alias("customer_id"),
            F.substring("component", 3, 1 << 30).alias("component"),
            "customers",
            "policies",
        )
    )


FEATURES = [
    "log_amount",
    "amount_to_avg",
    "amount_to_customer",
    "amount_to_type",
    "amount_to_diagnosis",
    "amount_to_hospital",
    "claim_count_30d",
    "customer_claims",
    "outside_policy",
    "unmatched",
    "claim_to_sum_ratio",
    "flag_high",
    "flag_frequent",
    "flag_outside",
    "submit_lag",
    "outside_any_policy",
    "holder_mismatch",
    "claims_near",
]


#: What the features need of each scored claim; no other column is shuffled or written for them.
SCORED_INPUTS = [
    "claim_id",
    "customer_id",
    "policy_id",
    "claim_amount",
    "claim_date",
    "hospital_id",
    "diagnosis_code",
    "created_timestamp",
    "claim_within_policy",
    "is_joined_successfully",
    "claim_to_sum_ratio",
    "avg_claim_amount",
    "claim_count_30d",
    "fraud_flag",
]


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim id, the outcome of its latest closed decisive review (1 fraud, 0 not)."""
    reviews = feeds.fraud_reviews(spark, data_dir).filter(F.col("outcome").isin("confirmed_fraud", "no_fraud"))
    latest = keep_latest(reviews, ["claim_id"], ["closed_at", "review_id"])
    return latest.select("claim_id", (F.col("outcome") == "confirmed_fraud").cast("int").alias("label"))


def _typical(df: DataFrame, key: str, name: str) -> DataFrame:
    """Approximate median amount per group, one row per group."""
    return df.groupBy(F.col(key).alias(f"__{name}")).agg(
        F.percentile_approx("claim_amount", 0.5, 1000).alias(f"__typical_{name}")
    )


def claim_features(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """One feature row, with its ``label``, per scored claim that ``labels`` (``claim_id``, ``label``) holds.

    Amounts are compared with what is typical for the same customer, claim
    type, diagnosis and hospital (medians from grouped aggregates joined
    back by key), since a spike matters relative to its context.  The scored
    claims are written once; every aggregate reads them from there, and only
    labelled claims take part in the joins.
    """
    from claimforge.operators import fraud as fraud_ops

    checkpoint_root(spark)
    enriched = pl.enriched_claims(spark, data_dir)
    every = fraud_ops.apply_fraud_rules(fraud_ops.trailing_metrics(enriched, one_per_day=True))
    every = every.withColumn("__type", F.upper(F.trim("claim_type"))).select("__type", *SCORED_INPUTS).checkpoint()
    scored = every.join(labels, "claim_id")
    for col, name in [("customer_id", "customer"), ("__type", "type"), ("diagnosis_code", "diagnosis"), ("hospital_id", "hospital")]:
        typical = _typical(every, col, name)
        scored = scored.join(typical, scored[col].eqNullSafe(typical[f"__{name}"]), "left").drop(f"__{name}")
    per_customer = every.groupBy(F.col("customer_id").alias("__cid")).agg(F.count(F.lit(1)).alias("customer_claims"))
    scored = scored.join(per_customer, scored.customer_id.eqNullSafe(per_customer["__cid"]), "left")
    # Coverage and holder against the claim's policy whatever its status.
    policies = pl.refined_policies(spark, data_dir).select(
        F.col("policy_id").alias("__pid"),
        F.col("customer_id").alias("__holder"),
        F.col("policy_start_date").alias("__start"),
        F.col("policy_end_date").alias("__end"),
    )
    scored = scored.join(policies, scored.policy_id == policies["__pid"], "left")
    # Claims of the same customer within 25 days either side, from per-day counts.
    daily = every.groupBy(F.col("customer_id").alias("__nc"), F.col("claim_date").alias("__nd")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    around = Window.partitionBy("__nc").orderBy(F.unix_date("__nd")).rangeBetween(-25, 25)
    daily = daily.withColumn("claims_near", F.sum("__n").over(around))
    scored = scored.join(
        daily, scored.customer_id.eqNullSafe(daily["__nc"]) & scored.claim_date.eqNullSafe(daily["__nd"]), "left"
    )
    flag = F.col("fraud_flag")

    def ratio(name: str) -> Column:
        return F.coalesce(F.try_divide("claim_amount", f"__typical_{name}"), F.lit(1.0)).alias(f"amount_to_{name}")

    return scored.select(
        "claim_id",
        "label",
        F.log1p(F.greatest(F.coalesce("claim_amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.try_divide("claim_amount", "avg_claim_amount"), F.lit(1.0)).alias("amount_to_avg"),
        ratio("customer"),
        ratio("type"),
        ratio("diagnosis"),
        ratio("hospital"),
        F.col("claim_count_30d").cast("double").alias("claim_count_30d"),
        F.col("customer_claims").cast("double").alias("customer_claims"),
        (F.col("claim_within_policy") == "NO").cast("double").alias("outside_policy"),
        (~F.col("is_joined_successfully")).cast("double").alias("unmatched"),
        F.coalesce("claim_to_sum_ratio", F.lit(-1.0)).alias("claim_to_sum_ratio"),
        (flag == HIGH_AMOUNT).cast("double").alias("flag_high"),
        (flag == FREQUENT_CLAIMS).cast("double").alias("flag_frequent"),
        (flag == OUTSIDE_POLICY).cast("double").alias("flag_outside"),
        F.coalesce(F.datediff(F.to_date("created_timestamp"), "claim_date"), F.lit(-1)).cast("double").alias("submit_lag"),
        F.when(F.col("__pid").isNull(), -1.0)
        .when(F.col("claim_date").between(F.col("__start"), F.col("__end")), 0.0)
        .otherwise(1.0)
        .alias("outside_any_policy"),
        (F.col("__pid").isNotNull() & ~F.col("customer_id").eqNullSafe(F.col("__holder"))).cast("double").alias("holder_mismatch"),
        F.coalesce(F.col("claims_near"), F.lit(0)).cast("double").alias("claims_near"),
    )


def _held_out() -> F.Column:
    return F.substring(F.col("claim_id"), -1, 1).isin("0", "1")


def train_fraud_model(spark: SparkSession, data_dir: str, classifier=None):
    """Fit the classifier on labelled claims outside the held-out set."""
    data = claim_features(spark, data_dir, labelled_reviews(spark, data_dir)).checkpoint()
    train = data.filter(~_held_out())
    clf = classifier or GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), clf]).fit(train)
    return model, data


def fraud_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability for each held-out labelled claim present in the scored snapshot."""
    model, data = train_fraud_model(spark, data_dir)
    held = data.filter(_held_out())
    scored = model.transform(held)
    return scored.select("claim_id", "label", vector_to_array("probability")[1].alias("score"))


def fraud_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the trained classifier, with training-set sizes."""
    model, data = train_fraud_model(spark, data_dir)
    gbt = model.stages[-1]
    rows = [(name, float(w)) for name, w in zip(FEATURES, gbt.featureImportances.toArray())]
    n_train = data.filter(~_held_out()).count()
    return spark.createDataFrame(rows, "feature string, importance double").withColumn("training_rows", F.lit(n_train))
