"""Business reports over enriched and scored claims, policies and reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimforge.functions.parsing import days_between, month_start, strip_ws
from claimforge.functions.rules import FREQUENT_CLAIMS, HIGH_AMOUNT, NORMAL, OUTSIDE_POLICY
from claimforge.operators import kpi as kpi_ops
from claimforge.operators import policies as policy_ops
from claimforge.operators.dedup import keep_latest
from claimforge.plans import stages as pl
from claimforge.sources import feeds
from claimforge.functions.parsing import utc_timestamp


def _flagged():
    return F.col("fraud_flag") != F.lit(NORMAL)


def coverage_all_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage judged against each claim's policy, active or expired."""
    partners = pl.refined_policies(spark, data_dir)
    enriched = pl.enriched_claims(spark, data_dir, policies=partners)
    return enriched.select("claim_id", "policy_id", "customer_id", "claim_date", "policy_status", "claim_within_policy")


def unmatched_policy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why enriched claims found no active policy, with claim counts and amounts.

    First match: the id names an inactive policy; the id differs from an
    active one only in case or spaces; the id was in the policy feed but
    dropped by cleaning; else unknown.  Each lookup is a join on a distinct
    key set, so no claim row is repeated.
    """
    refined = pl.refined_policies(spark, data_dir)
    active, inactive = policy_ops.split_status(refined)
    unmatched = pl.enriched_claims(spark, data_dir).filter(~F.col("is_joined_successfully"))
    inactive_ids = inactive.select(F.col("policy_id").alias("__inactive")).distinct()
    active_ids = active.select(F.col("policy_id").alias("__active")).distinct()
    feed_ids = feeds.policy_feed(spark, data_dir).select(F.col("policy_id").alias("__feed")).distinct()
    j = (
        unmatched.join(inactive_ids, F.col("policy_id") == F.col("__inactive"), "left")
        .join(active_ids, F.upper(strip_ws("policy_id")) == F.col("__active"), "left")
        .join(feed_ids, F.col("policy_id") == F.col("__feed"), "left")
    )
    reason = (
        F.when(F.col("__inactive").isNotNull(), "inactive")
        .when(F.col("__active").isNotNull(), "format")
        .when(F.col("__feed").isNotNull(), "dropped")
        .otherwise("unknown")
    )
    return j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount"))


def customer_policy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched claims whose claimant is not the holder of the matched policy."""
    holders = pl.active_policies(spark, data_dir).select(
        F.col("policy_id").alias("__pid"), F.col("customer_id").alias("holder_customer")
    )
    matched = pl.enriched_claims(spark, data_dir).filter(F.col("is_joined_successfully"))
    j = matched.join(holders, matched.policy_id == holders["__pid"], "inner")
    return j.filter(~F.col("customer_id").eqNullSafe(F.col("holder_customer"))).select(
        "claim_id",
        "policy_id",
        F.col("customer_id").alias("claim_customer"),
        "holder_customer",
        "claim_amount",
        "claim_date",
    )


def out_of_term_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched claims dated outside their policy term, and by how many days."""
    rows = pl.enriched_claims(spark, data_dir).filter(
        F.col("is_joined_successfully") & (F.col("claim_within_policy") == "NO")
    )
    side = (
        F.when(F.col("claim_date").isNull(), "no_date")
        .when(F.col("claim_date") < F.col("policy_start_date"), "before_start")
        .when(F.col("claim_date") > F.col("policy_end_date"), "after_end")
    )
    days = (
        F.when(F.col("claim_date") < F.col("policy_start_date"), F.datediff("policy_start_date", "claim_date"))
        .when(F.col("claim_date") > F.col("policy_end_date"), F.datediff("claim_date", "policy_end_date"))
    )
    return rows.select(
        "claim_id",
        "policy_id",
        "claim_date",
        "policy_start_date",
        "policy_end_date",
        side.alias("side"),
        days.cast("int").alias("days_outside"),
    )


def policy_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active policy: claims against it, amounts and share of the sum insured.

    Claims are summed per policy first (partial aggregation absorbs a hot
    group policy), then joined to the one-row-per-policy table.
    """
    active = pl.active_policies(spark, data_dir).select("policy_id", "sum_insured")
    per_policy = (
        pl.enriched_claims(spark, data_dir)
        .filter(F.col("is_joined_successfully"))
        .groupBy(F.col("policy_id").alias("__pid"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("claim_amount").alias("claimed"),
            F.sum(F.when(F.col("claim_within_policy") == "YES", F.col("claim_amount"))).alias("in_term_claimed"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    j = active.join(per_policy, active.policy_id == per_policy["__pid"], "left")
    claimed = F.coalesce(F.col("claimed"), F.lit(0.0))
    return j.select(
        "policy_id",
        "sum_insured",
        F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
        claimed.alias("claimed"),
        F.coalesce(F.col("in_term_claimed"), F.lit(0.0)).alias("in_term_claimed"),
        (claimed / F.col("sum_insured")).alias("utilization"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    )


def annual_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-years whose in-term claims add up to more than the sum insured.

    Amounts are summed per (policy, year, day) first; silver amounts are
    positive, so the running total only grows and the first breach lies on
    the first day whose running total exceeds the limit.  The window then
    runs over at most one row per day of a policy-year, however many claims
    a group policy carries.
    """
    rows = pl.enriched_claims(spark, data_dir).filter(
        (F.col("claim_within_policy") == "YES") & F.col("claim_amount").isNotNull()
    )
    keys = ["policy_id", "year", "sum_insured"]
    daily = rows.groupBy("policy_id", F.year("claim_date").alias("year"), "sum_insured", "claim_date").agg(
        F.sum("claim_amount").alias("__day_sum"), F.count(F.lit(1)).alias("__day_n")
    )
    w = Window.partitionBy(*keys).orderBy("claim_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("__running", F.sum("__day_sum").over(w))
    per_year = running.groupBy(*keys).agg(
        F.sum("__day_sum").alias("claimed"),
        F.sum("__day_n").alias("claims"),
        F.min(F.when(F.col("__running") > F.col("sum_insured"), F.col("claim_date"))).alias("first_breach_date"),
    )
    return per_year.filter(F.col("claimed") > F.col("sum_insured")).select(
        "policy_id",
        F.col("year").cast("int").alias("year"),
        "claimed",
        "sum_insured",
        (F.col("claimed") - F.col("sum_insured")).alias("excess"),
        "claims",
        "first_breach_date",
    )


def hospital_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claims, spend, flagged claims and mean risk per hospital."""
    scored = pl.scored_with_hospital(spark, data_dir).filter(
        F.col("hospital_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    return scored.groupBy("hospital_id", month_start("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").alias("amount"),
        F.count_if(_flagged()).alias("flagged"),
        F.avg("risk_score").alias("avg_risk"),
    )


def hospital_flag_ranking(spark: SparkSession, data_dir: str, min_claims: int = 50) -> DataFrame:
    """Hospitals with at least ``min_claims`` claims ranked by flagged share.

    The ranking window runs over the per-hospital aggregate, one row per
    hospital, not over claims.
    """
    scored = pl.scored_with_hospital(spark, data_dir).filter(F.col("hospital_id").isNotNull())
    per_hospital = (
        scored.groupBy("hospital_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.count_if(_flagged()).alias("flagged"))
        .filter(F.col("claims") >= min_claims)
        .withColumn("flag_rate", F.col("flagged") / F.col("claims"))
    )
    w = Window.orderBy(F.col("flag_rate").desc(), F.col("claims").desc(), F.col("hospital_id").asc())
    return per_hospital.select(
        F.row_number().over(w).cast("int").alias("rank"), "hospital_id", "claims", "flagged", "flag_rate"
    )


def risk_score_monthly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per risk score per month, with each score's share of the month."""
    scored = pl.scored_claims(spark, data_dir).filter(F.col("claim_date").isNotNull())
    per_score = scored.groupBy(month_start("claim_date").alias("month"), "risk_score").agg(
        F.count(F.lit(1)).alias("claims")
    )
    w = Window.partitionBy("month")
    return per_score.select("month", "risk_score", "claims", (F.col("claims") / F.sum("claims").over(w)).alias("share"))


def _latest_closed_review(spark: SparkSession, data_dir: str, outcomes: list[str] | None = None) -> DataFrame:
    reviews = feeds.fraud_reviews(spark, data_dir).filter(F.col("outcome").isNotNull())
    if outcomes is not None:
        reviews = reviews.filter(F.col("outcome").isin(outcomes))
    return keep_latest(reviews, ["claim_id"], ["closed_at", "review_id"])


def rule_precision_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each fraud flag is confirmed by a closed investigation."""
    reviews = _latest_closed_review(spark, data_dir).select("claim_id", "outcome")
    scored = pl.scored_claims(spark, data_dir).select("claim_id", "fraud_flag")
    j = scored.join(reviews, "claim_id", "inner")
    confirmed = F.count_if(F.col("outcome") == "confirmed_fraud")
    cleared = F.count_if(F.col("outcome") == "no_fraud")
    return j.groupBy("fraud_flag").agg(
        F.count(F.lit(1)).alias("reviewed"),
        confirmed.alias("confirmed"),
        cleared.alias("cleared"),
        F.count_if(F.col("outcome") == "inconclusive").alias("inconclusive"),
        F.try_divide(confirmed, confirmed + cleared).cast("double").alias("precision"),
    )


def _month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from ``first`` to ``last`` (first days)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def review_backlog_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Open investigations at each month end, how long they have been open, and flow.

    Each review is expanded to the month ends at which it is open (a
    bounded ``sequence`` per review), so counting is a plain aggregation
    with no range join.
    """
    reviews = feeds.fraud_reviews(spark, data_dir)
    cal = _month_calendar(spark, first_month, last_month)
    # A month end is the instant before the next month starts (``nxt``): a review
    # is open then when opened before ``nxt`` and not closed before ``nxt``.
    first_nxt = F.add_months(F.trunc(F.to_date("opened_at"), "month"), 1)
    last_nxt = F.when(F.col("closed_at").isNull(), F.lit(None).cast("date")).otherwise(
        F.trunc(F.to_date("closed_at"), "month")
    )
    lo = F.greatest(first_nxt, F.add_months(F.lit(first_month), 1))
    hi = F.least(F.coalesce(last_nxt, F.add_months(F.lit(last_month), 1)), F.add_months(F.lit(last_month), 1))
    open_at = reviews.select(
        "opened_at",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))).alias("__nxt"),
    )
    month_end_instant = F.to_timestamp("__nxt") - F.expr("INTERVAL 1 MICROSECOND")
    open_stats = open_at.groupBy(F.add_months(F.col("__nxt"), -1).alias("month")).agg(
        F.count(F.lit(1)).alias("open_reviews"),
        F.avg(days_between(month_end_instant, F.col("opened_at"))).alias("avg_open_days"),
    )
    opened = reviews.groupBy(month_start("opened_at").alias("month")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (
        reviews.filter(F.col("closed_at").isNotNull())
        .groupBy(month_start("closed_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    out = cal.join(open_stats, "month", "left").join(opened, "month", "left").join(closed, "month", "left")
    return out.select(
        F.last_day("month").alias("month_end"),
        F.coalesce("open_reviews", F.lit(0)).cast("long").alias("open_reviews"),
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        "avg_open_days",
    )


def review_turnaround_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly closed investigations per outcome: count, mean and max days, reopenings."""
    reviews = feeds.fraud_reviews(spark, data_dir)
    first_opened = reviews.groupBy(F.col("claim_id").alias("__cid")).agg(F.min("opened_at").alias("__first"))
    closed = reviews.filter(F.col("closed_at").isNotNull() & F.col("outcome").isNotNull())
    j = closed.join(first_opened, closed.claim_id == first_opened["__cid"], "left")
    days = days_between(F.col("closed_at"), F.col("opened_at"))
    return j.groupBy(month_start("closed_at").alias("month"), "outcome").agg(
        F.count(F.lit(1)).alias("closed"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.count_if(F.col("__first") < F.col("opened_at")).alias("reopened"),
    )


def top_risk_customers(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` customers with the most flagged claims.

    ``orderBy(...).limit(top)`` runs as a distributed top-k: each task keeps
    its best ``top`` rows and only those are merged.
    """
    per_customer = (
        pl.scored_claims(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(_flagged()).alias("flagged"),
            F.count(F.lit(1)).alias("claims"),
            F.max("risk_score").alias("max_risk"),
            F.sum(F.when(_flagged(), F.col("claim_amount"))).alias("flagged_amount"),
        )
    )
    order = [F.col("flagged").desc(), F.col("flagged_amount").desc_nulls_last(), F.col("customer_id").asc()]
    best = per_customer.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "flagged",
        "claims",
        "max_risk",
        "flagged_amount",
    )


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's scored claims: volume, spend, flags by kind, peak risk, first and last date."""
    return pl.scored_claims(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").alias("total_amount"),
        F.count_if(F.col("fraud_flag") == HIGH_AMOUNT).alias("high_amount"),
        F.count_if(F.col("fraud_flag") == FREQUENT_CLAIMS).alias("frequent"),
        F.count_if(F.col("fraud_flag") == OUTSIDE_POLICY).alias("outside"),
        F.max("risk_score").alias("max_risk"),
        F.min("claim_date").alias("first_claim"),
        F.max("claim_date").alias("last_claim"),
    )


def kpi_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs rolled up to calendar months, with the fraud rate."""
    daily = kpi_ops.daily_kpis(pl.scored_claims(spark, data_dir)).filter(F.col("claim_date").isNotNull())
    monthly = daily.groupBy(month_start("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_claim_amount").alias("total_claim_amount"),
        F.sum("fraud_cases").alias("fraud_cases"),
    )
    return monthly.withColumn(
        "fraud_rate", F.try_divide(F.col("fraud_cases"), F.col("total_claims")).cast("double")
    )


def policy_expiry_rescoring(
    spark: SparkSession,
    data_dir: str,
    before: dt.date = dt.date(2024, 6, 30),
    after: dt.date = pl.DEFAULT_AS_OF,
) -> DataFrame:
    """Claims whose coverage or flag changes when policies are taken as of a later date."""
    claims = feeds.claim_feed(spark, data_dir)
    records = feeds.policy_feed(spark, data_dir)
    a = pl.scored_frame(claims, records, as_of=before).select(
        "claim_id", "policy_id", F.col("claim_within_policy").alias("within_before"), F.col("fraud_flag").alias("flag_before")
    )
    b = pl.scored_frame(claims, records, as_of=after).select(
        F.col("claim_id").alias("__id"), F.col("claim_within_policy").alias("within_after"), F.col("fraud_flag").alias("flag_after")
    )
    j = a.join(b, a.claim_id.eqNullSafe(b["__id"]), "inner")
    changed = ~F.col("within_before").eqNullSafe(F.col("within_after")) | ~F.col("flag_before").eqNullSafe(F.col("flag_after"))
    return j.filter(changed).select("claim_id", "policy_id", "within_before", "within_after", "flag_before", "flag_after")


def late_claim_rescoring(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59)
) -> DataFrame:
    """How late-landing claims change the published daily counts up to a cut-off."""
    claims = feeds.claim_feed(spark, data_dir)
    records = feeds.policy_feed(spark, data_dir)
    landed = feeds.landed_files(spark, data_dir).filter(F.col("landed_at") <= utc_timestamp(cutoff))
    early = claims.join(landed.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
    day = cutoff.date()

    def counts(bronze: DataFrame, suffix: str) -> DataFrame:
        daily = kpi_ops.flagged_share_by_day(pl.scored_frame(bronze, records))
        return daily.filter(F.col("claim_date") <= F.lit(day)).select(
            F.col("claim_date").alias(f"d_{suffix}"),
            F.col("total_claims").alias(f"claims_{suffix}"),
            F.col("fraud_cases").alias(f"fraud_{suffix}"),
        )

    a, b = counts(early, "before"), counts(claims, "after")
    j = a.join(b, a["d_before"] == b["d_after"], "full_outer")
    zero = F.lit(0).cast("long")
    out = j.select(
        F.coalesce("d_before", "d_after").alias("claim_date"),
        F.coalesce("claims_before", zero).alias("claims_before"),
        F.coalesce("claims_after", zero).alias("claims_after"),
        F.coalesce("fraud_before", zero).alias("fraud_before"),
        F.coalesce("fraud_after", zero).alias("fraud_after"),
    )
    return out.filter((F.col("claims_before") != F.col("claims_after")) | (F.col("fraud_before") != F.col("fraud_after")))


def approx_top_hospitals(spark: SparkSession, data_dir: str, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Hospitals with an estimated share of at least ``min_share`` of silver claims.

    ``approx_top_k`` keeps a bounded frequent-items sketch per task and
    merges the sketches, so no exact per-hospital count is built.  At most
    ``1 / min_share`` hospitals can reach the share, which bounds ``k``.
    """
    silver = pl.silver_claims(spark, data_dir).filter(F.col("hospital_id").isNotNull())
    k = int(1 / min_share) + 1
    sketch = silver.agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(f"approx_top_k(hospital_id, {k}, {int(tracked)})").alias("__top"),
    )
    items = sketch.select("__n", F.explode("__top").alias("__it"))
    return items.select(
        F.col("__it.item").alias("hospital_id"), F.col("__it.count").cast("double").alias("approx_claims"), "__n"
    ).filter(F.col("approx_claims") >= F.lit(min_share) * F.col("__n")).drop("__n")


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's versions across loads with the period each one was current."""
    clean = policy_ops.clean_policies(policy_ops.type_policies(feeds.policy_feed(spark, data_dir)))
    per_load = keep_latest(
        clean.withColumn("__load", policy_ops.load_date("source_file")),
        ["policy_id", "__load"],
        ["ingestion_date", "source_file", "sum_insured", "policy_end_date", "policy_start_date", "customer_id"],
    )
    w = Window.partitionBy("policy_id").orderBy("__load")
    prev_changed = (
        ~F.col("policy_start_date").eqNullSafe(F.lag("policy_start_date").over(w))
        | ~F.col("policy_end_date").eqNullSafe(F.lag("policy_end_date").over(w))
        | ~F.col("sum_insured").eqNullSafe(F.lag("sum_insured").over(w))
    )
    version = F.row_number().over(w)
    return per_load.select(
        "policy_id",
        F.col("__load").alias("valid_from"),
        F.date_sub(F.lead("__load").over(w), 1).alias("valid_to"),
        version.cast("int").alias("version"),
        "policy_start_date",
        "policy_end_date",
        "sum_insured",
        ((version == 1) | prev_changed).alias("changed"),
    )


def policy_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy load: files, records, rejects, exact repeats, new and revised policies."""
    raw = feeds.read_table(spark, data_dir, feeds.POLICY_FEED)
    typed = policy_ops.type_policies(raw.select("policy_id", "customer_id", "policy_start_date", "policy_end_date", "sum_insured", "source_file"))
    passing = policy_ops.clean_policies(typed)
    load = policy_ops.load_date("source_file")
    records = raw.groupBy(load.alias("load_date")).agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("records")
    )
    distinct_rows = raw.dropDuplicates().groupBy(load.alias("load_date")).agg(F.count(F.lit(1)).alias("__distinct"))
    passed = passing.groupBy(load.alias("load_date")).agg(F.count(F.lit(1)).alias("__passed"))
    pairs = passing.select("policy_id", load.alias("load_date")).distinct()
    first = pairs.groupBy(F.col("policy_id").alias("__pid")).agg(F.min("load_date").alias("__first"))
    kinds = (
        pairs.join(first, pairs.policy_id == first["__pid"], "inner")
        .groupBy("load_date")
        .agg(
            F.count_if(F.col("load_date") == F.col("__first")).alias("new_policies"),
            F.count_if(F.col("load_date") > F.col("__first")).alias("revised_policies"),
        )
    )
    out = records.join(distinct_rows, "load_date", "left").join(passed, "load_date", "left").join(kinds, "load_date", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "load_date",
        "files",
        "records",
        (F.col("records") - F.coalesce("__passed", zero)).alias("rejected"),
        (F.col("records") - F.col("__distinct")).alias("exact_repeats"),
        F.coalesce("new_policies", zero).alias("new_policies"),
        F.coalesce("revised_policies", zero).alias("revised_policies"),
    )


def claim_burst_episodes(spark: SparkSession, data_dir: str, gap_days: int = 25, burst_claims: int = 4) -> DataFrame:
    """Each customer's silver claims split into episodes at gaps of more than ``gap_days``.

    Claims are first summed per (customer, day); a day starts a new episode
    when the previous claim day of the customer lies more than ``gap_days``
    before it.  The windows run over claim days, not claims, so a customer
    with a huge claim count costs one row per day.  ``is_burst`` marks
    episodes of at least ``burst_claims`` claims, the pattern the frequency
    rule reacts to.
    """
    silver = pl.silver_claims(spark, data_dir).filter(F.col("customer_id").isNotNull() & F.col("claim_date").isNotNull())
    days = silver.groupBy("customer_id", "claim_date").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("claim_amount").alias("__amount")
    )
    by_day = Window.partitionBy("customer_id").orderBy("claim_date")
    starts = days.withColumn(
        "__start",
        F.coalesce(F.datediff("claim_date", F.lag("claim_date").over(by_day)) > gap_days, F.lit(True)).cast("int"),
    ).withColumn("episode", F.sum("__start").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    episodes = starts.groupBy("customer_id", "episode").agg(
        F.min("claim_date").alias("first_claim"),
        F.max("claim_date").alias("last_claim"),
        F.sum("__n").alias("claims"),
        F.sum("__amount").alias("amount"),
        F.count(F.lit(1)).alias("claim_days"),
    )
    return episodes.select(
        "customer_id",
        "episode",
        "first_claim",
        "last_claim",
        F.datediff("last_claim", "first_claim").alias("span_days"),
        "claims",
        "claim_days",
        "amount",
        (F.col("claims") >= burst_claims).alias("is_burst"),
    )
