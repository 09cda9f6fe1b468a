"""The claims job run day after day, each run with its own clock and new files.

The claims and policies of the first tests are made up; expected values are worked out by hand.
"""

import datetime as dt

import pytest

from claimforge.plans import claims_job, replay
from claimforge.schemas import CLAIM_TEXT_COLUMNS, GOLD_COLUMNS
from claimforge.sources import feeds
from frames import assert_same

D1, D2, D3 = dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 20)
HEADER = ",".join(CLAIM_TEXT_COLUMNS)


def claim(claim_id, customer, amount, day, created, file):
    return (claim_id, "P1", customer, amount, day, "DENTAL", "H1", "D1", created, f"landing/claims/{file}.csv")


@pytest.fixture(scope="module")
def area(spark):
    policy = lambda name, end, load: (name, "C1", "2024-01-01", end, 1000.0, f"landing/policies/ingestion_{load}/p.json")
    policies = [policy("P1", "2024-01-15", "20240110"), policy("P2", "2024-12-31", "20240111"), policy("P3", "2024-12-31", "20240120")]
    claims = [
        claim("K1", "C1", "10", "2024-01-05", "2024-01-05 09:00:00", "a"),
        claim(None, "C1", "40", "2024-01-06", "2024-01-06 09:00:00", "a"),
        claim("K2", "C1", "20", "2024-01-07", "2024-01-07 09:00:00", "b"),
        claim("K1", "C1", "70", "2024-01-05", "2024-01-12 09:00:00", "c"),  # a revision that lands late
        claim("K3", "C1", "30", "2024-01-04", "2024-01-04 09:00:00", "c"),  # a late claim
        claim("K9", "C1", "1", "2024-01-04", "2024-01-04 08:00:00", "d"),  # lands after a file with an unknown column
    ]
    landed = [("a", dt.datetime(2024, 1, 9, 12), HEADER), ("b", dt.datetime(2024, 1, 10, 23, 59, 59, 500_000), HEADER), ("c", dt.datetime(2024, 1, 12), HEADER)]
    landed += [("x", dt.datetime(2024, 1, 13), HEADER + ",extra"), ("d", dt.datetime(2024, 1, 14), HEADER)]
    return (
        spark.createDataFrame(claims, ", ".join(f"{c} string" for c in CLAIM_TEXT_COLUMNS) + ", source_file string"),
        spark.createDataFrame(policies, "policy_id string, customer_id string, policy_start_date string, policy_end_date string, sum_insured double, source_file string"),
        spark.createDataFrame([(f"landing/claims/{n}.csv", "claims", "f", t, h) for n, t, h in landed], "file_path string, feed string, folder string, landed_at timestamp, header string"),
    )


def short(gold):
    time = lambda r: r.ingestion_time.date()
    return sorted((str(r.claim_id), time(r), r.claim_amount, r.avg_claim_amount, r.claim_count_30d, r.fraud_flag) for r in gold.collect())


EXPECTED = sorted(
    [
        # Each run leaves its own row for the claim without an id, scored over what was enriched by then.
        ("None", D1, 40.0, 25.0, 1, "NORMAL"),  # K1 and itself
        ("None", D2, 40.0, 30.0, 1, "NORMAL"),  # K1 and two rows without an id
        ("None", D3, 40.0, (70 + 30 + 3 * 40) / 5, 2, "OUTSIDE_POLICY"),  # P1 has ended
        ("K1", D3, 70.0, 50.0, 2, "OUTSIDE_POLICY"),
        ("K2", D3, 20.0, (70 + 30 + 20 + 3 * 40) / 6, 3, "OUTSIDE_POLICY"),
        ("K3", D3, 30.0, 30.0, 1, "OUTSIDE_POLICY"),
    ]
)


def test_three_runs_by_hand(area):
    claims, policies, files = area
    assert short(replay.gold_after_runs(claims, policies, files, D1, dt.date(2024, 1, 31))) == EXPECTED


def test_running_the_job_daily_gives_the_same(spark, area):
    claims, policies, _ = area
    run = claims_job.new_run(spark, "test-daily")
    of = lambda *names: claims.filter(claims.source_file.isin([f"landing/claims/{n}.csv" for n in names]))
    assert claims_job.run_day(run, D1, policies, of("a"))
    assert claims_job.run_day(run, D2, policies, of("b"))
    assert not claims_job.run_day(run, dt.date(2024, 1, 12), policies, of("c"))  # no policies were loaded on that day
    assert claims_job.run_day(run, D3, policies, of("c"))
    assert short(run.store.read(claims_job.GOLD)) == EXPECTED


def test_replay_of_given_feeds_equals_daily_runs(spark, sf_small):
    first, last, before = dt.date(2024, 12, 24), dt.date(2024, 12, 31), None
    run = claims_job.new_run(spark, "test-replay-days")
    for day in (first + dt.timedelta(n) for n in range(8)):
        if claims_job.run_day(run, day, feeds.policy_feed(spark, sf_small), claims_job.lines_landed(spark, sf_small, before, day)):
            before = day
    assert before is not None
    assert_same(replay.claims_incremental_replay(spark, sf_small, first, last).select(*GOLD_COLUMNS), run.store.read(claims_job.GOLD).select(*GOLD_COLUMNS).toPandas())


def test_second_export_brings_the_first_up_to_date(spark, sf_small):
    days = (dt.date(2023, 7, 1), dt.date(2024, 12, 31))
    first = claims_job.gold_delta_export(spark, sf_small, days[:1]).toPandas()
    second = claims_job.gold_delta_export(spark, sf_small, days).toPandas()
    whole = claims_job.new_run(spark, "test-delta")
    for before, day in ((None, days[0]), days):
        claims_job.run_day(whole, day, feeds.policy_feed(spark, sf_small), claims_job.lines_landed(spark, sf_small, before, day))
    gold = whole.store.read(claims_job.GOLD).drop("ingestion_time")
    changed = set(second.claim_id.dropna())
    kept = first[~first.claim_id.isin(changed)]
    merged = spark.createDataFrame(second).unionByName(spark.createDataFrame(kept)).select(*gold.columns)
    assert 0 < len(kept) and set(second.change) == {"insert", "update"}
    assert_same(merged, gold.toPandas())
