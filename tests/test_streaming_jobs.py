"""Landing ingestion, routing and replays on a small landing area written here.

All claim rows below are made up for the test.
"""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimforge.plans import claims_job, policy_job, warehouse
from claimforge.plans.claims_job import BRONZE
from claimforge.session import prepare_session, run_folder
from claimforge.sources.tables import TableStore
from claimforge.streaming import ingest, stateful
from claimforge.streaming.ingest import by_header, ingest_claims, read_bronze

STD = "claim_id,policy_id,customer_id,claim_amount,claim_date,claim_type,hospital_id,diagnosis_code,created_timestamp"


def _write(root, rel, header, rows, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(header + "\n")
        w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        for r in rows:
            w.writerow(r)
    os.utime(path, (mtime, mtime))


def _row(cid, day, amount="10.00", cust="C1"):
    return [cid, "P1", cust, amount, day, "OUTPATIENT", "H1", "D1", f"{day} 09:00:00"]


@pytest.fixture()
def area(spark):
    root = run_folder(spark, "test-landing")
    return root, f"{root}/landing"


def _listing(spark, files):
    return spark.createDataFrame(
        [(p, "claims", p.split("/")[2], t, h) for p, t, h in files],
        "file_path string, feed string, folder string, landed_at timestamp, header string",
    )


def test_ingest_restart_drift_and_reordered_header(spark, area):
    root, landing = area
    t0 = dt.datetime(2024, 1, 1)
    f1 = ("landing/claims/ingestion_20240101/a.csv", t0, STD)
    reordered = "customer_id,claim_id,policy_id,claim_date,claim_amount,claim_type,diagnosis_code,hospital_id,created_timestamp"
    f2 = ("landing/claims/ingestion_20240102/b.csv", t0 + dt.timedelta(days=1), reordered)
    f3 = ("landing/claims/ingestion_20240103/c.csv", t0 + dt.timedelta(days=2), STD + ",submission_channel")
    f4 = ("landing/claims/ingestion_20240104/d.csv", t0 + dt.timedelta(days=3), STD)
    listing = _listing(spark, [f1, f2, f3, f4])
    store = TableStore(spark, f"{root}/tables")
    glob = f"{landing}/landing/claims/*/*.csv"

    _write(landing, f1[0], STD, [_row("K1", "2024-01-01"), _row("K2", "2024-01-01", "1,234.50")], 1_700_000_001)
    assert ingest_claims(spark, store, glob, landing, listing).stopped_at is None
    assert ingest_claims(spark, store, glob, landing, listing).stopped_at is None
    assert read_bronze(spark, store).count() == 2

    # A reordered header is read by name.
    _write(landing, f2[0], reordered, [["C9", "K3", "P1", "2024-01-02", "5.00", "DENTAL", "D2", "H2", "2024-01-02 10:00:00"]], 1_700_000_002)
    ingest_claims(spark, store, glob, landing, listing)
    k3 = read_bronze(spark, store).filter(F.col("claim_id") == "K3").first()
    assert (k3.customer_id, k3.claim_amount, k3.hospital_id, k3.diagnosis_code) == ("C9", "5.00", "H2", "D2")

    # An unknown column stops ingestion at that file, and for good.
    _write(landing, f3[0], STD + ",submission_channel", [_row("K4", "2024-01-03") + ["web"]], 1_700_000_003)
    _write(landing, f4[0], STD, [_row("K5", "2024-01-04")], 1_700_000_004)
    assert ingest_claims(spark, store, glob, landing, listing).stopped_at == f3[0]
    report = ingest_claims(spark, store, glob, landing, listing)
    assert (report.stopped_at, report.unknown_columns) == (f3[0], ["submission_channel"])
    ids = sorted(r.claim_id for r in read_bronze(spark, store).collect())
    assert ids == ["K1", "K2", "K3"]
    assert read_bronze(spark, store).filter(F.col("claim_id") == "K2").first().claim_amount == "1,234.50"


def test_values_of_any_length_are_ingested(spark, area):
    root, landing = area
    path, long = "landing/claims/ingestion_20240101/a.csv", 'say "x", ' * 12_000
    _write(landing, path, STD, [_row("K1", "2024-01-01", long), _row("K2", "2024-01-02")], 1_700_000_001)
    store = TableStore(spark, f"{root}/tables")
    ingest_claims(spark, store, f"{landing}/landing/claims/*/*.csv", landing, _listing(spark, [(path, dt.datetime(2024, 1, 1), STD)]))
    assert {r.claim_id: r.claim_amount for r in read_bronze(spark, store).collect()} == {"K1": long, "K2": "10.00"}


def test_values_are_placed_without_a_function_call_for_each(spark):
    made_up = 'K1,"say ""x""",,"",5'
    lines = spark.createDataFrame([(made_up, "f.csv", None)], "line string, source_file string, header string")
    placed = by_header(lines)
    assert placed.first()[:5] == ("K1", 'say "x"', None, "", "5")
    assert "lambda" not in placed._jdf.queryExecution().optimizedPlan().toString()


def _counted(frame, seen):
    """The same rows, counted every time they are computed."""

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return frame.mapInPandas(count, frame.schema)


def test_ingestion_reads_landed_lines_once(spark, area, monkeypatch):
    root, landing = area
    files = [(f"landing/claims/ingestion_2024010{i}/f.csv", dt.datetime(2024, 1, i), h) for i, h in enumerate([STD, "other," + STD], 1)]
    for i, (path, _, header) in enumerate(files):
        _write(landing, path, header, [_row("K1", "2024-01-01")] * 3, 1_700_000_000 + i)
    seen, streamed = spark.sparkContext.accumulator(0), ingest.landing_line_stream
    monkeypatch.setattr(ingest, "landing_line_stream", lambda *args: _counted(streamed(*args), seen))
    monkeypatch.setattr(type(spark.read), "text", lambda *_: pytest.fail("landed files are read again"))
    store = TableStore(spark, f"{root}/tables")
    assert ingest_claims(spark, store, f"{landing}/landing/claims/*", landing, _listing(spark, files)).stopped_at == files[1][0]
    assert (read_bronze(spark, store).count(), seen.value) == (3, 8)


def test_alerts_read_each_file_once(spark, area, monkeypatch):
    root, landing = area
    path = "landing/claims/ingestion_20240101/a.csv"
    _write(landing, path, STD, [_row("K1", "2024-01-01", "-1" if i else "1") for i in range(10)], 1_700_000_001)
    seen, placed = spark.sparkContext.accumulator(0), stateful.by_header
    monkeypatch.setattr(stateful, "by_header", lambda lines: _counted(placed(lines), seen))
    store, landed = TableStore(spark, f"{root}/tables"), dt.datetime(2024, 1, 1)
    stateful.reject_alert_stream(spark, store, f"{landing}/landing/claims/*", landing, _listing(spark, [(path, landed, STD)]))
    alert = spark.read.parquet(store.path(stateful.REJECT_ALERTS)).first()
    assert (alert.file_path, alert.landed_at, alert.lines, alert.invalid, alert.share, seen.value) == (path, landed, 10, 9, 0.9, 10)


def test_key_matching_modes_compute_the_claims_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    claims = spark.createDataFrame([("K1", 1.0), (None, 2.0)], "claim_id string, claim_amount double")
    monkeypatch.setattr(claims_job.pl, "enriched_claims", lambda *_: _counted(claims, seen))
    modes = sorted(tuple(r) for r in claims_job.upsert_null_safe(spark, "").collect())
    assert (modes, seen.value) == ([("equal", 3, 2, 1), ("null_safe", 2, 1, 1)], 2)


def test_a_task_reads_a_bounded_part_of_a_table(spark):
    path = f"{run_folder(spark, 'test-parts')}/feed"
    spark.range(0, 6_000_000, 1, 1).select(F.rand(1).alias("x")).write.option("parquet.block.size", 8_000_000).parquet(path)  # 48 MB
    prepare_session(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("at_once", [None, 1, 2])
def test_streams_judge_file_by_file_however_many_a_batch_holds(spark, area, at_once):
    root, landing = area
    days = ["2024-01-01", "2024-01-09", "2024-01-01", "2024-01-08"]  # the third file comes more than 48 hours late
    files = [(f"landing/claims/ingestion_2024011{i}/f.csv", dt.datetime(2024, 1, 10 + i), STD) for i in range(4)]
    for i, (path, _, header) in enumerate(files):
        _write(landing, path, header, [_row("K0", days[i], f"{9 - i}.00"), _row(f"K{i}", days[i], "9.50")], 1_700_000_000 + i)
    store, glob = TableStore(spark, f"{root}/tables"), f"{landing}/landing/claims/*/*.csv"
    for _ in range(2):  # the second run finds nothing new
        stateful.hourly_intake_stream(spark, store, glob, landing, _listing(spark, files), max_files_per_trigger=at_once)
        stateful.first_seen_stream(spark, store, glob, landing, _listing(spark, files), max_files_per_trigger=at_once)
    hours = stateful.read_latest(spark, store, stateful.HOURLY_INTAKE, ["window_start"], stateful.HOURLY_SCHEMA)
    assert sorted((str(r.window_start)[:13], r.submissions) for r in hours.collect()) == [(f"{d} 09", 2) for d in ["2024-01-01", "2024-01-08", "2024-01-09"]]
    seen = spark.read.parquet(store.path(stateful.FIRST_SEEN)).collect()
    assert sorted((r.claim_id, r.claim_amount) for r in seen) == [("K0", "9.00"), ("K1", "9.50"), ("K2", "9.50"), ("K3", "9.50")]


def test_setup_declares_tables_and_keeps_loaded_rows(spark):
    made_up = [("P1", "C1", "2024-01-01", "2099-01-10", 100.0, "landing/policies/ingestion_20240101/p.json")] * 2
    records = spark.createDataFrame(
        made_up, "policy_id string, customer_id string, policy_start_date string, policy_end_date string, sum_insured double, source_file string"
    )
    store, name = TableStore(spark, run_folder(spark, "test-setup")), "claims_test_setup"
    warehouse.set_up(store, name)
    assert set(warehouse.table_rows(spark, name).values()) == {0}
    policy_job.run_policy_day(store, records, dt.date(2024, 1, 2))
    warehouse.publish(store, name)
    assert spark.sql(f"SELECT policy_id, policy_status FROM {name}.policy_silver").collect() == [("P1", "active")]
    warehouse.set_up(store, name)
    assert warehouse.table_rows(spark, name) == {"policy_raw": 2, "policy_silver": 0, "policy_inactive": 0, "claims_policy_silver": 0}
    assert spark.table(f"{name}.claims_policy_silver").dtypes[3:5] == [("claim_amount", "double"), ("claim_date", "date")]


def test_policy_history_replay_matches_daily_runs(spark):
    made_up = [
        ("P1", "C1", "2024-01-01", "2024-01-10", 100.0, "landing/policies/ingestion_20240101/p.json"),
        ("P1", "C1", "2024-01-01", "2024-03-01", 100.0, "landing/policies/ingestion_20240105/p.json"),
        ("P2", "C2", "2024-01-01", "2024-01-03", 100.0, "landing/policies/ingestion_20240101/p.json"),
        ("P3", "C3", "2024-01-01", "2024-12-31", 0.0, "landing/policies/ingestion_20240105/p.json"),
        ("P3", "C3", "2024-01-01", "2024-01-02", 50.0, "landing/policies/ingestion_20240101/p.json"),
    ]
    records = spark.createDataFrame(
        made_up, "policy_id string, customer_id string, policy_start_date string, policy_end_date string, sum_insured double, source_file string"
    )
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 12)]
    literal = policy_job.replay_policy_days(spark, records, days, run_folder(spark, "test-replay"))
    assert [r[2:] for r in literal] == [(3, 0), (1, 2), (1, 2), (1, 2)]
    run_days = spark.createDataFrame([(d,) for d in days], "run_date date")
    closed = sorted(tuple(r) for r in policy_job.history_counts(records, run_days).collect())
    assert closed == sorted(tuple(r) for r in literal)


def test_policy_json_folders_load_once(spark):
    import json

    from claimforge.sources.landing import read_dated_policy_load, read_policy_json

    root = run_folder(spark, "test-policy-json").replace("file:", "")
    # Made-up policy records for the test.
    for day, rows in {
        "20240101": [{"policy_id": "P1", "customer_id": "C1", "policy_start_date": "2024-01-01", "policy_end_date": "2024-12-31", "sum_insured": 10.0}],
        "20240102": [{"policy_id": "P1", "customer_id": "C1", "policy_start_date": "2024-01-01", "policy_end_date": "2025-12-31", "sum_insured": 20.0},
                     {"policy_id": "P2", "customer_id": "C2", "policy_start_date": "2023/01/01", "policy_end_date": "2024-06-30", "sum_insured": 5.0}],
    }.items():
        folder = os.path.join(root, "landing", "policies", f"ingestion_{day}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "policies.json"), "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in rows) + "\n")
    store = TableStore(spark, f"{root}/tables")
    records = read_policy_json(spark, f"{root}/landing/policies", root)
    policy_job.run_policy_day(store, records, dt.date(2024, 1, 2))
    policy_job.run_policy_day(store, records, dt.date(2024, 1, 2))
    bronze = store.read_appended(policy_job.BRONZE, policy_job.POLICY_BRONZE_SCHEMA)
    assert bronze.count() == 3
    assert bronze.filter(F.col("policy_start_date").isNull()).count() == 1
    tables = {r.policy_id: (r.policy_status, r.sum_insured) for r in policy_job.policy_tables(store).collect()}
    assert tables == {"P1": ("active", 20.0)}
    dated = read_dated_policy_load(spark, root, dt.datetime(2024, 1, 2, 2, 0, 37))
    assert dated.count() == 2 and {str(r.ingestion_date) for r in dated.collect()} == {"2024-01-02 02:00:00"}
    assert read_dated_policy_load(spark, root, dt.datetime(2024, 1, 3, 2, 0)).count() == 0


def test_a_task_sorts_little_of_a_compressed_table(spark):
    path = f"{run_folder(spark, 'test-small-parts')}/feed"
    spark.range(0, 3_000_000, 1, 1).select(F.rand(1).alias("x")).write.option("parquet.block.size", 4_000_000).parquet(path)  # 24 MB
    prepare_session(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_alert_batches_hold_verdicts_only(spark, area, monkeypatch):
    root, landing = area
    path = "landing/claims/ingestion_20240101/a.csv"
    _write(landing, path, STD, [_row("K1", "2024-01-01", "-1") for _ in range(10)], 1_700_000_001)
    given, start = [], DataStreamWriter.foreachBatch
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", lambda self, run: start(self, lambda df, n: (given.append(df.columns), run(df, n))[1]))
    store = TableStore(spark, f"{root}/tables")
    stateful.reject_alert_stream(spark, store, f"{landing}/landing/claims/*", landing, _listing(spark, [(path, dt.datetime(2024, 1, 1), STD)]))
    assert given == [["source_file", "is_valid", "error_reason"]]
    assert spark.read.parquet(store.path(stateful.REJECT_ALERTS)).count() == 1
