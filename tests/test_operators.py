"""Parsing, upsert, freshness and plan-shape checks on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimforge.functions.parsing import parse_amount, parse_date_prefix, parse_timestamp
from claimforge.operators import kpi as kpi_ops
from claimforge.plans import core


@pytest.mark.parametrize(
    "text,value",
    [
        ("1234.50", 1234.5), (" 12.5 ", 12.5), ("-0.00", -0.0), ("0", 0.0), ("1e3", 1000.0),
        ("N/A", None), ("TBD", None), ("$12.00", None), ("1,234.50", None), ("77,00", None), (None, None),
    ],
)
def test_parse_amount(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_amount("s").alias("v")).first().v
    assert got == value
    if value == 0.0 and text == "-0.00":
        assert str(got) == "-0.0"


@pytest.mark.parametrize(
    "text,value",
    [
        ("2024-03-01", dt.date(2024, 3, 1)), ("2024-03-01T10:00:00", dt.date(2024, 3, 1)),
        (" 2024-02-29 ", dt.date(2024, 2, 29)), ("2024-02-31", None), ("2024-13-45", None),
        ("2024/03/01", None), ("01-03-2024", None), ("03/01/2024", None), ("", None),
    ],
)
def test_parse_date(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(parse_date_prefix("s").alias("v")).first().v == value


@pytest.mark.parametrize(
    "text,value",
    [
        ("2024-01-05 12:00:01", dt.datetime(2024, 1, 5, 12, 0, 1)),
        ("2024-01-05T12:00:01.578", dt.datetime(2024, 1, 5, 12, 0, 1, 578000)),
        ("2024-01-05T12:00:01Z", dt.datetime(2024, 1, 5, 12, 0, 1)),
        ("05/01/2024 12:00", None), ("2024-02-30 12:00:01", None), ("2024-01-05 25:00:01", None),
    ],
)
def test_parse_timestamp(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_timestamp("s").alias("v")).first().v
    assert got == value


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


@pytest.mark.parametrize(
    "loaded,status",
    [([dt.datetime(2024, 4, 1, 2)], "fresh"), ([dt.datetime(2024, 4, 2, 2)], "fresh"), ([dt.datetime(2024, 3, 31, 2)], "stale"), ([], "empty")],
)
def test_freshness(spark, loaded, status):
    df = spark.createDataFrame([(t,) for t in loaded], "ingestion_date timestamp")
    assert kpi_ops.freshness(df, dt.date(2024, 4, 1)).first().status == status
    if status != "fresh":
        with pytest.raises(kpi_ops.StalePolicyData):
            kpi_ops.require_fresh(df, dt.date(2024, 4, 1))


def test_flagship_plan_stays_in_the_jvm(spark, sf_small):
    plan = core.flagship_daily_fraud_kpis(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf_small):
    plan = core.dedup_customer_day(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_components_of_chains_hubs_and_loops(spark):
    """A chain of 200, a hub with 50 repeated edges, a node linked only to itself, and NULL ends."""
    from claimforge.operators.graph import connected_components

    chain = [(i + 1, i) for i in range(1, 200)]
    hub = [(1000 + i, 900) for i in range(50)] * 2
    edges = spark.createDataFrame([*chain, *hub, (5000, 5000), (None, 7), (8, None)], "src long, dst long")
    found = sorted((r.node, r.component) for r in connected_components(edges, max_rounds=20).collect())
    assert found == [(i, 1) for i in range(1, 201)] + [(900, 900)] + [(1000 + i, 900) for i in range(50)] + [(5000, 5000)]


@pytest.mark.parametrize("master, allowed", [("local[8]", True), ("local", True), ("yarn", False), ("local-cluster[3,2,1024]", False)])
def test_only_local_sessions_make_their_own_checkpoint_folder(master, allowed):
    from types import SimpleNamespace
    from unittest.mock import MagicMock

    from claimforge.session import checkpoint_root

    settings = {"spark.master": master}
    context = MagicMock(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=settings.get, set=settings.__setitem__), sparkContext=context)
    if allowed:
        assert checkpoint_root(session) == settings["spark.checkpoint.dir"]
    else:
        with pytest.raises(RuntimeError):
            checkpoint_root(session)
