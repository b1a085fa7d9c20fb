"""Physical plans keep the properties the reports rely on at scale."""

import re
from decimal import Decimal

import pytest

from ledgerline.functions.schema import EVENT_SCHEMA
from ledgerline.operators.series import SplitPolicy, ledger_series
from ledgerline.plans import tables
from ledgerline.sources.events import with_event_time

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_REPORTS = ["event_volume", "balance_trends", "activation_latency", "dlq_error_rate", "overdraft_analysis",
                 "first_overdraft", "overdraft_episodes", "current_balances", "daily_closing_balances",
                 "dedupe_replays", "read_event_lines", "approx_balance_quantiles", "top_debits_per_day"]


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_batch_plans(spark, folder, name):
    plan = final_plan(getattr(tables, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_known_type_filter_and_column_pruning_reach_the_scan(spark, folder):
    plan = final_plan(tables.event_volume(spark, folder))
    assert "PushedFilters: [In(eventType" in plan
    assert re.search(r"ReadSchema: struct<eventType:string,occurredAt:string>", plan)


@pytest.mark.parametrize("name", ["dlq_error_rate", "event_volume", "current_balances", "daily_money_flow"])
def test_single_scan_single_aggregate(spark, folder, name):
    plan = final_plan(getattr(tables, name)(spark, folder))
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_top_k_limits_before_the_shuffle(spark, folder):
    plan = final_plan(tables.top_debits_per_day(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_series_reads_the_log_once_and_cuts_any_crowd(spark, folder):
    """A made-up log in which one account has most rows, all of one second or undated."""
    day = "2025-10-01T00:00:00Z"
    rows = [("AccountCredited", f"e{i:05}", day if i % 2 else None, "busy", None, Decimal(1), None) for i in range(6000)]
    rows += [("AccountCredited", f"f{i:05}", day, f"a{i}", None, Decimal(1), None) for i in range(500)]
    events = with_event_time(spark.createDataFrame(rows, EVENT_SCHEMA))
    chunks = ledger_series(events, SplitPolicy(chunk_rows=100)).rows.groupBy("_ak", "_chunk").count()
    assert 30 < chunks.count() - 500 < 130 and chunks.agg({"count": "max"}).first()[0] < 1000
    bounded = ledger_series(events, SplitPolicy(chunk_rows=1, chunks=10)).rows
    assert bounded.select("_ak", "_chunk").distinct().count() < 550
    assert "ledger_events" not in final_plan(tables.balance_trends(spark, folder))
