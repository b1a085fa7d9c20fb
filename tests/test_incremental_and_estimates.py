"""Incremental updates equal full recomputation; estimates stay within their bounds."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx, volume
from ledgerline.plans import incremental, tables
from ledgerline.sources.events import parse_event_lines
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return tables.log(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def batch(spark, data_dir):
    return parse_event_lines(tables.lines(spark, str(data_dir / "sf0.01")))


def test_rewrite_late_days_equals_full_recompute(spark, log, batch, scratch):
    volume_path, dlq_path = f"{scratch}/volume", f"{scratch}/dlq"
    volume.hourly_counts(log).write.partitionBy("date").parquet(volume_path)
    from ledgerline.operators.quality import dlq_error_rate
    dlq_error_rate(log).write.partitionBy("date").parquet(dlq_path)
    result = incremental.rewrite_late_days(spark, log, batch, volume_path, dlq_path)
    both = log.unionByName(batch)
    assert_same_rows(result.collect(), volume.hourly_counts(both).collect())
    stored = spark.read.parquet(dlq_path).select("date", "totalEvents", "dlqEvents", "errorRatePct")
    assert_same_rows(stored.collect(), dlq_error_rate(both).collect())


def _within(estimate, exact, bound):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= bound * abs(exact)


def test_daily_active_estimate_within_five_percent(log):
    exact = {r.date: r.activeAccounts for r in volume.daily_active_accounts(log).collect()}
    estimate = {r.date: r.activeAccountsEstimate for r in volume.approx_daily_active_accounts(log).collect()}
    assert exact.keys() == estimate.keys()
    assert all(_within(estimate[d], exact[d], 0.05) for d in exact)


def test_heavy_accounts(log):
    known = log.where(F.col("eventType").isin("AccountCreated", "AccountDebited", "AccountCredited")
                      & F.col("accountId").isNotNull())
    n = known.count()
    counts = {r.accountId: r["count"] for r in known.groupBy("accountId").count().collect()}
    got = {r.accountId: r.estimatedRows for r in approx.approx_heavy_accounts(log).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.009 * n and _within(v, counts[a], 0.01) for a, v in got.items())
