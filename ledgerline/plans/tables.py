"""Reports over a folder of ledger tables.

Each function takes a session and a folder holding the ledger's Parquet
tables (``ledger_events``, ``event_lines``, ``balance_history``) and returns
the report as a DataFrame. They are thin: the work is in ``operators`` and
``sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    activation, approx, balances, forecast, ingest, overdrafts, quality, risk, segments, sessions, spending, volume,
)
from ledgerline.operators.series import published_series
from ledgerline.sources import events as event_sources
from ledgerline.sources import landed_keys, snapshots


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed event log with ts and date."""
    return event_sources.read_event_log(spark, table_path(folder, "ledger_events"))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed JSON Lines batch: sourceFile, lineNo, line."""
    return spark.read.parquet(table_path(folder, "event_lines")).select("sourceFile", "lineNo", "line")


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files of the whole period: sourceFile, lineNo, line."""
    return spark.read.parquet(table_path(folder, "arrival_lines")).select("sourceFile", "lineNo", "line")


def balance_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published balance table, all versions, with its version column."""
    return spark.read.parquet(table_path(folder, "balance_history"))


def event_volume(spark, folder): return volume.event_volume(log(spark, folder))
def hourly_volume_rollup(spark, folder): return volume.hourly_volume_rollup(log(spark, folder))
def peak_hours(spark, folder): return volume.peak_hours(log(spark, folder))
def traffic_spikes(spark, folder): return volume.traffic_spikes(log(spark, folder))
def daily_active_accounts(spark, folder): return volume.daily_active_accounts(log(spark, folder))
def daily_money_flow(spark, folder): return volume.daily_money_flow(log(spark, folder))
def top_debits_per_day(spark, folder): return volume.top_debits_per_day(log(spark, folder))
def volume_forecast(spark, folder): return forecast.volume_forecast(log(spark, folder))
def activity_sessions(spark, folder): return sessions.activity_sessions(log(spark, folder))

def balance_trends(spark, folder): return balances.balance_trends(log(spark, folder))
def current_balances(spark, folder): return balances.current_balances(log(spark, folder))
def balance_as_of_time(spark, folder): return balances.balance_as_of_time(log(spark, folder))
def monthly_statements(spark, folder): return balances.monthly_statements(log(spark, folder))
def daily_closing_balances(spark, folder): return balances.daily_closing_balances(log(spark, folder))
def balance_extremes(spark, folder): return balances.balance_extremes(log(spark, folder))

def activation_latency(spark, folder): return activation.activation_latency(log(spark, folder))
def account_activation(spark, folder): return activation.account_activation(log(spark, folder))
def first_activity_latency(spark, folder): return activation.first_activity_latency(log(spark, folder))
def activation_rate(spark, folder): return activation.activation_rate(log(spark, folder))
def activation_by_cohort_day(spark, folder): return activation.activation_by_cohort_day(log(spark, folder))

def dlq_error_rate(spark, folder): return quality.dlq_error_rate(log(spark, folder))
def dead_letter_events(spark, folder): return quality.dead_letter_events(log(spark, folder))
def daily_malformed_count(spark, folder): return quality.daily_malformed_count(log(spark, folder))
def suspicious_amounts(spark, folder): return quality.suspicious_amounts(log(spark, folder))
def unparseable_timestamps(spark, folder): return quality.unparseable_timestamps(log(spark, folder))
def event_type_variants(spark, folder): return quality.event_type_variants(log(spark, folder))
def account_id_format(spark, folder): return quality.account_id_format(log(spark, folder))
def replayed_event_ids(spark, folder): return quality.replayed_event_ids(log(spark, folder))
def dedupe_replays(spark, folder): return quality.dedupe_replays(log(spark, folder))
def movements_before_creation(spark, folder): return quality.movements_before_creation(log(spark, folder))
def uncreated_accounts(spark, folder): return quality.uncreated_accounts(log(spark, folder))
def repeated_creations(spark, folder): return quality.repeated_creations(log(spark, folder))
def ingestion_lag_by_day(spark, folder): return quality.ingestion_lag_by_day(log(spark, folder))
def account_activity_summary(spark, folder): return quality.account_activity_summary(log(spark, folder))

def overdraft_analysis(spark, folder): return overdrafts.overdraft_analysis(log(spark, folder))
def first_overdraft(spark, folder): return overdrafts.first_overdraft(log(spark, folder))
def deepest_overdrafts(spark, folder): return overdrafts.deepest_overdrafts(log(spark, folder))
def overdraft_episodes(spark, folder): return overdrafts.overdraft_episodes(log(spark, folder))
def time_in_overdraft(spark, folder): return overdrafts.time_in_overdraft(log(spark, folder))


def weekly_retention(spark, folder): return activation.weekly_retention(log(spark, folder))
def unusual_debits(spark, folder): return spending.unusual_debits(log(spark, folder))
def overdraft_risk(spark, folder): return risk.overdraft_risk(log(spark, folder))
def account_segments(spark, folder): return segments.account_segments(log(spark, folder))
def landed_schema_drift(spark, folder): return landed_keys.landed_schema_drift(arrivals(spark, folder))


def replay_balance_impact(spark, folder):
    events = log(spark, folder)
    return balances.replay_balance_impact(events, event_sources.with_event_time(quality.dedupe_replays(events)))


def statement_corrections(spark, folder):
    return balances.statement_corrections(event_sources.with_event_time(quality.dedupe_replays(log(spark, folder))))


def daily_overdrawn_accounts(spark, folder):
    return overdrafts.daily_overdrawn_accounts(balances.daily_closing_balances(log(spark, folder)))


def approx_activation_latency(spark, folder): return approx.approx_activation_latency(log(spark, folder))
def approx_balance_quantiles(spark, folder): return approx.approx_balance_quantiles(log(spark, folder))
def approx_heavy_accounts(spark, folder): return approx.approx_heavy_accounts(log(spark, folder))
def approx_daily_active_accounts(spark, folder): return volume.approx_daily_active_accounts(log(spark, folder))


def read_event_lines(spark, folder):
    return event_sources.parse_event_lines(lines(spark, folder))


def read_events_ingest_fallback(spark, folder):
    return event_sources.parse_event_lines(lines(spark, folder), fallback_to_ingestion=True)


def read_events_strict(spark, folder):
    return event_sources.parse_event_lines_strict(lines(spark, folder), where=("sourceFile", "lineNo"))


def quarantine_bad_lines(spark, folder):
    _, rejected = event_sources.split_landed_lines(lines(spark, folder))
    return rejected


def landed_file_inventory(spark, folder):
    return ingest.landed_file_inventory(lines(spark, folder))


def balance_snapshot_latest(spark, folder): return snapshots.latest(balance_table(spark, folder))
def balance_snapshot_as_of(spark, folder): return snapshots.as_of(balance_table(spark, folder), 1)
def balance_snapshot_history(spark, folder): return snapshots.history(balance_table(spark, folder))
def snapshot_diff(spark, folder): return snapshots.diff(balance_table(spark, folder), 2, 3)
def snapshot_changed_accounts(spark, folder): return snapshots.changed_accounts(balance_table(spark, folder))


def snapshot_schema_check(spark, folder):
    candidate = balances.balance_trends(log(spark, folder))
    return snapshots.schema_check(balance_table(spark, folder), candidate, spark)


def overdraft_from_snapshot(spark, folder):
    """The overdraft report from the newest version of the published balance table."""
    newest = snapshots.latest(balance_table(spark, folder))
    snapshots.require_schema(snapshots.BALANCE_SCHEMA, newest)
    newest = snapshots.conform_balances(newest)
    return overdrafts.overdraft_from_series(published_series(newest)).orderBy("overdraftStartedAt", "accountId")
