"""Overdraft reports over the per-account ledger series.

Two anchors share one set of column names, and each function says which it
uses:

* ``overdraft_analysis`` anchors on the **deepest** balance: overdraftStartedAt
  is the time of the lowest balance (earliest in ledger order among equals),
  lastPositiveAt the latest non-negative moment strictly before it, and
  recovered means the latest balance is non-negative.
* ``first_overdraft`` anchors on the **first** negative balance in ledger
  order, with recovered meaning any later non-negative balance.

Per-account aggregates group by the internal account key, which the series
rows are already sorted by, so the sort-based aggregation of struct values
needs no extra sort. All per-account results are map-side combined
aggregates over one pass of the ledger series; look-backs run as windows
within each (account, chunk) and are continued across the chunks of a split
account, so a heavy account is spread over many tasks and the series is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import hours_between, rounded_hours_between
from ledgerline.operators.series import (
    DEFAULT_POLICY, LedgerSeries, SplitPolicy, ledger_series, running_count,
)

REPORT_COLUMNS = ["accountId", "lastPositiveAt", "overdraftStartedAt", "maxOverdraftDepth",
                  "hoursInOverdraft", "latestBalance", "recovered"]


def _latest_balance():
    """Balance of the last dated row in ledger order."""
    return F.max_by(F.col("runningBalance"), F.when(F.col("ts").isNotNull(), F.col("seq")))


def overdraft_from_series(series: LedgerSeries) -> DataFrame:
    """The deepest-balance overdraft report from a computed ledger series.

    Each row learns the latest time with a non-negative balance strictly
    before its own time. The deepest row carries that value, so the whole
    report is one aggregate per account.
    """
    rb = F.col("runningBalance")
    rows = series.with_latest_before(rb >= 0, "_lastPositive")
    deepest = (rows.where(F.col("accountId").isNotNull())
               .groupBy("_ak")
               .agg(F.any_value("accountId").alias("accountId"),
                    F.min_by(F.struct(rb.alias("depth"), F.col("ts").alias("at"),
                                      F.col("_lastPositive").alias("lp")),
                             F.when(rb < 0, F.struct(rb, F.col("seq")))).alias("_deep"),
                    _latest_balance().alias("latestBalance")))
    return (deepest.where(F.col("_deep.lp").isNotNull())
            .select("accountId", F.col("_deep.lp").alias("lastPositiveAt"),
                    F.col("_deep.at").alias("overdraftStartedAt"),
                    F.col("_deep.depth").cast("decimal(30,2)").alias("maxOverdraftDepth"),
                    rounded_hours_between(F.col("_deep.lp"), F.col("_deep.at")).alias("hoursInOverdraft"),
                    "latestBalance",
                    (F.col("latestBalance") >= 0).alias("recovered")))


def overdraft_analysis(events: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per overdrawn account, anchored on the deepest balance (see module doc).

    Accounts without an earlier non-negative moment are left out. Sorted by
    overdraftStartedAt, then accountId.
    """
    return overdraft_from_series(ledger_series(events, policy)).orderBy("overdraftStartedAt", "accountId")


def first_overdraft(events: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per overdrawn account, anchored on the first negative balance in ledger order.

    lastPositiveAt is the last non-negative row before it (even at the same
    instant), null if none; depth is the overall minimum; recovered is true
    when any later row is non-negative.

    Rows before the first negative one are non-negative or (only at the
    start) null, so the row just before it decides lastPositiveAt: each row
    looks one row back within its chunk, or at the last row of the earlier
    chunks of a split account.
    """
    series = ledger_series(events, policy)
    rb = F.col("runningBalance")
    seq = F.col("seq")
    carried = series.chunk_carry(F.struct(F.col("ts").alias("ts"), rb.alias("rb")), "_carry")
    within = Window.partitionBy("_ak", "_chunk").orderBy("seq")
    previous = F.coalesce(F.lag(F.struct(F.col("ts").alias("ts"), rb.alias("rb"))).over(within), F.col("_carry"))
    per = (carried.where(F.col("accountId").isNotNull())
           .withColumn("_prev", previous)
           .groupBy("_ak")
           .agg(F.any_value("accountId").alias("accountId"),
                F.min_by(F.struct(F.col("ts").alias("at"), seq.alias("s"),
                                  F.when(F.col("_prev.rb") >= 0, F.col("_prev.ts")).alias("lp")),
                         F.when(rb < 0, seq)).alias("_first"),
                F.min(rb).alias("maxOverdraftDepth"),
                F.max(F.when(rb >= 0, seq)).alias("_lastNonNeg"),
                _latest_balance().alias("latestBalance"))
           .where(F.col("_first").isNotNull()))
    return (per.select("accountId", F.col("_first.lp").alias("lastPositiveAt"),
                       F.col("_first.at").alias("overdraftStartedAt"),
                       F.col("maxOverdraftDepth").cast("decimal(30,2)").alias("maxOverdraftDepth"),
                       rounded_hours_between(F.col("_first.lp"), F.col("_first.at")).alias("hoursInOverdraft"),
                       "latestBalance",
                       F.coalesce(F.col("_lastNonNeg") > F.col("_first.s"), F.lit(False)).alias("recovered"))
            .orderBy("overdraftStartedAt", "accountId"))


def deepest_overdrafts(events: DataFrame, k: int = 20, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """The k accounts of the overdraft report with the deepest overdraft."""
    report = overdraft_from_series(ledger_series(events, policy))
    order = [F.asc("maxOverdraftDepth"), F.asc("accountId")]
    top = report.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "accountId", "maxOverdraftDepth", "overdraftStartedAt", "latestBalance", "recovered")


EPISODE_COLUMNS = ["accountId", "episodeNo", "startedAt", "endedAt", "deepestBalance", "movements",
                   "hoursOverdrawn"]


def overdraft_episodes(events: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every maximal run of consecutive negative balances of an account (see _episodes)."""
    return _episodes(events, policy).select(*EPISODE_COLUMNS)


def _episodes(events: DataFrame, policy: SplitPolicy) -> DataFrame:
    """Every maximal run of consecutive negative balances of an account.

    Episodes are numbered from 1 in ledger order. startedAt is the run's first
    row's time; endedAt the time of the row right after the run (null when the
    run reaches the account's last row); hoursOverdrawn is unrounded.

    Each row learns whether the previous row was negative from a lag within
    its chunk, or from the last row of the earlier chunks of a split account.
    The episode a row belongs to is the running count of run starts, so every
    row of a run and the first row after it share one episode number, and the
    report is one aggregate per (account, episode).
    """
    series = ledger_series(events, policy)
    neg = F.coalesce(F.col("runningBalance") < 0, F.lit(False))
    carried = series.chunk_carry(neg, "_carry_neg")
    within = Window.partitionBy("_ak", "_chunk").orderBy("seq")
    prev_neg = F.coalesce(F.lag(neg).over(within), F.col("_carry_neg"), F.lit(False))
    flagged = (carried.where(F.col("accountId").isNotNull())
               .withColumn("_neg", neg)
               .withColumn("_start", (F.col("_neg") & ~prev_neg).cast("int")))
    starts = LedgerSeries(rows=flagged)
    numbered = running_count(starts, "_start", "episodeNo")
    in_run = F.col("_neg")
    per = (numbered.where(F.col("episodeNo") > 0)
           .groupBy("accountId", "episodeNo")
           .agg(F.min_by(F.col("ts"), F.when(in_run, F.col("seq"))).alias("startedAt"),
                F.min_by(F.col("ts"), F.when(~in_run, F.col("seq"))).alias("endedAt"),
                F.max(F.when(~in_run, 1)).alias("_closed"),
                F.min(F.when(in_run, F.col("runningBalance"))).alias("deepestBalance"),
                F.count(F.when(in_run, 1)).alias("movements")))
    return per.select("accountId", F.col("episodeNo").cast("int"), "startedAt", "endedAt",
                      F.col("deepestBalance").cast("decimal(30,2)"), "movements",
                      hours_between("startedAt", "endedAt").alias("hoursOverdrawn"),
                      F.col("_closed").isNotNull().alias("_closed"))


def time_in_overdraft(events: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per account: number of overdraft episodes, total hours overdrawn, still overdrawn."""
    eps = _episodes(events, policy)
    return eps.groupBy("accountId").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.coalesce(F.sum("hoursOverdrawn"), F.lit(0.0)).cast("double").alias("totalHours"),
        (~F.max_by("_closed", "episodeNo")).alias("stillOverdrawn"))


def daily_overdrawn_accounts(closing: DataFrame) -> DataFrame:
    """Per day: accounts that closed the day overdrawn, as a count and a share.

    Takes the daily closing balances (see ``daily_closing_balances``).
    """
    from ledgerline.functions.events import percentage

    cb = F.col("closingBalance")
    per = closing.groupBy("date").agg(
        F.count(cb).alias("accounts"),
        F.count(F.when(cb < 0, 1)).alias("overdrawn"),
        F.coalesce(F.sum(F.when(cb < 0, cb)), F.lit(0)).cast("decimal(38,2)").alias("totalNegative"))
    return per.select("date", "accounts", "overdrawn",
                      percentage(F.col("overdrawn"), F.col("accounts")).alias("overdrawnPct"),
                      "totalNegative")
