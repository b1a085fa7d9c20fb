"""Per-account activity sessions over the whole log.

Known-type rows with an account and a time, in time order per account; a new
session starts where the gap to the previous row exceeds the silence gap.
Each session reports its first time, its last time plus the gap, and its row
count. This is the batch twin of the streaming session report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.series import DEFAULT_POLICY, LedgerSeries, SplitPolicy, ledger_series, running_count


def activity_sessions(events: DataFrame, gap_minutes: int = 30, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sessions per account separated by more than ``gap_minutes`` of silence.

    Each row compares its time with the previous row of its account: within
    its chunk by a lag, across chunks of a split account by the last time of
    the earlier chunks. Session numbers are a running count of starts, and
    the report is one aggregate per (account, session).
    """
    gap = gap_minutes * 60 * 1_000_000
    series = ledger_series(events, policy)
    dated = LedgerSeries(rows=series.rows.where(F.col("ts").isNotNull()))
    carried = dated.chunk_carry(F.col("ts"), "_carry_ts")
    within = Window.partitionBy("_ak", "_chunk").orderBy("seq")
    previous = F.coalesce(F.lag("ts").over(within), F.col("_carry_ts"))
    flagged = carried.withColumn(
        "_start", F.when(previous.isNull() | (F.unix_micros("ts") - F.unix_micros(previous) > gap), 1).otherwise(0))
    numbered = running_count(LedgerSeries(rows=flagged), "_start", "_session")
    return (numbered.where(F.col("accountId").isNotNull())
            .groupBy("accountId", "_session")
            .agg(F.min("ts").alias("sessionStart"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("events"))
            .select("accountId", "sessionStart",
                    (F.col("_last") + F.make_interval(mins=F.lit(gap_minutes))).alias("sessionEnd"), "events"))
