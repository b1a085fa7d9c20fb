"""Folding a new batch of events into published results.

Each function takes what was published before plus the new batch and
recomputes only what the batch touches; the result equals a full
recomputation over the log and the batch together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.events import account_key, dlq_day, is_known, known_type_filter, malformed_reason, report_day
from ledgerline.functions.schema import BALANCE_COLUMNS
from ledgerline.operators.balances import current_balances
from ledgerline.operators.quality import dlq_error_rate
from ledgerline.operators.series import DEFAULT_POLICY, SplitPolicy, ledger_series
from ledgerline.operators.volume import hourly_counts
from ledgerline.session import staged
from ledgerline.sources import snapshots

EVENT_TIME_COLUMNS = ["eventType", "eventId", "occurredAt", "accountId", "initialBalance", "amount",
                      "ingestedAt", "ts", "date"]


def touched_accounts(batch: DataFrame) -> DataFrame:
    """Account keys (null accounts as one) of the batch's known-type rows."""
    return batch.where(known_type_filter()).select(account_key("accountId").alias("_ak")).distinct()


def recomputed_series(log: DataFrame, accounts: DataFrame, policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """The balance series, with ledger position, of the accounts whose keys are in ``accounts``."""
    events = log.withColumn("_ak", account_key("accountId")).join(accounts, "_ak", "left_semi").drop("_ak")
    return ledger_series(events, policy).rows.select(*BALANCE_COLUMNS, "seq")


def update_balances(spark: SparkSession, root: str, log: DataFrame, batch: DataFrame, policy: SplitPolicy = DEFAULT_POLICY,
                    buckets: int = 64) -> int:
    """Fold ``batch`` into the balance table under ``root`` as a new version; return its number.

    ``log`` is the processed event log that the newest version was built from. Only accounts that
    the batch touches are recomputed and written, a late event shifting every later balance of
    its account; the files of all others are left alone and shared (see ``snapshots.write_changes``).
    """
    touched = staged(touched_accounts(batch), "touched-accounts")
    both = log.select(*EVENT_TIME_COLUMNS).unionByName(batch.select(*EVENT_TIME_COLUMNS))
    redone = recomputed_series(both, touched, policy).select(*BALANCE_COLUMNS)
    version = snapshots.next_version(spark, root)
    written = snapshots.write_changes(spark, redone, touched, root, buckets)[0]
    snapshots.move(spark, written, f"{root.rstrip('/')}/{snapshots.VERSION}={version}")
    return version


def upsert_current_balances(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the per-account current-balance table, keyed by accountId.

    Existing accounts are updated (balances add, counts add, the latest time
    wins), new accounts inserted, and none deleted.
    """
    delta = current_balances(batch)
    e, d = existing.alias("e"), delta.alias("d")

    def add(col: str):
        a, b = F.col(f"e.{col}"), F.col(f"d.{col}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    return (e.join(d, "accountId", "full_outer")
            .select("accountId",
                    add("balance").cast("decimal(38,2)").alias("balance"),
                    (F.coalesce(F.col("e.movements"), F.lit(0)) + F.coalesce(F.col("d.movements"), F.lit(0))).alias("movements"),
                    F.greatest(F.col("e.lastActivityAt"), F.col("d.lastActivityAt")).alias("lastActivityAt")))


def touched_days(batch: DataFrame) -> DataFrame:
    """Days a batch changes in the day-partitioned reports (null for undated)."""
    days = batch.select(F.when(is_known("eventType"), F.col("date")).alias("d1"),
                        F.when(malformed_reason().isNotNull(), dlq_day()).alias("d2"))
    return (days.select(F.col("d1").alias("date")).unionByName(days.select(F.col("d2").alias("date")))
            .distinct())


def rewrite_late_days(spark: SparkSession, log: DataFrame, batch: DataFrame,
                      volume_path: str, dlq_path: str) -> DataFrame:
    """Rewrite only the day partitions of the volume and error-rate datasets a batch touches.

    Both datasets are Parquet partitioned by ``date``. The touched days are
    recomputed over the log plus the batch and written with dynamic partition
    overwrite, so every other day's files stay exactly as they were. Returns
    the event-volume dataset as stored afterwards.
    """
    days = touched_days(batch)
    combined = log.select(*EVENT_TIME_COLUMNS).unionByName(batch.select(*EVENT_TIME_COLUMNS))
    # The touched days are bounded by the calendar, not by the data, so they are broadcast.
    on_days = combined.join(F.broadcast(days), combined["date"].eqNullSafe(days["date"]), "left_semi")
    volume = hourly_counts(on_days)
    # A row reaches the error rate of its event day, or of its fallback day
    # when it is malformed; keep the rows whose day is touched.
    rate_rows = (combined.withColumn("_day", report_day())
                 .join(F.broadcast(days.withColumnRenamed("date", "_day")), "_day", "left_semi")
                 .drop("_day"))
    rates = dlq_error_rate(rate_rows)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (volume.repartition("date").write.mode("overwrite").options(**writer_opts)
     .partitionBy("date").parquet(volume_path))
    (rates.repartition("date").write.mode("overwrite").options(**writer_opts)
     .partitionBy("date").parquet(dlq_path))
    return spark.read.parquet(volume_path).select("date", "hour", "eventType", "eventCount")
