"""The batch entry point: read the event log once and publish the five reports.

Each report is published as its own dataset ``<root>/<dataset>``, which holds
exactly its latest content, so a plain Parquet read of it is right. Only
balance-trends keeps its versions (``<root>/balance-trends/version=N``). All five
change places in one switch: a run stopped at any point leaves the old set or the
new one, whole, to whoever reads through ``read_dataset`` or runs a job next.

The five reports:

* event-volume: known-type events per UTC day, hour and type (by date)
* balance-trends: the balance series, kept with its ledger position
* account-activation: activation latency percentiles (one row)
* dlq-error-rate: malformed events as a share of known ones per day (by date)
* overdraft-analysis: built from the balance series as published
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.schema import BALANCE_COLUMNS
from ledgerline.operators.activation import activation_latency
from ledgerline.operators.overdrafts import overdraft_from_series
from ledgerline.operators.quality import dlq_error_rate
from ledgerline.operators.series import DEFAULT_POLICY, SplitPolicy, ledger_series, published_series
from ledgerline.operators.volume import hourly_counts
from ledgerline.session import staged
from ledgerline.sources import snapshots
from ledgerline.sources.datasets import finish_switch, switch
from ledgerline.sources.events import read_event_files, read_event_log

DATASETS = ("event-volume", "balance-trends", "account-activation", "dlq-error-rate", "overdraft-analysis")
POSITION = T.StructField("seq", T.LongType())  # stored with the balance series


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest content of one published dataset under ``root``."""
    root = root.rstrip("/")
    finish_switch(spark, root)
    if name != "balance-trends":
        return spark.read.parquet(f"{root}/{name}")
    versions = snapshots.list_versions(spark, f"{root}/{name}")
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}/{name}")
    return snapshots.read_folders(spark, snapshots.version_folders(spark, f"{root}/{name}", versions[-1]), (POSITION,))


def publish_reports(spark: SparkSession, events: DataFrame, output_root: str,
                    policy: SplitPolicy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """Build the five reports from parsed events and publish them together under ``output_root``.

    The events are read once, into a narrow table in the shared scratch folder
    that every report then reads column by column. Returns one row per dataset
    with its row count.
    """
    root = output_root.rstrip("/")
    finish_switch(spark, root)
    log = staged(events.select("eventType", "eventId", "accountId", "initialBalance", "amount", "ingestedAt", "ts", "date"), "event-log")
    hidden = snapshots.hidden_path(root)
    written = {name: f"{hidden}/{name}" for name in DATASETS}
    hourly_counts(log).write.partitionBy("date").parquet(written["event-volume"])
    activation_latency(log).coalesce(1).write.parquet(written["account-activation"])
    dlq_error_rate(log).write.partitionBy("date").parquet(written["dlq-error-rate"])
    series = ledger_series(log, policy, stored=True).rows.select(*BALANCE_COLUMNS, "seq")
    trends = snapshots.write_version(spark, series, root, buckets, extra_columns=("seq",))
    publish_overdrafts(spark, [trends], written["overdraft-analysis"], policy)
    version = f"balance-trends/{snapshots.VERSION}={snapshots.next_version(spark, f'{root}/balance-trends')}"
    switch(spark, root, [(trends, version), *((path, name) for name, path in written.items() if name != "balance-trends")])
    counts = None
    for name in DATASETS:
        one = read_dataset(spark, root, name).select(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts.select("dataset", F.col("rows").cast("long"))


def publish_overdrafts(spark: SparkSession, folders: list[str], path: str, policy: SplitPolicy = DEFAULT_POLICY) -> None:
    """Write the overdraft report of the balance version that lies in ``folders``."""
    series = published_series(snapshots.read_folders(spark, folders, (POSITION,)), policy)
    overdraft_from_series(series).write.parquet(path)


def run_all_reports(spark: SparkSession, input_path: str, output_root: str,
                    policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Read a Parquet event log and publish the five reports."""
    return publish_reports(spark, read_event_log(spark, input_path), output_root, policy)


def run_all_from_landed_files(spark: SparkSession, input_path: str | list[str], output_root: str,
                              policy: SplitPolicy = DEFAULT_POLICY) -> DataFrame:
    """Read landed JSON Lines files (file, folder or glob) and publish the five reports."""
    return publish_reports(spark, read_event_files(spark, input_path), output_root, policy)
