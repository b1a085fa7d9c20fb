"""Overdraft alerts in the order in which landed files arrive, with balances that outlast any stop.

Balances advance line by line: file after file, then by line number. Event time plays no part. Each run
adds what its files did to every account, its alerts and the names of its files, all in one switch under
``root``. A run that is stopped and repeated therefore raises each alert exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.events import account_key, known_type_filter, signed_delta
from ledgerline.operators.series import DEFAULT_POLICY, SplitPolicy, chunk_accounts, running_totals
from ledgerline.session import staged
from ledgerline.sources import snapshots
from ledgerline.sources.datasets import finish_switch, switch
from ledgerline.sources.events import parse_event_lines

ALERTS = "sourceFile string, lineNo long, accountId string, eventId string, ts timestamp, balance decimal(38,2)"
BALANCES, FILES = "accountId string, change decimal(38,2)", "sourceFile string"


def _state(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    folders = [f"{root}/{name}/{batch}" for batch in snapshots.subfolders(spark, f"{root}/{name}")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far."""
    finish_switch(spark, root)
    return _state(spark, root, "alerts", ALERTS)


def apply_arrivals(lines: DataFrame, root: str, policy: SplitPolicy = DEFAULT_POLICY) -> None:
    """Advance all balances by the newly arrived files in ``lines`` and keep the alerts that this raises.

    ``lines`` has ``sourceFile``, ``lineNo`` and ``line``; files that were applied before are passed
    over. An alert is a line after which its account's balance is below zero and just before which it
    was not. Accounts start at zero; lines without an account or of an unknown type don't count.
    A busy account's lines are cut into ranges, so they need not fit one task.
    """
    spark = lines.sparkSession
    finish_switch(spark, root)
    fresh = lines.join(_state(spark, root, "files", FILES).distinct(), "sourceFile", "left_anti")
    rows = (parse_event_lines(fresh, keep=("sourceFile", "lineNo")).where(known_type_filter() & F.col("accountId").isNotNull())
            .select("sourceFile", "lineNo", "accountId", "eventId", "ts", F.coalesce(signed_delta(), F.lit(0)).cast("decimal(20,2)").alias("delta")))
    moves = staged(rows, "arrived-moves")
    chunked = chunk_accounts(moves, F.struct("sourceFile", "lineNo"), policy)
    series = running_totals(chunked, [F.col("sourceFile"), F.col("lineNo")], sums=("delta",)).rows
    past = (_state(spark, root, "balances", BALANCES).groupBy("accountId").agg(F.sum("change").alias("past"))
            .select(account_key("accountId").alias("_ak"), "past"))
    balance = (F.coalesce("past", F.lit(0)) + F.col("_run_delta")).cast("decimal(38,2)")
    raised = (series.join(past, "_ak", "left").withColumn("balance", balance)
              .where((F.col("balance") < 0) & (F.col("balance") - F.col("delta") >= 0)))

    batch = f"batch={len(snapshots.subfolders(spark, f'{root}/files')):06}"
    hidden = snapshots.hidden_path(root)
    raised.select("sourceFile", "lineNo", "accountId", "eventId", "ts", "balance").write.parquet(f"{hidden}/alerts")
    moves.groupBy("accountId").agg(F.sum("delta").cast("decimal(38,2)").alias("change")).write.parquet(f"{hidden}/balances")
    fresh.select("sourceFile").distinct().write.parquet(f"{hidden}/files")
    switch(spark, root, [(f"{hidden}/{name}", f"{name}/{batch}") for name in ("alerts", "balances", "files")])


def start_arrival_alerts(lines: DataFrame, root: str, checkpoint: str, policy: SplitPolicy = DEFAULT_POLICY,
                         available_now: bool = True) -> StreamingQuery:
    """Run ``apply_arrivals`` on a stream of landed lines, micro-batch after micro-batch.

    Files that arrive one after another have to reach the stream in that order; how many of
    them share a micro-batch makes no difference.
    """
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: apply_arrivals(batch, root, policy)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
