"""Keeping the five published reports in step with landed files: apply new ones, withdraw faulty ones.

The events of applied files are kept under ``<root>/_state/landed-events`` and change places in
the same switch as the reports. That makes the table the list of applied files as well: a run that
is stopped and started again neither misses a file nor counts it twice. Only what the files touch
is rebuilt: their days, their accounts, and the two reports that are about all accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.events import account_key, report_day
from ledgerline.functions.schema import BALANCE_COLUMNS, EVENT_SCHEMA
from ledgerline.operators.activation import activation_latency
from ledgerline.operators.quality import dlq_error_rate
from ledgerline.operators.series import DEFAULT_POLICY, SplitPolicy
from ledgerline.operators.volume import hourly_counts
from ledgerline.plans.incremental import recomputed_series, touched_accounts
from ledgerline.plans.reports import DATASETS, publish_overdrafts, read_dataset
from ledgerline.session import staged
from ledgerline.sources import snapshots
from ledgerline.sources.datasets import finish_switch, partition_moves, switch
from ledgerline.sources.events import parse_event_lines, with_event_time

EVENTS, WITHDRAWN = "_state/landed-events", "_state/withdrawn-files"
CHANGES = "dataset string, rowsBefore long, rowsAfter long, rowsAdded long, rowsRemoved long"
VOLUME_KEY = ["date", "hour", "eventType"]


def _batches(spark: SparkSession, root: str, place: str, schema: str) -> DataFrame:
    """The rows of all batches at a place of the state, none if there are no batches yet."""
    folders = [f"{root}/{place}/{name}" for name in snapshots.subfolders(spark, f"{root}/{place}")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The events of all applied files that were not withdrawn, each with ``sourceFile`` and ``lineNo``."""
    schema = "sourceFile string, lineNo long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA)
    kept = _batches(spark, root, EVENTS, schema).join(_batches(spark, root, WITHDRAWN, "sourceFile string"), "sourceFile", "left_anti")
    return with_event_time(kept)


def update_all_reports(spark: SparkSession, log: DataFrame, lines: DataFrame, output_root: str,
                       policy: SplitPolicy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """Apply newly landed files to the reports published from ``log``; they then equal a full rebuild.

    ``lines`` has ``sourceFile``, ``lineNo`` and ``line``. Lines of files that were applied or withdrawn
    before are passed over, so files can come in any split and order, and again. Returns one row per dataset
    with its row counts before and after, and the rows added and removed between the two.
    """
    root = output_root.rstrip("/")
    finish_switch(spark, root)
    known = _batches(spark, root, EVENTS, "sourceFile string").unionByName(_batches(spark, root, WITHDRAWN, "sourceFile string"))
    fresh = lines.join(known.distinct(), "sourceFile", "left_anti")
    parsed = parse_event_lines(fresh, keep=("sourceFile", "lineNo")).drop("ts", "date")
    written = f"{snapshots.hidden_path(root)}/landed-events"
    parsed.write.parquet(written)
    batch = with_event_time(spark.read.schema(parsed.schema).parquet(written))
    applied = landed_events(spark, root)
    number = len(snapshots.subfolders(spark, f"{root}/{EVENTS}"))
    return _rebuild(spark, root, _union(log, applied, batch), batch, 1, [(written, f"{EVENTS}/batch={number}")], policy, buckets)


def withdraw_landed_files(spark: SparkSession, log: DataFrame, files: list[str], output_root: str,
                          policy: SplitPolicy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """Take the events of applied files out of the reports again, as if the files had never arrived.

    The files are remembered as withdrawn, so no later run applies them. Files that were never
    applied, or are withdrawn already, change nothing. Returns what ``update_all_reports`` does.
    """
    root = output_root.rstrip("/")
    finish_switch(spark, root)
    applied = landed_events(spark, root)
    gone = spark.createDataFrame([(name,) for name in dict.fromkeys(files)], "sourceFile string")
    written = f"{snapshots.hidden_path(root)}/withdrawn-files"
    gone.write.parquet(written)
    removed = staged(applied.join(F.broadcast(gone), "sourceFile"), "withdrawn-events")
    rest = applied.join(F.broadcast(gone), "sourceFile", "left_anti")
    number = len(snapshots.subfolders(spark, f"{root}/{WITHDRAWN}"))
    return _rebuild(spark, root, _union(log, rest), removed, -1, [(written, f"{WITHDRAWN}/batch={number}")], policy, buckets)


def _union(log: DataFrame, *more: DataFrame) -> DataFrame:
    columns = [*EVENT_SCHEMA.fieldNames(), "ts", "date"]
    out = log.select(*columns)
    for part in more:
        out = out.unionByName(part.select(*columns))
    return out


def _rebuild(spark: SparkSession, root: str, after: DataFrame, changed: DataFrame, sign: int,
             state: list[tuple[str, str]], policy: SplitPolicy, buckets: int) -> DataFrame:
    """Bring the reports to ``after``, the whole log, which ``changed`` rows were added to or taken from.

    Everything is written beside the datasets and compared with them; one switch then moves it in.
    """
    before = {name: read_dataset(spark, root, name) for name in DATASETS}
    if changed.isEmpty():
        switch(spark, root, state)
        rows = [(name, n := before[name].count(), n, 0, 0) for name in DATASETS if name != "account-activation"]
        return spark.createDataFrame([*rows, ("account-activation", 1, 1, 1, 1)], CHANGES)
    hidden = snapshots.hidden_path(root)
    new = {name: f"{hidden}/{name}" for name in DATASETS}
    changes, moves = [], list(state)

    def note(name: str, old: DataFrame, now: DataFrame) -> None:
        added, removed = count_changes(old, now)
        total = before[name].count()
        changes.append((name, total, total + added - removed, added, removed))

    # Hourly counts add up, so the log itself isn't needed for them.
    steps = hourly_counts(changed)
    days = steps.select(F.col("date").alias("_day")).distinct()
    old = before["event-volume"].select(*VOLUME_KEY, "eventCount").join(F.broadcast(days), F.col("date").eqNullSafe(F.col("_day")), "left_semi")
    now = (old.unionByName(steps.withColumn("eventCount", sign * F.col("eventCount")))
           .groupBy(*VOLUME_KEY).agg(F.sum("eventCount").alias("eventCount")).where("eventCount != 0"))
    now.write.partitionBy("date").parquet(new["event-volume"])
    note("event-volume", old, _stored_like(spark, new["event-volume"], old))
    moves += _replaced_days(spark, new["event-volume"], "event-volume", old)

    days = changed.select(report_day().alias("date")).where("date is not null").distinct()
    columns = before["dlq-error-rate"].columns
    old = before["dlq-error-rate"].join(F.broadcast(days), "date", "left_semi").select(*columns)
    rows = after.withColumn("_day", report_day()).join(F.broadcast(days.withColumnRenamed("date", "_day")), "_day", "left_semi")
    dlq_error_rate(rows).write.partitionBy("date").parquet(new["dlq-error-rate"])
    note("dlq-error-rate", old, _stored_like(spark, new["dlq-error-rate"], old))
    moves += _replaced_days(spark, new["dlq-error-rate"], "dlq-error-rate", old)

    accounts = staged(touched_accounts(changed), "touched-accounts")
    table = f"{root}/balance-trends"
    folders = snapshots.write_changes(spark, recomputed_series(after, accounts, policy), accounts, table, buckets)
    of_accounts = lambda rows: (rows.withColumn("_ak", account_key("accountId")).join(accounts, "_ak", "left_semi")
                                .select(*BALANCE_COLUMNS))
    note("balance-trends", of_accounts(before["balance-trends"]), of_accounts(snapshots.read_folders(spark, folders[:1])))
    moves.append((folders[0], f"balance-trends/{snapshots.VERSION}={snapshots.next_version(spark, table)}"))

    activation_latency(after).coalesce(1).write.parquet(new["account-activation"])
    changes.append(("account-activation", 1, 1, 1, 1))
    publish_overdrafts(spark, folders, new["overdraft-analysis"], policy)
    note("overdraft-analysis", before["overdraft-analysis"], spark.read.parquet(new["overdraft-analysis"]))
    moves += [(new[name], name) for name in ("account-activation", "overdraft-analysis")]
    switch(spark, root, moves)
    return spark.createDataFrame(changes, CHANGES)


def _stored_like(spark: SparkSession, path: str, old: DataFrame) -> DataFrame:
    return spark.read.schema(old.schema).parquet(path).select(*old.columns)


def _replaced_days(spark: SparkSession, written: str, name: str, old: DataFrame) -> list[tuple[str | None, str]]:
    """Moves for the days that were written anew, and for those of ``old`` that have no rows any more."""
    moves = partition_moves(spark, written, name)
    there = {place for _, place in moves}
    null_day = "__HIVE_DEFAULT_PARTITION__"
    past = [f"{name}/date={row[0] or null_day}" for row in old.select("date").distinct().collect()]  # at most one a day
    return moves + [(None, place) for place in past if place not in there]


def count_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows added and removed from ``old`` to ``new``, compared as multisets with nulls equal."""
    both = old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)))
    copies = both.groupBy(*old.columns).agg(F.sum("_copies").alias("_copies"))
    added, removed = copies.agg(F.sum(F.greatest("_copies", F.lit(0))), F.sum(F.greatest(-F.col("_copies"), F.lit(0)))).first()
    return added or 0, removed or 0
