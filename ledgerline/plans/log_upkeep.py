"""Upkeep of a stored event log: admitting repaired dead letters, and closing the books up to a date.

Both change two datasets under one root in one switch, so no event is ever in both of them or in neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.events import ACCOUNT_CREATED, ACCOUNT_DEBITED, account_key, is_known
from ledgerline.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA
from ledgerline.functions.time import parse_instant
from ledgerline.operators.quality import likely_type
from ledgerline.sources import snapshots
from ledgerline.sources.datasets import finish_switch, switch
from ledgerline.sources.events import with_event_time

LOG, DEAD_LETTERS, ARCHIVE = "event-log", "dead-letters", "archive"
WIDE = {"initialBalance": "decimal(38,2)"}  # a carried balance can be wider than an opening balance


def repair_dead_letters(malformed: DataFrame) -> DataFrame:
    """Each malformed row as it can be repaired, with its ``outcome``.

    A misspelt type becomes the known one it stands for, and an event without a usable time takes that of its ingestion.
    The outcome is the first fault that is left, of ``unknown_type``, ``no_account`` and ``no_time``, else ``admitted``.
    Money is left as it is. ``occurredAt`` follows the repaired time.
    """
    own, later = parse_instant("occurredAt"), parse_instant("ingestedAt")
    fixed = malformed.select(
        F.when(is_known("eventType"), F.col("eventType")).otherwise(F.coalesce(likely_type(), "eventType")).alias("eventType"),
        "eventId", F.when(own.isNull() & later.isNotNull(), F.col("ingestedAt")).otherwise(F.col("occurredAt")).alias("occurredAt"),
        "accountId", "initialBalance", "amount", "ingestedAt", F.coalesce(own, later).alias("ts"))
    outcome = (F.when(~is_known("eventType"), F.lit("unknown_type")).when(F.col("accountId").isNull(), F.lit("no_account"))
               .when(F.col("ts").isNull(), F.lit("no_time")).otherwise(F.lit("admitted")))
    return fixed.withColumn("outcome", outcome)


def reprocess_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Repair the dead letters under ``root``, move the good ones to the event log, and keep the rest.

    The datasets are ``<root>/event-log``, in ``batch=N`` folders, and ``<root>/dead-letters``, where the
    rest stays with its outcome. An event leaves the one and joins the other in the same step, so running
    again admits nothing twice. Returns all rows that were tried, repaired, with their outcomes, as stored.
    """
    finish_switch(spark, root)
    letters = spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/{DEAD_LETTERS}")
    hidden = snapshots.hidden_path(root)
    tried = repair_dead_letters(letters)
    tried.where("outcome = 'admitted'").select(*EVENT_COLUMNS).write.parquet(f"{hidden}/admitted")
    tried.where("outcome != 'admitted'").select(*EVENT_COLUMNS, "outcome").write.parquet(f"{hidden}/rest")
    batch = f"{LOG}/batch={len(snapshots.subfolders(spark, f'{root}/{LOG}'))}"
    switch(spark, root, [(f"{hidden}/admitted", batch), (f"{hidden}/rest", DEAD_LETTERS)])
    admitted = spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/{batch}").withColumn("outcome", F.lit("admitted"))
    both = admitted.unionByName(spark.read.parquet(f"{root}/{DEAD_LETTERS}"))
    return with_event_time(both, fallback_to_ingestion=True).select("eventType", "eventId", "accountId", "initialBalance", "amount", "ts", "outcome")


def close_period(spark: SparkSession, root: str, closing: str) -> DataFrame:
    """Archive the movements before ``closing``, an ISO-8601 instant, and go on with each account's carried balance.

    The log ``<root>/event-log`` keeps all rows at or after ``closing`` and those of unknown types. For every
    account with a balance before it, one creation dated a microsecond earlier carries that balance, so running
    balances stay what they were. The archived rows go unchanged to ``<root>/archive/batch=N``. Returns the
    new log. Closing it again at the same date archives the carried rows and carries them anew: same log.
    """
    finish_switch(spark, root)
    columns = [F.col(name).cast(WIDE[name]).alias(name) if name in WIDE else F.col(name) for name in EVENT_COLUMNS]
    log = with_event_time(spark.read.parquet(f"{root}/{LOG}").select(*columns))
    limit = parse_instant(F.lit(closing))
    old = is_known("eventType") & (F.col("ts").isNull() | (F.col("ts") < limit))
    money = (F.when(F.col("eventType") == ACCOUNT_CREATED, F.col("initialBalance")).when(F.col("eventType") == ACCOUNT_DEBITED, -F.col("amount"))
             .otherwise(F.col("amount")).cast("decimal(38,2)"))
    carried = (log.where(old).groupBy(account_key("accountId")).agg(F.any_value("accountId").alias("accountId"), F.sum(money).alias("initialBalance"))
               .where("initialBalance is not null"))
    eve = dt.datetime.fromisoformat(closing).astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)
    carried = carried.select(F.lit(ACCOUNT_CREATED).alias("eventType"), F.lit(None).cast("string").alias("eventId"), F.lit(f"{eve:%Y-%m-%dT%H:%M:%S.%fZ}").alias("occurredAt"),
                             "accountId", F.col("initialBalance").cast("decimal(38,2)"), F.lit(None).cast("decimal(18,2)").alias("amount"),
                             F.lit(None).cast("string").alias("ingestedAt"))
    hidden = snapshots.hidden_path(root)
    log.where(~old).select(*EVENT_COLUMNS).unionByName(carried).write.parquet(f"{hidden}/log")
    log.where(old).select(*EVENT_COLUMNS).write.parquet(f"{hidden}/archived")
    batch = len(snapshots.subfolders(spark, f"{root}/{ARCHIVE}"))
    switch(spark, root, [(f"{hidden}/log", LOG), (f"{hidden}/archived", f"{ARCHIVE}/batch={batch}")])
    return spark.read.parquet(f"{root}/{LOG}").select(*EVENT_COLUMNS)
