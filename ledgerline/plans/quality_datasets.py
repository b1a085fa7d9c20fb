"""Publishing the data-quality datasets: dead letters, the deduplicated log, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import dead_letter_events, dedupe_replays
from ledgerline.sources.datasets import write_version
from ledgerline.sources.events import split_landed_lines


def publish_dead_letters(spark: SparkSession, events: DataFrame, path: str) -> int:
    """Write every malformed event, with its day and reason, partitioned by dlqDate."""
    return write_version(spark, dead_letter_events(events), path, "dlqDate")


def publish_deduplicated_log(spark: SparkSession, events: DataFrame, path: str) -> int:
    """Write the log with repeated and re-delivered events collapsed (one row per event id)."""
    return write_version(spark, dedupe_replays(events), path)


def ingest_with_quarantine(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Validate landed lines: accepted ones become events, rejected ones go to quarantine.

    Writes ``<root>/events`` and ``<root>/quarantine`` as new versions and
    returns the counts of accepted, rejected and blank lines, which add up to
    all lines.
    """
    accepted, rejected = split_landed_lines(lines)
    write_version(spark, accepted, f"{root.rstrip('/')}/events")
    write_version(spark, rejected, f"{root.rstrip('/')}/quarantine")
    blank = lines.where(F.trim(F.col("line")) == "")
    kinds = (accepted.select(F.lit("accepted").alias("kind"))
             .unionByName(rejected.select(F.lit("rejected").alias("kind")))
             .unionByName(blank.select(F.lit("blank").alias("kind"))))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))
