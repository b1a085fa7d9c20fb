"""Publishing datasets: versions, partition layout, dead letters, quarantine counts."""

from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.volume import event_volume
from ledgerline.plans import quality_datasets, tables
from ledgerline.plans.reports import DATASETS, publish_reports, read_dataset
from ledgerline.plans.incremental import rewrite_late_days
from ledgerline.sources.datasets import read_latest
from ledgerline.sources.events import parse_event_lines
from ledgerline.sources.snapshots import hidden_path
from tests.helpers import assert_same_rows


def test_dead_letters_partitioned_by_day(spark, data_dir, scratch):
    log = tables.log(spark, str(data_dir / "sf0.001"))
    path = f"{scratch}/dead-letters"
    assert quality_datasets.publish_dead_letters(spark, log, path) == 0
    stored = read_latest(spark, path)
    assert "dlqDate" in stored.columns
    cols = ["eventType", "eventId", "occurredAt", "accountId", "ingestedAt", "dlqDate", "reason"]
    assert_same_rows(stored.select(*cols).collect(), quality.dead_letter_events(log).collect())


def test_deduplicated_log_is_idempotent(spark, data_dir, scratch):
    log = tables.log(spark, str(data_dir / "sf0.001"))
    quality_datasets.publish_deduplicated_log(spark, log, f"{scratch}/dedup")
    once = read_latest(spark, f"{scratch}/dedup")
    twice = quality.dedupe_replays(once.withColumn("ts", F.lit(None)).withColumn("date", F.lit(None)))
    assert_same_rows(twice.collect(), once.collect())


def test_quarantine_accounts_for_every_line(spark, data_dir, scratch):
    lines = tables.lines(spark, str(data_dir / "sf0.001"))
    counts = {r.kind: r.lines for r in quality_datasets.ingest_with_quarantine(spark, lines, scratch).collect()}
    assert sum(counts.values()) == lines.count()
    assert counts["rejected"] == read_latest(spark, f"{scratch}/quarantine").count()


def test_reports_rerun_publishes_a_new_complete_version(spark, data_dir, scratch):
    log = tables.log(spark, str(data_dir / "sf0.001"))
    first = {r.dataset: r.rows for r in publish_reports(spark, log, scratch).collect()}
    second = {r.dataset: r.rows for r in publish_reports(spark, log, scratch).collect()}
    assert first == second and set(first) == set(DATASETS)
    assert read_dataset(spark, scratch, "event-volume").select("date").distinct().count() > 0


def test_plain_read_of_a_report_gives_its_latest_content(spark, data_dir, scratch):
    log = tables.log(spark, str(data_dir / "sf0.001"))
    publish_reports(spark, log, scratch)
    counts = {r.dataset: r.rows for r in publish_reports(spark, log.where("accountId is not null"), scratch).collect()}
    # What a stopped run leaves behind.
    tables.event_volume(spark, str(data_dir / "sf0.001")).write.parquet(hidden_path(scratch))
    for name in set(DATASETS) - {"balance-trends"}:
        assert spark.read.parquet(f"{scratch}/{name}").count() == counts[name]


def test_late_days_update_published_reports_and_leave_other_days_alone(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    log = tables.log(spark, folder)
    publish_reports(spark, log, scratch)
    volume, rates = f"{scratch}/event-volume", f"{scratch}/dlq-error-rate"
    days = sorted(p.name for p in Path(volume).glob("date=2*"))
    content = lambda day: {p.name: p.read_bytes() for p in Path(volume, day).glob("*.parquet")}
    before = {day: content(day) for day in days}
    # An event made up for the test.
    late = spark.createDataFrame([(f'{{"eventType":"AccountCredited","eventId":"late","accountId":"a","amount":1,'
                                   f'"occurredAt":"{days[0][5:]}T05:00:00Z"}}',)], "line string")
    batch = parse_event_lines(late)
    stored = rewrite_late_days(spark, log, batch, volume, rates)
    both = log.select(*batch.columns).unionByName(batch)
    assert_same_rows(stored.collect(), event_volume(both).collect())
    assert [day for day in days if content(day) != before[day]] == days[:1]
