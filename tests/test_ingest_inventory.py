"""The per-file inventory of a landed batch.

The lines of the first test are made up for it, including the broken ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ingest import REASON_COLUMNS, landed_file_inventory
from ledgerline.plans import tables
from ledgerline.sources import events as ev

FILE_A = [
    '{"eventType":"AccountCredited","eventId":"a","occurredAt":"2024-03-01T23:30:00-02:00","accountId":"acc-1","amount":"12.50"}',
    '{"eventType":"AccountDebited","eventId":"b","occurredAt":"2024-03-01T10:00:00Z","accountId":7,"amount":1.005}',
    '{"eventType":"AccountDebited","eventId":"c","occurredAt":"junk","accountId":"acc-1","amount":"abc"}',
    '',
    '   ',
    '{"eventType": "AccountCreated", "accountId"',
    '[1,2,3]',
    '{"eventType":"Weird","occurredAt":"2024-03-01T00:00:00Z","accountId":"x"}',
]
FILE_B = [
    (1, '{"eventType":"AccountCreated","eventId":"d","occurredAt":"2024-03-05T00:00:00Z","initialBalance":5}'),
    (2, '{"eventType":"AccountCreated","eventId":"e","accountId":"acc-2","initialBalance":5}'),
    (3, None),
    (5, '{"eventType":"AccountCreated","eventId":"f","occurredAt":"2024-03-04T08:00:00Z","accountId":"acc-3"}'),
]


@pytest.fixture(scope="module")
def made_up_lines(spark):
    rows = [("a.jsonl", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.jsonl", n, line) for n, line in FILE_B]
    return spark.createDataFrame(rows, "sourceFile string, lineNo long, line string")


def test_counts_per_file(made_up_lines):
    rows = landed_file_inventory(made_up_lines).collect()
    assert [r.sourceFile for r in rows] == ["a.jsonl", "b.jsonl"]
    a, b = rows
    assert (a.lines, a.maxLineNo, a.blankLines, a.acceptedEvents, a.rejectedLines) == (8, 8, 2, 2, 4)
    assert (a.notJson, a.badValue, a.unknownType, a.noAccount, a.noTime) == (2, 1, 1, 0, 0)
    assert a.firstEventAt == dt.datetime(2024, 3, 1, 10, 0) and a.lastEventAt == dt.datetime(2024, 3, 2, 1, 30)
    assert (b.lines, b.maxLineNo, b.blankLines, b.acceptedEvents, b.rejectedLines) == (4, 5, 1, 1, 2)
    assert (b.notJson, b.badValue, b.unknownType, b.noAccount, b.noTime) == (0, 0, 0, 1, 1)
    assert b.firstEventAt == b.lastEventAt == dt.datetime(2024, 3, 4, 8, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_accounts_for_every_line(spark, data_dir, folder):
    lines = tables.lines(spark, str(data_dir / folder))
    inventory = landed_file_inventory(lines)
    reasons = [name for _, name in REASON_COLUMNS]
    unbalanced = inventory.where(
        (F.col("lines") != F.col("blankLines") + F.col("acceptedEvents") + F.col("rejectedLines"))
        | (F.col("rejectedLines") != sum(F.col(n) for n in reasons)))
    assert unbalanced.count() == 0
    totals = inventory.agg(*[F.sum(c).alias(c) for c in ("lines", "acceptedEvents", "rejectedLines", *reasons)]).first()
    accepted, rejected = ev.split_landed_lines(lines)
    assert totals["lines"] == lines.count()
    assert totals["acceptedEvents"] == accepted.count()
    assert totals["rejectedLines"] == rejected.count()
    by_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert {code: totals[name] for code, name in REASON_COLUMNS if totals[name]} == by_reason
    assert inventory.count() == lines.select("sourceFile").distinct().count()
