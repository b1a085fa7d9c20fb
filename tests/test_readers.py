"""Reading landed JSON Lines: tolerant, strict, fallback and quarantine.

Every line here is made up for the test, including the deliberately broken ones.
"""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.sources import events as ev

LINES = [
    '{"eventType":"AccountCredited","eventId":"a","occurredAt":"2024-03-01T23:30:00-02:00","accountId":"acc-1","amount":"12.50"}',
    '{"eventType":"AccountDebited","eventId":"b","occurredAt":"2024-03-01T10:00:00Z","accountId":7,"amount":1.005}',
    '{"eventType":"AccountDebited","eventId":"c","occurredAt":"junk","accountId":"acc-1","amount":"abc","ingestedAt":"2024-03-02T00:00:00.500Z"}',
    '{"eventType":"AccountDebited","eventId":"d","occurredAt":"2024","accountId":"acc-1","amount":1e20,"extra":true}',
    '',
    '   ',
    '{"eventType": "AccountCreated", "accountId"',
    '[1,2,3]',
    'null',
    '{}',
    '{"eventType":"Weird","occurredAt":"2024-03-01T00:00:00Z","accountId":"x"}',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.jsonl", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "sourceFile string, lineNo long, line string")


def test_tolerant_read(lines):
    rows = ev.parse_event_lines(lines, keep=("lineNo",)).orderBy("lineNo").collect()
    assert [r.lineNo for r in rows] == [1, 2, 3, 4, 7, 8, 9, 10, 11]
    by_no = {r.lineNo: r for r in rows}
    assert by_no[1].amount == Decimal("12.50") and by_no[1].ts == dt.datetime(2024, 3, 2, 1, 30)
    assert by_no[1].date == dt.date(2024, 3, 2)
    assert by_no[2].accountId == "7" and by_no[2].amount == Decimal("1.01")
    assert by_no[3].amount is None and by_no[3].ts is None and by_no[3].eventId == "c"
    assert by_no[4].amount is None and by_no[4].ts is None
    for n in (7, 8, 9, 10):
        assert all(by_no[n][c] is None for c in EVENT_COLUMNS)


def test_file_reader_matches_line_parser(spark, lines, scratch):
    path = f"{scratch}/landed"
    lines.orderBy("lineNo").select(F.col("line").alias("value")).coalesce(1).write.text(path)
    from_files = ev.read_event_files(spark, path).select(*EVENT_COLUMNS, "ts", "date")
    from_lines = ev.parse_event_lines(lines)
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)


def test_ingestion_fallback(lines):
    rows = {r.eventId: r for r in ev.parse_event_lines(lines, fallback_to_ingestion=True).collect() if r.eventId}
    assert rows["c"].ts == dt.datetime(2024, 3, 2, 0, 0, 0, 500000)
    assert rows["d"].ts is None


def test_strict_read_fails_and_names_the_line(lines):
    with pytest.raises(Exception, match=r"malformed event line f\.jsonl:(3|4|7|8|9) "):
        ev.parse_event_lines_strict(lines, where=("sourceFile", "lineNo")).collect()


def test_strict_read_passes_clean_lines(lines):
    clean = lines.where(F.col("lineNo").isin(1, 2, 5, 11))
    strict = ev.parse_event_lines_strict(clean).collect()
    assert sorted(map(tuple, strict), key=str) == sorted(map(tuple, ev.parse_event_lines(clean).collect()), key=str)


def test_quarantine_reasons(lines):
    accepted, rejected = ev.split_landed_lines(lines)
    reasons = {r.lineNo: r.reason for r in rejected.collect()}
    assert reasons == {3: "bad_value", 4: "bad_value", 7: "not_json", 8: "not_json", 9: "not_json",
                       10: "unknown_type", 11: "unknown_type"}
    assert {r.lineNo for r in accepted.collect()} == {1, 2}
    assert accepted.count() + rejected.count() + 2 == len(LINES)


def test_strict_file_read_fails(spark, lines, scratch):
    path = f"{scratch}/strict"
    lines.orderBy("lineNo").select(F.col("line").alias("value")).coalesce(1).write.text(path)
    with pytest.raises(Exception):
        ev.read_event_files(spark, path, strict=True).collect()


ODD_LINES = {
    '{"eventType":"AccountDebited","occurredAt":"2024-03-01T10:00:00Z","accountId":"a","amount":1} trailing': "not_json",
    '{"accountId":"a"}{"accountId":"b"}': "not_json",
    '{"accountId":"a"},{"accountId":"b"}': "not_json",
    '{"accountId":"a"}]': "not_json",
    '{"accountId":"a"},0]': "not_json",
    '{"accountId":"a"}}': "not_json",
    "{'accountId':'a'}": "not_json",
    '[{"accountId":"a"},{"accountId":"b"}]': "not_json",
    '{"eventType":"AccountDebited","occurredAt":"2024-03-01T10:00:00Z","accountId":"a","amount":"1,234.5"}': "bad_value",
    '{"eventType":"AccountDebited","occurredAt":"2024-03-01T10:00:00Z","accountId":"a","amount":{"x":1}}': "bad_value",
    '{"eventType":"AccountDebited","occurredAt":"2024-03-01T10:00:00Z","accountId":"a","x":1,"x":2}': None,
    '{"eventType":"AccountDebited","occurredAt":"2024-03-01T10:00:00Z","accountId":"a","amount":1234567890123456.78}\r': None,
}


def test_only_one_whole_object_is_an_event(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(ODD_LINES)], "lineNo long, line string")
    rows = {r.line: r for r in ev.judge_landed_lines(lines, keep=("lineNo",)).collect()}
    assert {line: r.reason for line, r in rows.items()} == ODD_LINES
    assert all(r[c] is None for r in rows.values() if r.reason == "not_json" for c in EVENT_COLUMNS)
    assert rows[list(ODD_LINES)[-1]].amount == Decimal("1234567890123456.78")


def test_blank_lines_of_every_kind_give_no_row(spark, scratch):
    (path := Path(scratch) / "crlf.jsonl").write_bytes(b'{"accountId":"a"}\r\n\r\n\t\r\n[{"accountId":"b"},{"accountId":"c"}]\r\n')
    assert [r.accountId for r in ev.read_event_files(spark, str(path)).collect()] == ["a", None]
    blank = spark.createDataFrame([("\t",), ("\r",), ("",), (None,)], "line string")
    assert ev.parse_event_lines(blank).count() == 0
