"""Jobs on single accounts and landed lines against brute-force versions over whole small tables."""

import collections
import datetime as dt
import json
import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.events import is_malformed
from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.operators import activation, quality, segments
from ledgerline.operators.series import SplitPolicy
from ledgerline.plans import log_upkeep, tables
from ledgerline.sources import landed_keys
from ledgerline.sources.events import parse_event_lines, with_event_time
from ledgerline.streaming import arrival_alerts
from tests.helpers import assert_same_rows

KNOWN = ("AccountCreated", "AccountDebited", "AccountCredited")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_dir):
    rows = tables.log(spark, str(data_dir / request.param)).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def rows(log):
    return log.collect()


def delta(row):
    if row.eventType == "AccountCreated":
        return row.initialBalance
    return -row.amount if row.eventType == "AccountDebited" and row.amount is not None else row.amount


def test_weekly_retention(log, rows):
    created, active = {}, collections.defaultdict(set)
    for r in rows:
        if r.accountId is not None and r.ts is not None and r.eventType == "AccountCreated":
            created[r.accountId] = min(r.ts, created.get(r.accountId, r.ts))
    monday = lambda ts: ts.date() - dt.timedelta(days=ts.weekday())
    cohorts = collections.Counter(monday(ts) for ts in created.values())
    for r in rows:
        if r.eventType in KNOWN[1:] and r.ts is not None and r.ts >= created.get(r.accountId, dt.datetime.max):
            cohort = monday(created[r.accountId])
            active[cohort, (monday(r.ts) - cohort).days // 7].add(r.accountId)
    expected = [(week, n, cohorts[week], len(who), len(who) / cohorts[week] * 100) for (week, n), who in active.items()]
    assert_same_rows(activation.weekly_retention(log).collect(), expected)


def unusual(rows):
    by_account = collections.defaultdict(list)
    for r in rows:
        if r.eventType == "AccountDebited" and None not in (r.accountId, r.ts, r.amount):
            by_account[r.accountId].append(r)
    for own in by_account.values():
        for r in own:
            past = [float(x.amount) for x in own if r.ts - dt.timedelta(days=30) <= x.ts < r.ts]
            if len(past) >= 10 and len(set(past)) > 1:
                mean, spread = statistics.fmean(past), statistics.stdev(past)
                if float(r.amount) > mean + 3 * spread:
                    yield r.accountId, r.eventId, r.ts, r.amount, mean, (float(r.amount) - mean) / spread


def test_account_segments(log):
    found = segments.account_segments(log).collect()
    points = [[math.log1p(max(0, v)) for v in r[2:]] for r in found]
    scaled = []
    for column in zip(*points):
        mean, spread = statistics.fmean(column), statistics.stdev(column)
        scaled.append([(v - mean) / spread if spread else 0 for v in column])
    points = list(zip(*scaled))
    groups = collections.defaultdict(list)
    for r, p in zip(found, points):
        groups[r.segment].append(p)
    assert [len(groups[k]) for k in range(1, 6)] == sorted(map(len, groups.values()), reverse=True)
    centres = {k: [statistics.fmean(c) for c in zip(*own)] for k, own in groups.items()}
    for r, p in zip(found, points):
        assert math.dist(p, centres[r.segment]) <= 1.01 * min(math.dist(p, c) for c in centres.values())
    within = sum(math.dist(p, centres[r.segment]) ** 2 for r, p in zip(found, points))
    assert within <= 0.25 * sum(math.dist(p, [0] * 4) ** 2 for p in points)


def test_dead_letters_are_admitted_once(spark, log, scratch):
    log.where(~is_malformed()).select(*EVENT_COLUMNS).write.parquet(f"{scratch}/event-log/batch=0")
    log.where(is_malformed()).select(*EVENT_COLUMNS).write.parquet(f"{scratch}/dead-letters")
    tried = collections.Counter(r.outcome for r in log_upkeep.reprocess_dead_letters(spark, scratch).collect())
    assert tried.total() == log.where(is_malformed()).count() and tried["admitted"] and tried["unknown_type"]
    admitted = spark.read.parquet(f"{scratch}/event-log").where("batch = 1")
    assert admitted.count() == tried["admitted"]
    assert with_event_time(admitted).where(is_malformed()).count() == 0
    again = collections.Counter(r.outcome for r in log_upkeep.reprocess_dead_letters(spark, scratch).collect())
    assert again == {k: n for k, n in tried.items() if k != "admitted"}


def test_landed_schema_drift(spark, data_dir):
    lines = tables.arrivals(spark, str(data_dir / "sf0.001"))
    # Lines made up for the test: escapes, repeated keys and a text after the object.
    odd = ['{"\\u0061 B":1,"a B":"x","n":{"k":1,"k":2}}', '{"amount":1,"amount":2}', '{"a":1} {}', '[{"a":1}]', "", '{"é":[null],"E":1e400}']
    lines = lines.unionByName(spark.createDataFrame([("zz", i, line) for i, line in enumerate(odd)], lines.schema))
    kinds = {str: "string", int: "number", float: "number", Decimal: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    seen = collections.defaultdict(list)
    for r in lines.collect():
        try:
            pairs = json.loads(r.line, object_pairs_hook=lambda p: ("object", p)) if r.line.lstrip().startswith("{") else None
        except ValueError:
            continue
        if pairs:
            for key in {(k, "object" if isinstance(v, tuple) else kinds[type(v)]) for k, v in pairs[1]}:
                seen[key].append(r.sourceFile)
    expected = [(*key, len(files), min(files), max(files), key[0] in EVENT_COLUMNS) for key, files in seen.items()]
    assert_same_rows(landed_keys.landed_schema_drift(lines).collect(), expected)


@pytest.mark.parametrize("cuts", [[], [1, 2, 9]])
def test_arrival_alerts_do_not_depend_on_how_files_are_taken(spark, data_dir, scratch, cuts):
    lines = tables.arrivals(spark, str(data_dir / "sf0.001")).cache()
    names = sorted(r[0] for r in lines.select("sourceFile").distinct().collect())
    for start, end in zip([0, *cuts], [*cuts, len(names)]):
        # Each run is also offered what came before, as after a stop.
        arrival_alerts.apply_arrivals(lines.where(F.col("sourceFile").isin(names[max(0, start - 1):end])), scratch, SplitPolicy(chunk_rows=20))
    expected, balance = [], collections.Counter()
    parsed = parse_event_lines(lines, keep=("sourceFile", "lineNo")).orderBy("sourceFile", "lineNo").collect()
    for r in parsed:
        if r.eventType in KNOWN and r.accountId is not None:
            before = balance[r.accountId]
            balance[r.accountId] += delta(r) or 0
            if balance[r.accountId] < 0 <= before:
                expected.append((r.sourceFile, r.lineNo, r.accountId, r.eventId, r.ts, balance[r.accountId]))
    assert expected
    assert_same_rows(arrival_alerts.alerts(spark, scratch).collect(), expected)
