"""A 19-event hand-checked ledger that separates the report variants.

All rows are made up for the test. Dates are in March 2024, UTC.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions.schema import EVENT_SCHEMA
from ledgerline.operators import activation, overdrafts, quality, volume
from ledgerline.operators.series import SplitPolicy
from ledgerline.sources.events import with_event_time

D = Decimal


def t(day, hour):
    return f"2024-03-{day:02d}T{hour:02d}:00:00Z"


ROWS = [
    ("AccountCreated", "e01", t(1, 0), "A", D("100"), None, None),
    ("AccountCredited", "e02", t(1, 1), "A", None, D("50"), None),
    ("AccountDebited", "e03", t(1, 2), "A", None, D("200"), None),
    ("AccountDebited", "e04", t(1, 5), "A", None, D("100"), None),
    ("AccountCredited", "e05", t(2, 0), "A", None, D("150"), None),
    ("AccountCreated", "e06", t(1, 0), "B", D("20"), None, None),
    ("AccountCreated", "e07", t(1, 0), "C", D("10"), None, None),
    ("AccountCredited", "e08", t(1, 4), "C", None, D("5"), None),
    ("AccountDebited", "e09", t(1, 0), "D", None, D("30"), None),
    ("AccountCreated", "e10", t(1, 3), "D", D("100"), None, None),
    ("AccountCreated", "e11", t(1, 0), "E", D("10"), None, None),
    ("AccountDebited", "e12", t(1, 10), "E", None, D("30"), None),
    ("AccountCredited", "e13", t(2, 0), "E", None, D("40"), None),
    ("AccountDebited", "e14", t(2, 6), "E", None, D("40"), None),
    ("UnknownEvent", "e15", None, "X", None, None, t(1, 12)),
    ("UnknownEvent", "e16", None, "X", None, None, t(3, 12)),
    ("UnknownEvent", "e17", None, "X", None, None, None),
    (None, "e18", t(1, 6), "A", None, None, None),
    ("AccountCredited", "e19", t(1, 7), None, None, D("1"), None),
]

SPLIT_EVERYTHING = SplitPolicy(chunk_rows=1)


@pytest.fixture(scope="module")
def events(spark):
    return with_event_time(spark.createDataFrame(ROWS, EVENT_SCHEMA))


def ts(day, hour):
    return dt.datetime(2024, 3, day, hour)


def test_event_volume(events):
    rows = volume.event_volume(events).collect()
    assert len(rows) == 11 and sum(r.eventCount for r in rows) == 15
    counts = {(r.date, r.hour, r.eventType): r.eventCount for r in rows}
    assert counts[(dt.date(2024, 3, 1), 0, "AccountCreated")] == 4
    assert counts[(dt.date(2024, 3, 2), 0, "AccountCredited")] == 2


def test_activation_latency(events):
    r = activation.activation_latency(events).first()
    assert (r.median_hours, r.p90_hours, r.p99_hours) == pytest.approx((2.0, 8.4, 9.84))


def test_dlq_error_rate(events):
    rows = [tuple(r) for r in quality.dlq_error_rate(events).collect()]
    assert rows == [(dt.date(2024, 3, 1), 12, 2, 16.67), (dt.date(2024, 3, 2), 3, 0, 0.0)]


def test_daily_malformed_count(events):
    rows = {tuple(r) for r in quality.daily_malformed_count(events).collect()}
    assert rows == {(dt.date(2024, 3, 1), 2), (dt.date(2024, 3, 3), 1), (None, 1)}


def test_account_activation_and_latency(events):
    rows = {r.accountId: r.hoursToFirstActivity for r in activation.account_activation(events).collect()}
    assert rows == {"A": 1.0, "B": None, "C": 4.0, "D": -3.0, "E": 10.0}
    r = activation.first_activity_latency(events).first()
    assert (r.median_hours, r.p90_hours, r.p99_hours) == pytest.approx((2.5, 8.2, 9.82))
    r = activation.activation_rate(events).first()
    assert tuple(r) == (5, 4, 80.0)


@pytest.mark.parametrize("policy", [None, SPLIT_EVERYTHING])
def test_overdraft_analysis(events, policy):
    df = overdrafts.overdraft_analysis(events) if policy is None else overdrafts.overdraft_analysis(events, policy)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("A", ts(1, 1), ts(1, 5), D("-150.00"), 4.0, D("0.00"), True),
                    ("E", ts(1, 0), ts(1, 10), D("-20.00"), 10.0, D("-20.00"), False)]


@pytest.mark.parametrize("policy", [None, SPLIT_EVERYTHING])
def test_first_overdraft(events, policy):
    df = overdrafts.first_overdraft(events) if policy is None else overdrafts.first_overdraft(events, policy)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("D", None, ts(1, 0), D("-30.00"), None, D("70.00"), True),
                    ("A", ts(1, 1), ts(1, 2), D("-150.00"), 1.0, D("0.00"), True),
                    ("E", ts(1, 0), ts(1, 10), D("-20.00"), 10.0, D("-20.00"), True)]


@pytest.mark.parametrize("policy", [None, SPLIT_EVERYTHING])
def test_overdraft_episodes(events, policy):
    df = overdrafts.overdraft_episodes(events) if policy is None else overdrafts.overdraft_episodes(events, policy)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("A", 1, ts(1, 2), ts(2, 0), D("-150.00"), 2, 22.0),
        ("D", 1, ts(1, 0), ts(1, 3), D("-30.00"), 1, 3.0),
        ("E", 1, ts(1, 10), ts(2, 0), D("-20.00"), 1, 14.0),
        ("E", 2, ts(2, 6), None, D("-20.00"), 1, None),
    ]
    still = {r.accountId: (r.episodes, r.stillOverdrawn) for r in overdrafts.time_in_overdraft(events).collect()}
    assert still == {"A": (1, False), "D": (1, False), "E": (2, True)}
