"""Volume reports on rows that are easy to lose: null accounts, clocks that run ahead, odd endings."""

import datetime as dt
import statistics

from ledgerline.functions.schema import EVENT_SCHEMA
from ledgerline.functions.time import parse_instant
from ledgerline.operators import approx, quality, volume
from ledgerline.operators.forecast import volume_forecast
from ledgerline.sources.events import with_event_time


def event(at, account="account-000000000002", ingested=None):
    return ("AccountDebited", "e", at, account, None, None, ingested or at)


def log(spark, *events):
    return with_event_time(spark.createDataFrame(list(events), EVENT_SCHEMA))


def test_a_day_of_null_accounts_counts_zero(spark):
    events = log(spark, event("2025-09-01T10:00:00Z", None), event("2025-09-02T10:00:00Z"), event("2025-09-02T11:00:00Z", None))
    assert {tuple(r) for r in volume.daily_active_accounts(events).collect()} == {
        (dt.date(2025, 9, 1), 0), (dt.date(2025, 9, 2), 1)}


def test_forecast_starts_after_the_last_observed_hour(spark):
    events = log(spark, event("2025-09-01T10:00:00Z"), event("2025-09-09T10:30:00Z"),
                 event("2031-01-01T00:00:00Z", ingested="2025-09-09T11:00:00Z"))
    first = volume_forecast(events).first()
    assert (first["date"], first["hour"]) == (dt.date(2025, 9, 9), 11)


def test_a_trailing_newline_is_not_part_of_a_form(spark):
    times = spark.createDataFrame([("2025-09-01T10:00:00Z\n",), ("2025-09-01T10:00:00Z",)], "t string")
    assert times.where(parse_instant("t").isNotNull()).count() == 1
    odd = quality.account_id_format(log(spark, event("2025-09-01T10:00:00Z", "account-000000000002\n")))
    assert [r["issue"] for r in odd.collect()] == ["case_or_space"]


def test_the_final_count_is_spread_over_tasks(spark):
    plan = volume.event_volume(log(spark, event("2025-09-01T10:00:00Z")))._jdf.queryExecution().toString()
    assert "Coalesce" not in plan


def test_spikes_count_empty_hours_and_take_a_far_clock(spark):
    """One event in every second hour, then five in one hour; a clock years ahead adds one more hour."""
    day = dt.datetime(2025, 9, 1)
    at = lambda hours: (day + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    events = log(spark, *[event(at(h)) for h in range(0, 30, 2)], *[event(at(30))] * 5, event("2061-01-01T00:00:00Z"))
    before = [1, 0] * 12
    z = (5 - statistics.mean(before)) / statistics.stdev(before)
    (spike,) = volume.traffic_spikes(events).collect()
    assert tuple(spike)[:4] == (dt.date(2025, 9, 2), 6, "AccountDebited", 5)
    assert abs(spike["zScore"] - z) < 1e-9


def test_heavy_accounts_are_found_among_more_accounts_than_the_sketch_tracks(spark):
    light = [event("2025-09-01T10:00:00Z", f"account-{i:012d}") for i in range(3000)]
    events = log(spark, *light, *[event("2025-09-01T11:00:00Z", "account-heavy")] * 1000)
    found = approx.approx_heavy_accounts(events, share=0.2, relative_error=0.1).collect()
    assert [r["accountId"] for r in found] == ["account-heavy"]
    assert 1000 <= found[0]["estimatedRows"] <= 1100
