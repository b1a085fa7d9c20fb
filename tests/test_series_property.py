"""Running balances against a brute-force computation on random small ledgers.

The ledgers are generated for the test; they mix repeated keys, equal times,
null accounts, times, ids and amounts, and unknown types.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.schema import EVENT_SCHEMA
from ledgerline.operators.series import SplitPolicy, ledger_series
from ledgerline.sources.events import with_event_time

TIMES = [None, "2024-03-01T00:00:00Z", "2024-03-01T00:00:00.500Z", "2024-03-01T01:00:00+01:00",
         "2024-03-01T05:00:00Z", "2024-03-02T00:00:00Z", "not-a-time"]
TYPES = ["AccountCreated", "AccountDebited", "AccountCredited", "AccountCredited", "AccountDebited", "X", None]
MONEY = [None, Decimal("0.00"), Decimal("-5.00"), Decimal("10.00"), Decimal("250.25")]

row = st.tuples(st.sampled_from(TYPES), st.sampled_from(["e1", "e2", "e3", None]), st.sampled_from(TIMES),
                st.sampled_from(["a", "b", None]), st.sampled_from(MONEY), st.sampled_from(MONEY))


def parse(text):
    if text is None or text == "not-a-time":
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_force(rows):
    """Ledger order and running sums, written out directly."""
    out = Counter()
    by_account = {}
    for event_type, event_id, occurred, account, opening, amount in rows:
        if event_type not in ("AccountCreated", "AccountDebited", "AccountCredited"):
            continue
        delta = opening if event_type == "AccountCreated" else (-amount if event_type == "AccountDebited" and amount is not None else amount)
        by_account.setdefault(account, []).append((parse(occurred), 0 if event_type == "AccountCreated" else 1, event_id, delta))
    for account, items in by_account.items():
        items.sort(key=lambda r: (r[0] is not None, r[0] or dt.datetime.min, r[1], r[2] is not None, r[2] or "",
                                  r[3] is not None, r[3] or 0))
        total, seen = Decimal(0), False
        for ts, _, _, delta in items:
            if delta is not None:
                total, seen = total + delta, True
            out[(account, ts, delta, total if seen else None)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=25), chunk_rows=st.integers(1, 6))
def test_running_balance_matches_brute_force(spark, rows, chunk_rows):
    events = with_event_time(spark.createDataFrame([(*r, None) for r in rows], EVENT_SCHEMA))
    policy = SplitPolicy(chunk_rows=chunk_rows)
    got = Counter((r.accountId, r.ts, r.delta, r.runningBalance)
                  for r in ledger_series(events, policy).rows.select("accountId", "ts", "delta", "runningBalance").collect())
    assert got == brute_force(rows)
