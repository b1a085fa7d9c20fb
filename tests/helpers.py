"""Comparison helpers for tests."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normal(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def bag(rows, places=6):
    return Counter(tuple(normal(v, places) for v in row) for row in rows)


def assert_same_rows(actual, expected, places=6):
    a, e = bag(actual, places), bag(expected, places)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
