"""Event classification, signed deltas and the malformed-event rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.time import parse_instant, utc_date

# The three known event types; the comparison is exact (case and spaces matter).
ACCOUNT_CREATED = "AccountCreated"
ACCOUNT_DEBITED = "AccountDebited"
ACCOUNT_CREDITED = "AccountCredited"
KNOWN_EVENT_TYPES = (ACCOUNT_CREATED, ACCOUNT_DEBITED, ACCOUNT_CREDITED)


def is_known(event_type: Column | str = "eventType") -> Column:
    """True for the three known types; false for anything else, null included."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(c.isin(*KNOWN_EVENT_TYPES), F.lit(False))


def known_type_filter(event_type: str = "eventType") -> Column:
    """Filter condition for known-type rows.

    A plain IN (null types drop out of a filter anyway), so the condition
    reaches the Parquet scan as a pushed filter.
    """
    return F.col(event_type).isin(*KNOWN_EVENT_TYPES)


def account_key(account: Column | str = "accountId") -> Column:
    """A non-null key equal for equal account ids, null ids forming one account."""
    c = F.col(account) if isinstance(account, str) else account
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), c))


def signed_delta() -> Column:
    """The balance change of a known-type row, as decimal(20,2).

    A creation's opening balance, minus a debit's amount, plus a credit's
    amount. Amounts are taken as given (a negative debit adds money); a null
    money field gives a null delta.
    """
    t = F.col("eventType")
    return (F.when(t == ACCOUNT_CREATED, F.col("initialBalance"))
            .when(t == ACCOUNT_DEBITED, -F.col("amount"))
            .when(t == ACCOUNT_CREDITED, F.col("amount"))
            .cast("decimal(20,2)"))


def malformed_reason() -> Column:
    """The first reason a row is malformed, or null when it is not.

    unknown_type: a non-null type that is not known; no_account: null
    accountId; no_time: null ts. A row with a null type is malformed only
    through a missing account or time.
    """
    t = F.col("eventType")
    return (F.when(t.isNotNull() & ~t.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_type"))
            .when(F.col("accountId").isNull(), F.lit("no_account"))
            .when(F.col("ts").isNull(), F.lit("no_time")))


def is_malformed() -> Column:
    return malformed_reason().isNotNull()


def dlq_day() -> Column:
    """The day a malformed row is counted on: its event day, else its ingestion day."""
    return F.coalesce(F.col("date"), utc_date(parse_instant("ingestedAt")))


def report_day() -> Column:
    """The one day that a row of the log counts on in the error rate: its event day, or the fallback day if malformed."""
    return F.coalesce(F.when(is_known("eventType"), F.col("date")), F.when(is_malformed(), dlq_day()))


def percentage(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded half up to 2 places; null when whole is 0 or null.

    Computed in exact decimals so that halves round the way a person would.
    """
    num = part.cast("decimal(20,0)") * F.lit(100)
    den = whole.cast("decimal(20,0)")
    return F.when(den != 0, F.round(num / den, 2)).cast("double")
