"""Column expressions shared by the ledger operators."""

from ledgerline.functions.events import (
    ACCOUNT_CREATED, ACCOUNT_CREDITED, ACCOUNT_DEBITED, KNOWN_EVENT_TYPES,
    dlq_day, is_known, is_malformed, malformed_reason, percentage, signed_delta,
)
from ledgerline.functions.schema import BALANCE_COLUMNS, BALANCE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from ledgerline.functions.time import (
    epoch_seconds, hours_between, parse_instant, rounded_hours_between, utc_date, utc_hour,
)

__all__ = [
    "ACCOUNT_CREATED", "ACCOUNT_CREDITED", "ACCOUNT_DEBITED", "KNOWN_EVENT_TYPES",
    "BALANCE_COLUMNS", "BALANCE_SCHEMA", "EVENT_COLUMNS", "EVENT_SCHEMA",
    "dlq_day", "epoch_seconds", "hours_between", "is_known", "is_malformed",
    "malformed_reason", "parse_instant", "percentage", "rounded_hours_between",
    "signed_delta", "utc_date", "utc_hour",
]
