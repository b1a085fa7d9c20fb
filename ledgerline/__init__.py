"""Batch and streaming analytics over an account-event ledger, built on PySpark.

The package reads account events (creations, debits, credits), derives event
time in UTC, and computes reports such as hourly event volume, running
balances, activation latency, malformed-event rates and overdrafts. Every
operator is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst can prune, push down and plan the work.
"""

from ledgerline.session import ledger_session, scratch_root

__all__ = ["ledger_session", "scratch_root"]
