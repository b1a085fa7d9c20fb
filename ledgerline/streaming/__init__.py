"""Streaming ledger reports (Structured Streaming)."""
