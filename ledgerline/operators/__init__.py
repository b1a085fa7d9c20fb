"""Ledger reports as DataFrame-to-DataFrame functions."""
