"""Readers and writers: the event log, landed JSON Lines and versioned tables."""
