"""Continuous delivery of detail lines and ledger rows with Structured Streaming."""
