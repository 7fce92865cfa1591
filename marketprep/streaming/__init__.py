"""Structured Streaming versions of the ingest, ledger, alert and monitor jobs."""
