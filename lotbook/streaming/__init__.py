"""Incremental ingestion and ledger upkeep with Structured Streaming."""
