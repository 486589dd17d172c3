"""Structured Streaming forms of the ledger reports and of Batting ingestion."""
