"""Scans and sinks: landing files, the ledger, curated tables."""

from fieldhouse.sources.billing import read_billing, read_objects, scan_ledger
from fieldhouse.sources.catalog import read_curated, register_table
from fieldhouse.sources.landing import landing_path, read_landing
from fieldhouse.sources.sinks import write_curated

__all__ = [
    "landing_path", "read_billing", "read_curated", "read_landing",
    "read_objects", "register_table", "scan_ledger", "write_curated",
]
