"""Feed sources and vault storage."""

from cdcvault.sources.feed import SchemaMismatch, cdc_scan, check_schema, feed_stream, jdbc_window
from cdcvault.sources.vault_store import LOG_SCHEMA, LOG_TABLE, Vault, counted_write, path_exists

__all__ = [
    "LOG_SCHEMA",
    "LOG_TABLE",
    "SchemaMismatch",
    "Vault",
    "cdc_scan",
    "check_schema",
    "counted_write",
    "feed_stream",
    "jdbc_window",
    "path_exists",
]
