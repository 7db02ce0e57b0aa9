"""Incremental, insert-only Data Vault loads from change-data-capture feeds on Spark."""

__version__ = "0.1.0"
