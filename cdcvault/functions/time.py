"""Time-zone free timestamp literals.

Window bounds are ``timestamp_ntz``.  A Python ``datetime`` passed to
``F.lit`` becomes a zoned timestamp converted with the Python process's local
zone, so bounds are built from their text instead: casting text to
``timestamp_ntz`` involves no zone and folds to a literal that Catalyst pushes
into the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1900-01-01 00:00:00"
EPOCH = datetime(1900, 1, 1)


def parse_ntz(value: str | datetime) -> datetime:
    """A naive ``datetime`` from text such as ``2024-02-01 00:00:00``."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("window bounds are timestamps without time zone")
        return value
    return datetime.fromisoformat(value)


def ntz_text(value: str | datetime) -> str:
    return parse_ntz(value).isoformat(sep=" ")


def ntz_literal(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal for ``value``."""
    return F.lit(ntz_text(value)).cast("timestamp_ntz")
