"""Joins of large tables with sides that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Marks a stored side for broadcast if its measured size allows, so that the large one stays in place.

    Above the limit the side is left to a shuffled join, whose skewed keys adaptive execution splits.
    """
    size = side.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(side) if (size or 0) <= BROADCAST_BYTES else side
