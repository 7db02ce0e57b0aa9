"""Connected components of a link table, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    Alternating star contraction: the large-star step hangs each node's larger neighbours on its
    smallest neighbour, the small-star step does the same for its smaller ones.  The number of
    rounds grows with the logarithm of the longest chain, the number of links never grows, and
    both steps are grouped minimums, so a node with very many links is summed before it moves.
    Each round is checkpointed.  Null and self links are ignored; ids must be orderable.
    """
    edges = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("link"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("link")))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("link").alias("node"), F.col("link").alias("component")).distinct()
    return edges.select("node", F.col("link").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "link")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("link").alias("node"), F.col("node").alias("link")))
    smallest = both.groupBy("node").agg(F.min("link").alias("low"))
    return (
        both.join(smallest, "node")
        .where(F.col("link") > F.col("node"))
        .select(F.col("link").alias("node"), F.least("low", "node").alias("link"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("link").alias("low"))
    moved = (
        edges.join(smallest, "node")
        .where(F.col("link") != F.col("low"))
        .select(F.col("link").alias("node"), F.col("low").alias("link"))
    )
    return moved.unionByName(smallest.withColumnRenamed("low", "link")).distinct()
