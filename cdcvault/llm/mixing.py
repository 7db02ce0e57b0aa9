"""Mixing sources to target weights by hash thresholds, without sorting documents.

Each source gets a word target.  Whole passes over a source are taken as they are; for what
remains, documents are ranked by a hash, and words are summed in buckets of that hash.  The bucket
in which the sum reaches the target is split again, and only that one, until a single hash value is
left.  Taking documents is then a comparison with their source's threshold, and thresholds for
smaller targets select subsets of those for larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcvault.llm.joins import broadcast_if_small
from cdcvault.session import checkpoint_root

SPLITS = (51, 39, 0)
"""Low bits that each histogram ignores of a 63-bit hash: 4096 buckets, 4096 in one of them, then values."""


def word_count(text: Column) -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(id_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_column)), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources share ``share`` times all words by weight; none gets more than ``most`` times its own
    size, and what it can't use goes to the others by weight.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap, everything = F.col("source_size") * F.lit(float(most)), Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (by_name % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    # Sources that reach their cap are those with the least cap per weight. The level at which the
    # others stand is the largest that any cut between the two gives.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = F.max((F.col("total") - F.col("capped")) / F.col("left")).over(everything)
    ranked = ranked.select("*", capped.alias("capped"), left.alias("left"), total.alias("total"))
    return ranked.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per source: ``source, source_size, target, passes, cut, part``.

    A document is taken ``passes`` times, once more if its hash is below ``cut``, and ``part`` of it
    once more if its hash equals ``cut``.  ``weights`` repeat over the sources in code point order,
    null last.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size"), _order(id_column).alias("order")
    ).checkpoint()
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("long"))
    rest = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    plan = plan.withColumn("rest", rest).checkpoint()

    edge, above = plan.select("source", "rest", F.lit(0).cast("long").alias("bucket")), 63
    for ignored in SPLITS:
        inside = sized.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")))
        if above < 63:
            inside = inside.where(F.shiftrightunsigned("d.order", above) == F.col("e.bucket"))
        sums = inside.groupBy("d.source", "e.rest", F.shiftrightunsigned("d.order", ignored).alias("bucket")).agg(F.sum("d.size").alias("words"))
        below = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(below))
        reached = sums.where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        edge = reached.select("source", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "bucket", "words")
        edge, above = edge.checkpoint(), ignored
    cuts = edge.select("source", F.col("bucket").alias("cut"), (F.col("rest") / F.col("words")).alias("part"))
    return (
        plan.alias("p")
        .join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "source_size", "target", "passes", F.coalesce("cut", F.lit(-1)).alias("cut"), F.coalesce("part", F.lit(0.0)).alias("part"))
        .checkpoint()
    )


def mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a column ``into``: ``size, source_size, target, taken, copies``.

    ``taken`` is the number of words that the mix takes, at most one document of each source being
    taken in part; ``copies`` rounds that document to a whole one.  The choice depends on ids alone,
    so reruns agree and rows that repeat an id share their fate.  Null and blank texts have size 0;
    documents without a source form a source of their own.  A column that bears the name ``into``
    is replaced.
    """
    size, order = word_count(F.col(f"_d.{text_column}")), _order(f"_d.{id_column}")
    once_more = F.when(order < F.col("_p.cut"), 1.0).when(order == F.col("_p.cut"), F.col("_p.part")).otherwise(0.0)
    joined = docs.alias("_d").join(broadcast_if_small(plan).alias("_p"), F.col(f"_d.{source_column}").cast("string").eqNullSafe(F.col("_p.source")))
    own = [F.col(f"_d.`{c}`") for c in docs.columns if c != into]
    counted = joined.select(*own, F.struct(size.alias("size"), "_p.source_size", "_p.target", "_p.passes", once_more.alias("more")).alias(into))
    mixed = F.col(f"`{into}`")
    return counted.withColumn(
        into,
        F.struct(
            mixed["size"].alias("size"),
            mixed.source_size.alias("source_size"),
            mixed.target.alias("target"),
            (mixed.passes * mixed["size"] + F.round(mixed.more * mixed["size"]).cast("long")).alias("taken"),
            (mixed.passes + F.round(mixed.more).cast("long")).alias("copies"),
        ),
    )
