"""Near-duplicate groups by SetSketch registers.

Every document becomes the set of its word shingles and a SetSketch: registers that hold, on an
exponential scale, the smallest of many hash values of the set.  Registers of a union are the
registers' maxima, and two sets agree in a register about as often as they share elements.

1. Documents with equal sets are one node, named by their smallest id.
2. Nodes that agree in a whole band of registers meet in a bucket.  No pairs are formed inside a
   bucket: each member is compared with the bucket's pivot, the member that meets most others.
   Edited copies scatter around the text they come from, and the pivot is the member nearest to it.
3. A pair's similarity is first estimated from both sketches by maximum likelihood; what could
   reach the threshold is confirmed on the full sets.
4. Confirmed links form connected components.  Buckets that still hold several components get
   another pivot from outside the first one's component, until a pass finds no new link.
5. Members that no pivot reached can still be alike.  Texts in buckets with several components are
   joined on their rarest shingles: two sets that are alike enough share one among the first few.
   What half-similar texts have in common is frequent, so it comes last and forms no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcvault.llm.joins import broadcast_if_small
from cdcvault.llm.textarrays import Words, mix, word_slices
from cdcvault.operators.components import connected_components
from cdcvault.session import checkpoint_root

REGISTERS = 128
BAND = 4
"""Registers in a band. At a similarity of 0.8, 32 bands of 4 miss one pair in twenty million."""
SCALE = 1.08
"""Ratio between register steps; 255 steps span sets of one to a hundred million elements."""
COUNTERS = 1 << 16
"""Shingles are counted by hash in this many counters; collisions change their order, not the result."""

_RANDOM = np.random.Generator(np.random.PCG64(11))
_LOW = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_HIGH = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's distinct shingles; a row with fewer words has its whole sequence as one."""
    hashes, n = words.hashes, len(words.hashes)
    joined = hashes.copy()
    for k in range(1, min(size, n)):
        joined[: n - k] = mix(joined[: n - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])
    sets = []
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            sets.append(np.unique(joined[low : high - size + 1]))
        elif high > low:
            whole = hashes[low : low + 1]
            for k in range(low + 1, high):
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + 1] + np.uint64(high - low))
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row of bytes each."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    elements = np.concatenate(sets)
    low, high = elements.astype(np.uint32), (elements >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(low * _LOW[i] + high * _HIGH[i], starts)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / math.log(SCALE)), 0, 255).astype(np.uint8)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch.column(1)):
            sets = shingle_sets(words, size)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, registers = [None] * len(sets), [None] * len(sets)
            if full:
                for i, row in zip(full, sketch([sets[i] for i in full])):
                    parts = np.array([mix(sets[i]).sum(), mix(sets[i] ^ np.uint64(0xA5A5A5A5)).sum()], np.uint64)
                    keys[i], registers[i] = parts.tobytes(), row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first_row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(registers, pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "registers"],
            )


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches, given the sets' sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    similarity = np.linspace(0, 1, 101)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / math.log(SCALE), 1e-9, 1)

    up, down = chance(share - (1 - share) * similarity), chance((1 - share) - share * similarity)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(same)
    return similarity[0, likelihood.argmax(1)]


def _plausible(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Drops pairs whose sizes or sketches rule the similarity out (by over five standard errors)."""
    least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / REGISTERS)
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, REGISTERS) for i in (4, 5))
            n_a, n_b = (batch.column(i).to_numpy().astype(float) for i in (2, 3))
            near = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-9
            near[near] = estimate(a[near], b[near], n_a[near], n_b[near]) >= least
            yield batch.select([0, 1]).filter(pa.array(near))


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            part = batch.slice(first, 64)
            left, right = (
                [s for words in word_slices(part.column(i)) for s in shingle_sets(words, size)] for i in (2, 3)
            )
            linked = []
            for a, b in zip(left, right):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _counted(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for words in word_slices(batch.column(0)):
            counts += np.bincount(_counter(np.concatenate(shingle_sets(words, size))), minlength=COUNTERS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["counter", "n"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(48)).astype(np.int64)


def _rarest(batches: Iterator[pa.RecordBatch], size: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, rarest first: one of them is in every set that is alike enough."""
    for batch in batches:
        for words in word_slices(batch.column(2)):
            sets = shingle_sets(words, size)
            rows, places, shingles = [], [], []
            for i, s in enumerate(sets):
                n = counts[_counter(s)]
                first = np.lexsort((s, n))[: len(s) - -(-percent * len(s) // 100) + 1]
                shared = np.flatnonzero(n[first] > 1)
                rows.append(np.full(len(shared), words.first_row + i))
                places.append(shared)
                shingles.append(s[first[shared]])
            rows = np.concatenate(rows)
            n = np.array([len(s) for s in sets])[rows - words.first_row]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(rows)) for c in (0, 1)),
                    pa.array(n),
                    pa.array(np.concatenate(places)),
                    pa.array(np.concatenate(shingles).view(np.int64)),
                ],
                ["node", "component", "n", "place", "shingle"],
            )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_column, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``shingle``-word sequences have a Jaccard similarity of
    ``percent`` per cent or more; ``component_id`` is the smallest id that links reach, and the
    document that bears it is ``kept``.  Words are runs without white space, A-Z lower-cased.

    A null or blank text has no shingles and is linked with nothing.  Rows that share an id count
    as one document.  Rows without an id are kept and belong to no component.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pair = f"node {id_type}, pivot {id_type}"
    sketches = texts.mapInArrow(
        partial(_sketches, size=shingle), f"id {id_type}, n_shingles long, set_key binary, registers binary"
    ).checkpoint()
    named = sketches.where(F.col("id").isNotNull() & F.col("set_key").isNotNull())
    same = named.groupBy("set_key").agg(F.min("id").alias("node"))
    nodes = (
        named.join(same.select(F.col("node").alias("id"), "set_key"), ["id", "set_key"])
        .groupBy(F.col("id").alias("node"))
        .agg(F.max("n_shingles").alias("n"), F.max("registers").alias("registers"))
        .checkpoint()
    )
    members = _shared_buckets(nodes).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        near = _with_both(pairs, nodes, ["n", "registers"]).mapInArrow(partial(_plausible, similarity=percent / 100), pair)
        near = near.checkpoint()
        wanted = near.select(F.explode(F.array("node", "pivot")).alias("id")).distinct().checkpoint()
        full = texts.join(broadcast_if_small(wanted), "id").groupBy(F.col("id").alias("node")).agg(F.max("text").alias("text"))
        both = _with_both(near, full.checkpoint(), ["text"])
        return both.mapInArrow(partial(_confirmed, size=shingle, percent=percent), pair).checkpoint()

    links, tested, found = None, None, members.withColumn("component", F.col("node"))
    while True:
        pairs = _pivot_pairs(found)
        if tested is not None:
            pairs = pairs.join(tested, ["node", "pivot"], "left_anti")
        pairs = pairs.checkpoint()
        tested = pairs if tested is None else tested.unionByName(pairs)
        new = linked(pairs)
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        groups = connected_components(links, "node", "pivot").checkpoint()
        found = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = _unsettled(found).checkpoint()
    if not rest.isEmpty():
        new = linked(_rare_pairs(texts, rest, shingle, percent).checkpoint())
        if not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            groups = connected_components(links, "node", "pivot").checkpoint()
    classes = same
    if links is not None:
        classes = same.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")
    return (
        sketches.select("id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce(F.when(F.col("id").isNotNull(), F.col("node")), F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(bucket, node, met)`` for buckets of two nodes or more; ``met``: members of all a node's buckets."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(F.substring("registers", i * BAND + 1, F.lit(BAND)), i),
    )
    members = nodes.select("node", F.explode(bands).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    return shared.select("bucket", "node").join(met, "node")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each bucket's members with a pivot of another component.

    The pivot is the member that meets most others; once components exist, members outside its
    component are also compared with the one among them that meets most others.
    """
    central = F.max(F.struct("met", "node", "component"))
    first = members.groupBy("bucket").agg(
        central.alias("first"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    outside = members.join(first.where("low != high"), "bucket").where("component != first.component")
    second = outside.groupBy("bucket").agg(central.alias("second"))
    pairs = outside.select("node", F.col("first.node").alias("pivot")).unionByName(
        outside.join(second, "bucket").where("component != second.component").select("node", F.col("second.node").alias("pivot"))
    )
    return pairs.distinct()


def _unsettled(members: DataFrame) -> DataFrame:
    """``(id, component)`` of bucket members in several components that only pivots were compared with."""
    first = members.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("first"))
    others = members.join(first, "bucket").where("node != first.node")
    several = others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return others.join(several, "bucket").select(F.col("node").alias("id"), "component").distinct()


def _rare_pairs(texts: DataFrame, rest: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of different components that can be alike enough, by their rarest shingles.

    A pair's first common shingle bounds what the sets can share: no more than either has from there on.
    """
    rows = texts.join(broadcast_if_small(rest), "id").select("id", "component", "text")
    counted = rows.select("text").mapInArrow(partial(_counted, size=size), "counter long, n long")
    table = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    id_type = rows.schema["id"].dataType.simpleString()
    rare = rows.mapInArrow(
        partial(_rarest, size=size, percent=percent, counts=counts),
        f"node {id_type}, component {id_type}, n long, place long, shingle long",
    ).checkpoint()
    common = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return (
        rare.alias("a")
        .join(rare.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")))
        .where((100 + percent) * common >= percent * (F.col("a.n") + F.col("b.n")))
        .select(F.col("a.node").alias("node"), F.col("b.node").alias("pivot"))
        .distinct()
    )


def _with_both(pairs: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs with the columns of both nodes: ``node, pivot``, then each column of node and pivot."""
    mine = nodes.select("node", *[F.col(c).alias(f"a_{c}") for c in columns])
    other = nodes.select(F.col("node").alias("pivot"), *[F.col(c).alias(f"b_{c}") for c in columns])
    both = pairs.join(mine, "node").join(other, "pivot")
    return both.select("node", "pivot", *[f"{side}_{c}" for c in columns for side in "ab"])
