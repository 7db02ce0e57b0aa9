"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by k-means on all vectors, in integers, so that results don't depend on how rows
are split.  The search for the nearest entry treats an entry and its parts as a ball:

* Only entries nearer than twice the ball's radius can take parts from it; these are its neighbours.
* A part nearer to its entry than half the way to the nearest neighbour stays: the stable core.
* Any other part lies in a ring between two neighbours' half distances, and is compared exactly with
  the neighbours inside its ring alone.

Tasks keep nothing between rounds.  A round follows each part from its first entry through all earlier
codebooks, which costs little, as most parts soon lie in a stable core; a lost task is just run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 24
"""Greatest size of an integer component; squared distances stay exact below it."""


@dataclass
class Book:
    """Codebook entries ``(parts, entries, width)``; each entry's neighbours, nearest first, with squared distances."""

    entries: np.ndarray
    neighbours: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, radius: np.ndarray | None = None) -> Book:
        """``radius`` bounds how far each entry's parts can lie from it; without it all entries are neighbours."""
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(-1)
        never = np.iinfo(np.int64).max
        apart[:, np.arange(apart.shape[1]), np.arange(apart.shape[1])] = never
        if radius is not None:
            apart = np.where(np.sqrt(apart) > 2 * radius[:, :, None] + 1, never, apart)
        order = np.argsort(apart, axis=-1, kind="stable")
        return cls(entries, order, np.take_along_axis(apart, order, -1))


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(-1)


def nearest(parts: np.ndarray, held: np.ndarray, entries: np.ndarray, neighbours: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, given the entry that holds it; ties go to the lower number."""
    best, error = held.copy(), _squared(parts, entries[held])
    reach = 4 * error  # an entry further than twice the own distance can't be nearer
    rows = np.arange(len(parts))
    for rank in range(len(entries) - 1):
        rows = rows[distances[held[rows], rank] <= reach[rows]]
        if not len(rows):
            break
        other = neighbours[held[rows], rank]
        found = _squared(parts[rows], entries[other])
        better = (found < error[rows]) | (found == error[rows]) & (other < best[rows])
        best[rows[better]], error[rows[better]] = other[better], found[better]
    return best, error


def _integers(column: pa.Array) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(column), PARTS, -1)


def _followed(vectors: np.ndarray, books: list[Book]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances ``(parts, vectors)`` after the last of ``books``."""
    codes, errors = np.zeros((PARTS, len(vectors)), np.int64), np.zeros((PARTS, len(vectors)), np.int64)
    for book in books:
        for p in range(PARTS):
            codes[p], errors[p] = nearest(vectors[:, p], codes[p], book.entries[p], book.neighbours[p], book.distances[p])
    return codes, errors


def _sums(batches: Iterator[pa.RecordBatch], books: list[Book]) -> Iterator[pa.RecordBatch]:
    parts, entries, width = books[-1].entries.shape
    total, radius = np.zeros((parts, entries, width + 1), np.int64), np.zeros((parts, entries), np.int64)
    for batch in filter(len, batches):
        vectors = _integers(batch.column(0))
        codes, errors = _followed(vectors, books)
        for p in range(parts):
            total[p, :, 0] += np.bincount(codes[p], minlength=entries)
            np.add.at(total[p, :, 1:], codes[p], vectors[:, p])
            np.maximum.at(radius[p], codes[p], errors[p])
    cells = np.arange(parts * entries, dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * (width + 1)), pa.array(total.ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(cells), lists, pa.array(radius.ravel())], ["cell", "sums", "radius"])


def _complete(vectors: DataFrame, vector_column: str, length: int | None = None) -> DataFrame:
    numbers = F.col(vector_column).cast("array<double>")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sized = F.size(numbers) > 0 if length is None else F.size(numbers) == length
    return vectors.where(numbers.isNotNull() & sized & ~bad)


def train(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> list[Book]:
    """Codebooks of all rounds, the final one last; no codebook if no vector is complete.

    The parts of the lowest ids' vectors are the first entries, so fewer vectors than `ENTRIES` make
    fewer entries.  An entry that holds no part stays as it is.  Vectors that are null, empty or hold a
    null or non-finite component teach nothing, nor do those of another length than the lowest id's.
    """
    numbers = F.col(vector_column).cast("array<double>")

    def lowest_of(rows: DataFrame, n: int) -> pa.ChunkedArray:
        return rows.orderBy(F.col(id_column).asc_nulls_last(), numbers).select(numbers.alias("v")).limit(n).toArrow()["v"]

    first = lowest_of(_complete(vectors, vector_column), 1)
    if not len(first):
        return []
    if len(first[0]) % PARTS:
        raise ValueError(f"vectors must have a multiple of {PARTS} components")
    whole = _complete(vectors, vector_column, len(first[0]))
    lowest = lowest_of(whole, ENTRIES)
    entries = _integers(lowest.combine_chunks()).transpose(1, 0, 2)
    books = [Book.of(entries)]
    column = whole.select(numbers.alias("v"))
    for _ in range(ROUNDS):
        found = column.mapInArrow(partial(_sums, books=books), "cell int, sums array<long>, radius long")
        width = entries.shape[2] + 1
        sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
        table = found.groupBy("cell").agg(F.max("radius").alias("radius"), *sums).orderBy("cell").toArrow()  # a row per entry
        total = np.stack([table[f"s{i}"].to_numpy() for i in range(width)], -1).reshape(*entries.shape[:2], width)
        n = total[:, :, :1]
        moved = np.where(n > 0, total[:, :, 1:] // np.maximum(n, 1), entries)
        radius = np.sqrt(table["radius"].to_numpy().reshape(entries.shape[:2])) + np.sqrt(_squared(moved, entries))
        entries = moved
        books.append(Book.of(entries, radius))
    return books


def _codes(batches: Iterator[pa.RecordBatch], books: list[Book]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        codes, errors = _followed(_integers(batch.column(2)), books)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(codes.shape[1] + 1, dtype=np.int32) * PARTS), pa.array(codes.T.astype(np.int32).ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists, pa.array(errors.sum(0))], ["id", "label", "codes", "error"])


def encode(vectors: DataFrame, books: list[Book], id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per complete vector: ``id_column, label_column, codes, error``.

    ``codes`` holds the entry's number for each part, ``error`` the squared distances to them, summed.
    Vectors that `train` passes over are left out.  Without codebooks there is no row.
    """
    types = {name: vectors.schema[name].dataType.simpleString() for name in (id_column, label_column)}
    length = PARTS * books[-1].entries.shape[2] if books else 0
    rows = _complete(vectors, vector_column, length).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("v")
    )
    schema = f"id {types[id_column]}, label {types[label_column]}, codes array<int>, error long"
    return rows.mapInArrow(partial(_codes, books=books), schema).toDF(id_column, label_column, "codes", "error")
