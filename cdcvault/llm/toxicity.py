"""Toxicity of whole documents, by a factorization machine over hashed terms.

Terms are whole words and runs of six bytes inside words.  The machine gives each term a weight and a
short vector; the product of two terms' vectors is the weight of their meeting in one text, so an
insult beside the name of a group can count for more than the sum of both.

All labelled documents choose the terms: those whose presence says most about the label.  The machine
itself is fitted on a sample of at most about `SAMPLE` documents of each label, weighted so that the
sample stands for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.llm.textarrays import byte_table, mix, row_slices, text_bytes, word_slices

BITS = 18
"""Terms are hashed to this many bits."""
TERMS = 2048
"""Terms that the machine knows."""
FACTORS = 8
SAMPLE = 5000
ROUNDS = 15
RUN = 6

_U64 = np.uint64
# ASCII letters and all bytes of other characters belong to words.
_LETTERS = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalpha()))


def _runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of bytes inside a word; the word's edges count as bytes of their own."""
    rows = len(at) - 1
    text = np.zeros(len(data) + rows + RUN, _U64)  # a separator in front of each row
    row = np.repeat(np.arange(rows), np.diff(at))
    text[np.arange(len(data)) + row + 1] = _LETTERS[data]
    n = len(text) - RUN + 1
    inner = np.ones(n, bool)
    code = np.zeros(n, _U64)
    for i in range(RUN):
        part = text[i : i + n]
        code |= part << _U64(8 * i)
        if 0 < i < RUN - 1:
            inner &= part != 0
    spots = np.flatnonzero(inner)
    return np.searchsorted(at[1:] + np.arange(1, rows + 1), spots + 1, "right"), mix(code[spots])


def term_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first:end`` with the row and the hashed term of every occurrence in them."""
    data, offsets = text_bytes(column)
    for (first, end), words in zip(row_slices(offsets), word_slices(column, _LETTERS)):
        row, runs = _runs(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        of_words = np.repeat(np.arange(end - first), np.diff(words.bounds))
        terms = np.concatenate([words.hashes, runs]) >> _U64(64 - BITS)
        yield first, end, np.concatenate([of_words, row]), terms.astype(np.int64)


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, _, row, term in term_slices(batch.column(0)):
            once = np.sort(row << BITS | term)
            once = once[np.diff(once, prepend=-1) > 0]
            key = toxic[first + (once >> BITS)].astype(np.int64) << BITS | once & (1 << BITS) - 1
            found += np.bincount(key, minlength=2 << BITS).reshape(2, -1)
    seen = np.flatnonzero(found.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, found[:, seen])], ["term", "clean", "toxic"])


@dataclass
class Model:
    """``place`` maps a hashed term to its row in ``weights`` and ``factors``, or to -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _information(having: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How much knowing that a document has the term says about its label, in nats over all documents."""
    joint = np.stack([having, documents[:, None] - having]) + 0.5
    total = joint.sum((0, 1))
    expected = joint.sum(0, keepdims=True) * joint.sum(1, keepdims=True) / total
    return (joint * np.log(joint / expected)).sum((0, 1))


def _vectors(column: pa.Array, place: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Known terms of each row with their values: damped counts, at most of length 1 together."""
    for first, end, row, term in term_slices(column):
        known = place[term]
        key, n = np.unique((row * TERMS + known)[known >= 0], return_counts=True)
        row, value = key // TERMS, 1 + np.log(n)
        length = np.sqrt(np.bincount(row, value * value, minlength=end - first))
        yield first, end, row, key % TERMS, (value / np.maximum(length, 1)[row]).astype(np.float32)


def _examples(batches: Iterator[pa.RecordBatch], place: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, row, term, value in _vectors(batch.column(0), place):
            at = pa.array(np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (term.astype(np.int16), value)]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), *columns], ["toxic", "terms", "values"])


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learns from all rows with a label of 0 or 1; a null text counts as empty.

    Without rows of both labels the model knows no terms and gives every text the labels' mean.
    """
    label = F.col(label_column).cast("int")
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), label.alias("toxic")).where(F.col("toxic").isin(0, 1))
    documents = np.zeros(2, np.int64)
    for toxic, n in rows.groupBy("toxic").count().collect():
        documents[toxic] = n
    place = np.full(1 << BITS, -1, np.int16)
    mean = (documents[1] + 0.5) / (documents.sum() + 1)
    model = Model(place, float(np.log(mean / (1 - mean))), np.zeros(TERMS, np.float32), np.zeros((TERMS, FACTORS), np.float32))
    if not documents.all():
        return model
    counts = rows.mapInArrow(_documents_with, "term int, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    table = counts.orderBy("term").toArrow()  # at most one row per hashed term
    having = np.stack([table["clean"].to_numpy(), table["toxic"].to_numpy()]).astype(float)
    best = np.argsort(-_information(having, documents.astype(float)), kind="stable")[:TERMS]
    place[table["term"].to_numpy()[best]] = np.arange(len(best))

    share = np.minimum(SAMPLE / documents, 1)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.when(F.col("toxic") == 1, int(share[1] * (1 << 30))).otherwise(int(share[0] * (1 << 30)))
    sample = rows.where(chosen).mapInArrow(partial(_examples, place=place), "toxic int, terms array<short>, values array<float>").toArrow()
    return _machine(sample, share, model)


def _machine(sample: pa.Table, share: np.ndarray, model: Model) -> Model:
    toxic = sample["toxic"].to_numpy()
    order = np.random.default_rng(5).permutation(len(toxic))
    x = np.zeros((len(toxic), TERMS), np.float32)
    terms = sample["terms"].combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy())
    x[np.repeat(np.arange(len(toxic)), sizes), terms.flatten().to_numpy()] = sample["values"].combine_chunks().flatten().to_numpy()
    weight = (1 / share)[toxic]
    weight = (weight / weight.mean()).astype(np.float32)
    values = [np.float32(model.bias), model.weights, np.random.default_rng(7).normal(0, 0.05, model.factors.shape).astype(np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(ROUNDS):
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            part, (bias, linear, factors) = x[rows], values
            squares, sums = part * part, part @ factors
            miss = (_chance(bias + part @ linear + ((sums**2).sum(1) - squares @ (factors**2).sum(1)) / 2) - toxic[rows]) * weight[rows] / len(rows)
            miss = miss.astype(np.float32)
            slopes = [miss.sum(), part.T @ miss + 1e-5 * linear, part.T @ (miss[:, None] * sums) - factors * (squares.T @ miss)[:, None] + 1e-5 * factors]
            step += 1
            for i, slope in enumerate(slopes):
                first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.99 * second[i] + 0.01 * slope * slope
                values[i] = values[i] - np.float32(0.02) * (first[i] / np.float32(1 - 0.9**step)) / (np.sqrt(second[i] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return Model(model.place, float(values[0]), values[1].astype(np.float32), values[2].astype(np.float32))


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, row, term, value in _vectors(batch.column(1), model.place):
            z = model.bias + np.bincount(row, model.weights[term] * value, minlength=end - first)
            for factor in model.factors.T:
                part = factor[term] * value
                z += (np.bincount(row, part, minlength=end - first) ** 2 - np.bincount(row, part * part, minlength=end - first)) / 2
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(_chance(z))], ["id", "score"])


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, score``, the chance from 0 to 1 that it is toxic.

    A null or empty text, or one without known terms, gets the chance of a text that has none.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(partial(_scores, model=model), f"id {id_type}, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all documents whose labels never teach a model."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0
