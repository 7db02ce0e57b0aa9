"""Language proportions of whole documents, inferred by expectation-maximisation.

The model holds how often each hashed n-gram of four letters occurs in each language, counted over
all labelled documents.  A document is a mixture: each of its words comes from one language, with a
likelihood given by the word's n-grams.  Expectation-maximisation finds the proportions; the set of
languages is the one whose likelihood, less a penalty for each further language, is best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.llm.textarrays import byte_table, row_slices, text_bytes

BUCKETS = 1 << 15
"""Hashed n-grams. The model that is sent to each task has this many numbers per language."""
UNKNOWN = "und"
ROUNDS = 12
PENALTY = 3.0
"""Log-likelihood that a further language must gain for each doubling of the text's words."""

# ASCII letters and all bytes of other characters belong to words.
_LETTERS = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalpha()))


@dataclass
class Grams:
    """Hashed n-grams of consecutive rows; word w has ``buckets[words[w]:words[w + 1]]``."""

    buckets: np.ndarray
    words: np.ndarray
    rows: np.ndarray


def gram_slices(column: pa.Array) -> Iterator[tuple[int, int, Grams]]:
    data, offsets = text_bytes(column)
    for first, end in row_slices(offsets):
        at = offsets[first : end + 1] - offsets[first]
        # A separator in front of each row keeps words and n-grams inside it.
        text = np.zeros(int(at[-1]) + end - first + 4, np.uint8)
        place = np.arange(int(at[-1])) + np.repeat(np.arange(1, end - first + 1), np.diff(at))
        text[place] = _LETTERS[data[offsets[first] : offsets[end]]]
        inside = text[1:-2] != 0  # an n-gram belongs to the word of its second letter
        wide = text.astype(np.uint32)
        code = (wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:])[inside]
        code *= np.uint32(0x9E3779B1)
        code ^= code >> 15
        code *= np.uint32(0x85EBCA6B)
        spots = np.flatnonzero(inside)
        begins = np.flatnonzero(text[spots] == 0)
        rows = np.searchsorted(at[1:] + np.arange(1, end - first + 1), spots[begins], "right")
        yield first, end, Grams((code >> 17).astype(np.int32), begins, rows)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for first, end, grams in gram_slices(batch.column(0)):
            sizes = np.diff(np.append(grams.words, len(grams.buckets)))
            names = sorted(set(langs[first:end]))
            number = np.array([names.index(x) for x in langs[first:end]])
            of = np.repeat(number[grams.rows], sizes)
            found = np.bincount(of * BUCKETS + grams.buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, n in zip(names, found):
                totals[name] = totals[name] + n if name in totals else n
    for name, n in totals.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen].astype(np.int64))],
            ["lang", "bucket", "n"],
        )


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray
    """Log-probability of each n-gram in each language, ``(BUCKETS, languages)``."""


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Model:
    """Counts the n-grams of all labelled texts. Rows without a text or a language teach nothing."""
    rows = labelled.select(F.col(text_column).cast("string"), F.col(lang_column).cast("string")).dropna()
    counts = rows.mapInArrow(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most BUCKETS rows for each language
    languages = sorted(set(table["lang"].to_pylist()))
    n = np.full((BUCKETS, len(languages)), 0.1, np.float64)
    if languages:
        number = np.searchsorted(languages, table["lang"].to_pylist())
        n[table["bucket"].to_numpy(), number] += table["n"].to_numpy()
    return Model(languages, np.log(n / n.sum(0)).astype(np.float32))


def proportions(grams: Grams, rows: int, model: Model) -> np.ndarray:
    """Share of each language in each row, zero for languages outside the chosen set."""
    n_lang = len(model.languages)
    shares = np.zeros((n_lang, rows), np.float32)
    if not len(grams.words) or not n_lang:
        return shares
    score = np.add.reduceat(model.scores[grams.buckets], grams.words).T
    best = score.max(0)
    chance = np.exp(np.ascontiguousarray(score - best))
    first = np.flatnonzero(np.diff(grams.rows, prepend=-1))
    full, sizes = grams.rows[first], np.diff(np.append(first, len(grams.rows)))
    n = sizes.astype(np.float32)

    def maximise(share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            part = chance * np.repeat(share, sizes, axis=1)
            total = part.sum(0) + np.float32(1e-30)
            share = np.add.reduceat(part / total, first, axis=1) / n
        total = (chance * np.repeat(share, sizes, axis=1)).sum(0) + np.float32(1e-30)
        return share, np.add.reduceat(np.log(total), first)

    everything, _ = maximise(np.full((n_lang, len(full)), 1 / n_lang, np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-everything, axis=0, kind="stable"), axis=0)
    chosen, least = np.zeros_like(everything), np.full(len(full), -np.inf)
    for k in range(1, n_lang + 1):
        start = np.where(rank < k, everything + np.float32(1e-6), 0)
        share, likelihood = maximise(start / start.sum(0), 4 if k > 1 else 0)
        value = likelihood - PENALTY * (k - 1) * np.log2(n + 1)
        better = value > least
        if not better.any():
            break
        chosen[:, better], least[better] = share[:, better], value[better]
    shares[:, full] = chosen
    return shares


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, grams in gram_slices(batch.column(1)):
            rows = batch.slice(first, end - first)
            shares = proportions(grams, end - first, model)
            plain = np.zeros(end - first, bool)
            if len(grams.words):
                plain[grams.rows] = True
            # Words without ASCII letters may consist of signs alone. The search ends at the first letter.
            for i in np.flatnonzero(plain).tolist():
                plain[i] = any(map(str.isalpha, rows.column(1)[i].as_py()))
            top = shares.argmax(0) if len(model.languages) else np.zeros(end - first, int)
            known = plain & (shares.max(0, initial=0) > 0)
            names = [model.languages[t] if k else UNKNOWN for t, k in zip(top.tolist(), known.tolist())]
            mixed = [
                [(model.languages[j], float(shares[j, i])) for j in np.flatnonzero(shares[:, i])] if known[i] else []
                for i in range(end - first)
            ]
            score = np.where(known, np.minimum(shares.max(0, initial=0), 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:1], pa.array(names, pa.string()), pa.array(score), pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                ["id", "lang_pred", "score", "languages"],
            )


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, lang_pred, score, languages``.

    ``languages`` maps each language of the chosen set to its share of the words, ``lang_pred`` is
    the largest and ``score`` its share.  A text that is null or has no letters is ``und`` with
    score 0, and so is every text if the model has no language.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {id_type}, lang_pred string, score double, languages map<string,double>"
    return rows.mapInArrow(partial(_predict, model=model), schema).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all documents that never teaches a model."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2
