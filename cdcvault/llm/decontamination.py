"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A window can only occur in a document
that holds all its words, so it is enough to look for its rarest one: the join key is a single
word, chosen by how often each benchmark word occurs in all documents.  Where that word stands in a
document fixes where the window would have to begin; windows that would leave the document are
dropped, and the others are compared word by word.

The benchmark is the query set.  It is read in blocks of at most ``BLOCK_WORDS`` words, and each
block is sent to the tasks that scan the documents; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcvault.llm.textarrays import byte_table, mix, word_slices

# Words are runs of letters, digits and characters beyond ASCII.
WORD_BYTES = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))
BLOCK_WORDS = 4_000_000


@dataclass
class Windows:
    """Different windows of a block of items, sorted by the hash of their rarest word.

    Window i occurs in the items ``owners[owner_bounds[i]:owner_bounds[i + 1]]``.
    """

    words: np.ndarray
    keys: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    items: list[str | None]
    maybe: np.ndarray


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Item ids, bounds and word hashes, a block of items at a time."""
    rows = benchmark.select(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    items, hashes = [], []
    for item, text in rows.toLocalIterator():
        words = next(word_slices(pa.array([text or ""]), WORD_BYTES)).hashes
        if len(words):
            items.append(item)
            hashes.append(words)
        if sum(map(len, hashes)) >= BLOCK_WORDS:
            yield items, np.cumsum([0] + [len(h) for h in hashes]), np.concatenate(hashes)
            items, hashes = [], []
    if items:
        yield items, np.cumsum([0] + [len(h) for h in hashes]), np.concatenate(hashes)


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFF)).astype(np.int64)


def _membership(hashes: np.ndarray) -> np.ndarray:
    """A table of low bits that quickly rules most other words out."""
    maybe = np.zeros(1 << 20, bool)
    maybe[_low_bits(hashes)] = True
    return maybe


def _occurrences(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts, maybe = np.zeros(len(vocabulary), np.int64), _membership(vocabulary)
    for batch in batches:
        for words in word_slices(batch.column(0), WORD_BYTES):
            found = words.hashes[maybe[_low_bits(words.hashes)]]
            at = np.searchsorted(vocabulary, found).clip(max=len(vocabulary) - 1)
            counts += np.bincount(at[vocabulary[at] == found], minlength=len(vocabulary))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])


def build_windows(items: list, bounds: np.ndarray, hashes: np.ndarray, counts: np.ndarray, size: int) -> Windows:
    """``counts``: how often each of the block's words occurs in the documents."""
    begins, lengths, owners, rarest = [], [], [], []
    for owner, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        length = min(size, high - low)
        views = np.lib.stride_tricks.sliding_window_view(counts[low:high], length)
        begins.append(np.arange(low, high - length + 1))
        lengths.append(np.full(len(views), length))
        owners.append(np.full(len(views), owner))
        rarest.append(views.argmin(1))
    begins, lengths, owners, rarest = (np.concatenate(x) for x in (begins, lengths, owners, rarest))
    keys = hashes[begins + rarest]
    sums = np.zeros(len(begins), np.uint64)
    for k in range(int(lengths.max())):
        sums += np.where(k < lengths, mix(hashes[np.minimum(begins + k, len(hashes) - 1)] + np.uint64(k)), np.uint64(0))
    order = np.lexsort((sums, lengths, keys))
    keys, begins, lengths, rarest, owners = (x[order] for x in (keys, begins, lengths, rarest, owners))
    first = np.flatnonzero(_differ_from_previous(hashes, begins, lengths))
    return Windows(
        hashes, keys[first], begins[first], lengths[first], rarest[first], owners, np.append(first, len(owners)), items, _membership(keys)
    )


def _differ_from_previous(hashes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each window has other words than the one before it."""
    differs = np.ones(len(begins), bool)
    differs[1:] = lengths[1:] != lengths[:-1]
    for k in range(int(lengths.max())):
        both = np.flatnonzero(~differs & (k < lengths))
        differs[both] = hashes[begins[both] + k] != hashes[begins[both - 1] + k]
    return differs


def matches(words: np.ndarray, doc_begin: np.ndarray, doc_end: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Begins in ``words`` and numbers of all windows that occur; the bounds are those of each word's document."""
    spots = np.flatnonzero(w.maybe[_low_bits(words)])
    low, high = np.searchsorted(w.keys, words[spots], "left"), np.searchsorted(w.keys, words[spots], "right")
    each = high - low
    total = int(each.sum())
    windows = np.repeat(low - (np.cumsum(each) - each), each) + np.arange(total)
    spots = np.repeat(spots, each)
    begins = spots - w.offsets[windows]
    fits = (begins >= doc_begin[spots]) & (begins + w.lengths[windows] <= doc_end[spots])
    begins, windows = begins[fits], windows[fits]
    for k in range(int(w.lengths.max())):
        inside = k < w.lengths[windows]
        at, item_at = np.where(inside, begins + k, 0), np.where(inside, w.begins[windows] + k, 0)
        same = ~inside | (words[at] == w.words[item_at])
        begins, windows = begins[same], windows[same]
    return begins, windows


def _scan(batches: Iterator[pa.RecordBatch], windows: Windows | None) -> Iterator[pa.RecordBatch]:
    """Adds the hits of one block of windows to rows ``id, text, n_words, hits, items``."""
    for batch in batches:
        before, names = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        counts = np.zeros(batch.num_rows, np.int64)
        for found in word_slices(batch.column(1), WORD_BYTES):
            sizes = np.diff(found.bounds)
            counts[found.first_row : found.first_row + len(found)] = sizes
            if windows is None or not len(found.hashes):
                continue
            begins, which = matches(found.hashes, np.repeat(found.bounds[:-1], sizes), np.repeat(found.bounds[1:], sizes), windows)
            rows = np.searchsorted(found.bounds, begins, "right") - 1
            order = np.argsort(rows, kind="stable")
            cut = np.flatnonzero(np.diff(rows[order])) + 1
            for mine in np.split(order, cut) if len(order) else []:
                row = int(rows[mine[0]])
                spans = zip((begins[mine] - found.bounds[row]).tolist(), windows.lengths[which[mine]].tolist())
                row += found.first_row
                before[row] = _merged([*zip(before[row][::2], before[row][1::2]), *((b, b + n) for b, n in spans)])
                held = [windows.owners[windows.owner_bounds[i] : windows.owner_bounds[i + 1]] for i in np.unique(which[mine])]
                owners = {windows.items[i] for i in np.unique(np.concatenate(held)).tolist()} - {None}
                names[row] = sorted({*names[row], *owners})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts), pa.array(before, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
            ["id", "text", "n_words", "hits", "items"],
        )


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans that cover the same words, as begin, end, begin, end..."""
    out: list[int] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: ``id_column, n_words, n_hit, items, hits``.

    ``n_hit`` counts the document's words inside any occurrence of a window, ``items`` lists the ids
    of the items whose windows occur, sorted as strings, and ``hits`` holds begin and end word of
    each covered stretch.  An item of fewer words than ``window`` is one window.  Texts without
    words (null, empty, punctuation only) neither hit nor are hit; items without an id hit, but are
    not listed.  Rows that repeat an id are judged one by one.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {id_type}, text string, n_words long, hits array<long>, items array<string>"
    empty = [F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items")]
    rows, blocks = texts.select("id", "text", *empty), 0
    for items, bounds, hashes in item_blocks(benchmark, item_column, item_text_column):
        vocabulary, places = np.unique(hashes, return_inverse=True)
        found = texts.select("text").mapInArrow(partial(_occurrences, vocabulary=vocabulary), "word long, n long")
        counts = np.zeros(len(vocabulary), np.int64)
        for word, n in found.groupBy("word").agg(F.sum("n")).collect():  # at most the block's words
            counts[word] = n
        rows = rows.mapInArrow(partial(_scan, windows=build_windows(items, bounds, hashes, counts[places], window)), schema)
        blocks += 1
    if not blocks:
        rows = rows.mapInArrow(partial(_scan, windows=None), schema)
    odd_minus_even = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")),
                                 lambda s, x: F.struct((s.n + s.sign * x).alias("n"), (-s.sign).alias("sign")), lambda s: s.n)
    return rows.select(F.col("id").alias(id_column), "n_words", odd_minus_even.alias("n_hit"), "items", "hits")
