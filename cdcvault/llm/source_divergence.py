"""How far the sources of each language differ in their use of words.

Tasks fold whole documents into stripes: each term of a language, the number of documents that have it,
and its count in each source.  A full table of stripes is folded, and what is still too large is handed
on.  Spark merges the stripes by term, and the merged ones give the divergences directly, without a row
for each term and source.

All arithmetic is exact.  A group's count c of a term becomes p = 1 + floor(10^9 (c + 1) / (N + V)), with
N occurrences of V terms, and p diverges from q by floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcvault.llm.joins import broadcast_if_small
from cdcvault.llm.textarrays import byte_table, row_slices, text_bytes, word_edges

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
"""Ranks reported for the terms of a group."""
STRIPE_ROWS = 2_000_000
"""Counts that a task holds before it hands stripes on."""
CELLS = 1 << 21
"""Counts of terms by source that are compared at a time."""

# ASCII letters and all bytes of other characters belong to terms.
_LETTERS = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalpha()))
STRIPES = "lang int, term string, documents long, counts array<struct<source:int,n:long>>"


def _folded(group: np.ndarray, terms: pa.DictionaryArray, documents: np.ndarray, n: np.ndarray) -> pa.Table:
    """Sums of both numbers for each group and term."""
    size = max(len(terms.dictionary), 1)
    key, at = np.unique(group.astype(np.int64) * size + terms.indices.to_numpy(), return_inverse=True)
    sums = [np.zeros(len(key), np.int64) for _ in range(2)]
    for total, values in zip(sums, (documents, n)):
        np.add.at(total, at, values)
    return pa.table({"group": key // size, "term": terms.dictionary.take(pa.array(key % size)), "documents": sums[0], "n": sums[1]})


def _counted(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    group = batch.column(0).to_numpy()
    data, offsets = text_bytes(batch.column(1))
    for first, end in row_slices(offsets, 1 << 23):
        at = offsets[first : end + 1] - offsets[first]
        letters = _LETTERS[data[offsets[first] : offsets[end]]]
        begins, ends = word_edges(letters != 0, at)
        if not len(begins):
            continue
        edges = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(begins), pa.py_buffer(edges), pa.py_buffer(letters[letters != 0])).dictionary_encode()
        row = np.searchsorted(at, begins, "right") - 1
        size = len(terms.dictionary)
        key, n = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
        once = pa.DictionaryArray.from_arrays(pa.array((key % size).astype(np.int32)), terms.dictionary)
        yield _folded(group[first:end][key // size], once, np.ones(len(key), np.int64), n)


def _merged(tables: list[pa.Table]) -> pa.Table:
    whole = pa.concat_tables(tables)
    terms = whole["term"].combine_chunks().dictionary_encode()
    return _folded(whole["group"].to_numpy(), terms, whole["documents"].to_numpy(), whole["n"].to_numpy())


def _stripes(counts: pa.Table, lang_of: np.ndarray) -> pa.RecordBatch:
    group = counts["group"].to_numpy()
    terms = counts["term"].combine_chunks().dictionary_encode()
    size = max(len(terms.dictionary), 1)
    key = lang_of[group].astype(np.int64) * size + terms.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.diff(key[order], prepend=-1))
    stripes = pa.StructArray.from_arrays([pa.array(group[order].astype(np.int32)), pa.array(counts["n"].to_numpy()[order])], ["source", "n"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)).astype(np.int32)), stripes)
    documents = np.add.reduceat(counts["documents"].to_numpy()[order], begins)
    key = key[order][begins]
    return pa.RecordBatch.from_arrays(
        [pa.array((key // size).astype(np.int32)), terms.dictionary.take(pa.array(key % size)), pa.array(documents), lists],
        ["lang", "term", "documents", "counts"],
    )


def _fold(batches: Iterator[pa.RecordBatch], lang_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for counts in _counted(batch):
            held.append(counts)
            if sum(map(len, held)) > STRIPE_ROWS:
                held = [_merged(held)]
                if len(held[0]) > STRIPE_ROWS // 2:
                    yield _stripes(held.pop(), lang_of)
    if held:
        yield _stripes(_merged(held), lang_of)


def _rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), in two steps so that nothing overflows below 10^14 words."""
    high, rest = np.divmod((count + 1) * 32_000, total)
    return 1 + high * 31_250 + rest * 31_250 // total


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    apart = p - q
    return apart * apart // q


def _block(counts: np.ndarray, totals: np.ndarray, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Divergences of a block of terms by source: summed for each pair of sources, and from all sources together.

    Most terms are missing in most sources.  A missing term has the same rate wherever it is missing, so
    each source is first compared as if it had no term, and then only its own terms are set right.
    """
    rates, missing = _rate(counts, totals), _rate(np.zeros_like(totals), totals)
    pairs = np.zeros((len(totals), len(totals)), np.int64)
    for other in range(len(totals)):
        rate, n = np.unique(rates[:, other], return_counts=True)
        pairs[:, other] = _divergence(missing[:, None], rate) @ n
    for source in range(len(totals)):
        own = rates[counts[:, source] > 0]
        pairs[source] += (_divergence(own[:, source, None], own) - _divergence(missing[source], own)).sum(0)
    together = _rate(counts.sum(1), np.int64(whole))[:, None]
    return pairs, np.where((counts > 0) & (rates > together), _divergence(rates, together), -1)


def _diverge(batches: Iterator[pa.RecordBatch], groups: list[np.ndarray], totals: list[np.ndarray], whole: list[int]) -> Iterator[pa.RecordBatch]:
    """Per task: sums for each pair of groups, and each group's most diverging terms."""
    pairs = [np.zeros((len(g), len(g)), np.int64) for g in groups]
    best: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        langs, terms, lists = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
        sizes = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(batch)), sizes)
        source, n = (x.to_numpy() for x in lists.flatten().flatten())
        for lang in np.unique(langs).tolist():
            own, step = np.flatnonzero(langs == lang), max(1, CELLS // len(groups[lang]))
            for at in range(0, len(own), step):
                rows = own[at : at + step]
                place = np.full(len(batch), -1)
                place[rows] = np.arange(len(rows))
                here = place[row] >= 0
                counts = np.zeros((len(rows), len(groups[lang])), np.int64)
                np.add.at(counts, (place[row[here]], np.searchsorted(groups[lang], source[here])), n[here])
                sums, values = _block(counts, totals[lang], whole[lang])
                pairs[lang] += sums
                for i, group in enumerate(groups[lang].tolist()):
                    found = np.flatnonzero(values[:, i] >= 0)
                    if len(found) > MOST_TERMS:  # the last place can be shared; names decide below
                        least = np.partition(values[found, i], -MOST_TERMS)[-MOST_TERMS]
                        found = found[values[found, i] >= least]
                    new = [(-int(values[j, i]), terms[int(rows[j])].as_py().encode()) for j in found]
                    best[group] = sorted(best.get(group, []) + new)[:MOST_TERMS]
    for numbers, sums in zip(groups, pairs):
        one, other = (x.ravel() for x in np.meshgrid(numbers, numbers, indexing="ij"))
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in (one, other)), pa.nulls(len(one), pa.string()), pa.array(sums.ravel())], ["group", "other", "term", "value"])
    rows = [(group, term.decode(), -value) for group, found in best.items() for value, term in found]
    columns = list(zip(*rows)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.nulls(len(rows), pa.int32()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
        ["group", "other", "term", "value"],
    )


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``; null texts, languages and sources count as empty.

    Part ``pair`` compares each source with every other source of its language over all terms that at
    least `LEAST_DOCUMENTS` of the language's documents have.  Part ``term`` names the terms that a source
    uses more than its language does, the `MOST_TERMS` most diverging ones.  Ranks start at 1 with the
    greatest value; equal values are ranked by the item's bytes.  A language with one source has no
    pairs, and without terms all pairs have the value 0.
    """
    docs = docs.select(_text(text_column).alias("text"), _text(lang_column).alias("lang"), _text(source_column).alias("source"))
    names = docs.select("lang", "source").distinct().orderBy("lang", "source").collect()  # the result has a row for each two of them
    if not names:
        return docs.sparkSession.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    langs = sorted({r["lang"] for r in names}, key=str.encode)
    lang_of = np.array([langs.index(r["lang"]) for r in names])
    numbered = docs.sparkSession.createDataFrame([(i, int(lang_of[i]), r["lang"], r["source"]) for i, r in enumerate(names)], "group int, number int, lang string, source string")
    rows = docs.join(F.broadcast(numbered), ["lang", "source"]).select("group", "text")
    kept = (
        rows.mapInArrow(partial(_fold, lang_of=lang_of), STRIPES)
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.flatten(F.collect_list("counts")).alias("counts"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .select("lang", "term", "counts")
        .checkpoint()
    )
    terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    words = {r["source"]: r["n"] for r in kept.select(F.inline("counts")).groupBy("source").agg(F.sum("n").alias("n")).collect()}
    groups = [np.flatnonzero(lang_of == i) for i in range(len(langs))]
    occurrences = [np.array([words.get(g, 0) for g in own], np.int64) for own in groups]
    sizes = [terms.get(i, 0) for i in range(len(langs))]
    found = kept.mapInArrow(
        partial(_diverge, groups=groups, totals=[np.maximum(n + v, 1) for n, v in zip(occurrences, sizes)], whole=[max(int(n.sum()) + v, 1) for n, v in zip(occurrences, sizes)]),
        "group int, other int, term string, value long",
    ).checkpoint()

    other = numbered.select(F.col("group").alias("other"), "number", F.col("source").alias("item"))
    sums = found.where("other IS NOT NULL").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = (
        numbered.join(other, "number").where("group != other")
        .join(broadcast_if_small(sums), ["group", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    by_value = [F.col("value").desc(), F.col("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))
    top = (
        found.where("term IS NOT NULL").select("group", F.col("term").alias("item"), "value")
        .withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*by_value)))
        .where(F.col("rank") <= MOST_TERMS)
        .join(F.broadcast(numbered), "group")
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    )
    return ranked.unionByName(top)
