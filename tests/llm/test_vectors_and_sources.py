"""Vector codes, source divergences and toxicity against plain versions and held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cdcvault.llm import jobs, source_divergence, toxicity, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string"
DOCS = "doc_id long, text string, lang string, source string, term string"


def plain_codes(rows):
    """Codes and errors by comparing every part with every entry."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    parts = np.array([v for _, v in rows]).reshape(len(rows), 8, -1)
    entries = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        apart = ((parts[:, :, None] - entries[None]) ** 2).sum(-1)
        codes = apart.argmin(-1)
        if last:
            return {i: (c.tolist(), int(e)) for (i, _), c, e in zip(rows, codes, apart.min(-1).sum(1))}, entries
        for p in range(8):
            for k in set(codes[:, p].tolist()):
                entries[p, k] = parts[codes[:, p] == k, p].sum(0) // (codes[:, p] == k).sum()


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes_equal_a_full_search(spark, n):
    rng = np.random.default_rng(n)
    vectors = np.round(rng.normal(rng.integers(-3, 4, (n, 1)), 0.5, (n, 16)), 1)  # rounded, so that distances tie
    vectors[n // 2] = vectors[0]
    rows = [(3 * i, v, i % 3 or None, "x") for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [None] * 16, [float("nan")] + [0.0] * 15, [float("inf")] + [0.0] * 15, [1.0] * 8]
    table = spark.createDataFrame(rows + [(1000 * n + i, v, 1, "x") for i, v in enumerate(odd)], VECTORS).repartition(3)
    books = vector_codes.train(table)
    expected, entries = plain_codes([r[:2] for r in rows])
    assert (books[-1].entries == entries).all()
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in vector_codes.encode(table, books).collect()} == expected


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, 1, "x")], VECTORS)
    assert vector_codes.encode(table, vector_codes.train(table)).collect() == []


def plain_divergence(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    result = set()
    for lang, kept in ((lang, [w for w, n in found.items() if n >= 3]) for lang, found in documents.items()):
        groups = {s: [n[w] for w in kept] for (own, s), n in counts.items() if own == lang}

        def rates(n):
            return [1 + 10**9 * (x + 1) // (sum(n) + len(n)) for x in n]

        def far(p, q):
            return (p - q) ** 2 // q

        everything = rates([sum(n) for n in zip(*groups.values())])
        for source, n in groups.items():
            own = rates(n)
            pairs = sorted((-sum(map(far, own, rates(groups[o]))), o.encode()) for o in groups if o != source)
            terms = sorted((-far(p, q), w.encode()) for x, p, q, w in zip(n, own, everything, kept) if x and p > q)[:200]
            for part, items in (("pair", pairs), ("term", terms)):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def made_up_documents():
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in "abcdefgh" for b in "éoU" for c in "klmnpqrstv"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60))) + ", 12!", f"l{i % 2}", f"s{i * i % 7}") for i in range(300)]
    return rows + [(None, "l0", "silent"), ("", None, None), ("one ONE one", "alone", ""), ("one", "alone", None), ("one 1one", "alone", "")]


def test_source_divergence_equals_a_plain_count(spark):
    rows = made_up_documents()
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], DOCS).repartition(4)
    assert set(map(tuple, source_divergence.source_divergence(table).collect())) == plain_divergence(rows)


def test_stripes_handed_on_early_hold_the_same_counts(monkeypatch):
    rows = made_up_documents()[:300]
    langs = np.array([0, 1])
    batches = [pa.RecordBatch.from_arrays([pa.array([i % 2 for i in range(10)], pa.int32()), pa.array([r[0] for r in rows[at : at + 10]])], ["group", "text"]) for at in range(0, 300, 10)]

    def counts():
        found = defaultdict(Counter)
        stripes = list(source_divergence._fold(iter(batches), langs))
        for row in (r for b in stripes for r in b.to_pylist()):
            found[row["lang"], row["term"]].update({"documents": row["documents"]} | {c["source"]: c["n"] for c in row["counts"]})
        return len(stripes), found

    once, expected = counts()
    monkeypatch.setattr(source_divergence, "STRIPE_ROWS", 200)
    often, found = counts()
    assert once == 1 < often and found == expected


def test_rates_are_exact_for_very_many_words():
    n, total = np.array([0, 7, 3 * 10**12, 10**14 - 1]), 10**14
    assert source_divergence._rate(n, np.int64(total)).tolist() == [1 + 10**9 * (int(x) + 1) // total for x in n]


def test_held_out_toxic_documents_are_found(spark, data_dir):
    tables = f"{data_dir.rstrip('/')}/sf0.1"
    found = jobs.document_toxicity(spark, tables).join(jobs.table(spark, tables, "labels"), "doc_id").where("held_out")
    caught = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert caught[1] > 0.85 and caught[0] < 0.01


def test_terms_that_count_only_together(spark):
    # Neither made-up word is toxic alone, so no sum of single weights can tell the four kinds of text apart.
    kinds = [("zorgs", "flumpy", 1), ("zorgs", "garden", 0), ("people", "flumpy", 0), ("people", "garden", 1)]
    rows = [(i, f"some {a} were {b} on day {i}", label) for i, (a, b, label) in enumerate(kinds * 150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table.where("doc_id < 400"))).join(table.where("doc_id >= 400"), "doc_id")
    assert scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 190


def test_labels_of_one_kind_or_none_teach_no_terms(spark):
    table = spark.createDataFrame([(1, "a text", 1), (2, None, None), (3, "", 7)], "doc_id long, text string, toxic int")
    scores = {r["score"] for r in toxicity.score(table, toxicity.fit(table)).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1
