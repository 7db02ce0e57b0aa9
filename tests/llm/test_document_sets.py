"""Near duplicates and benchmark passages, against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from cdcvault.llm.decontamination import benchmark_hits, build_windows
from cdcvault.llm.near_duplicates import near_duplicates, shingle_sets, sketch
from cdcvault.llm.textarrays import word_slices

TABLE = "doc_id long, text string, registers string"


def made_up_texts(seed=5):
    """Texts with exact copies and copies in which some words differ."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 6)):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in base]
            texts.append(" ".join(copy))
    return texts + [texts[0], texts[0].upper(), None, "", " \n", "one", "One", "two words"]


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(100 - i, t, "another column") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, TABLE), shingle=2).collect()}
    sets = {}
    for doc, text, _ in rows:
        words = (text or "").lower().split()
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    component = {doc: doc for doc in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {d: new if c == old else c for d, c in component.items()}
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(sets[d]), c, c == d) for d, c in component.items()
    }


def test_near_duplicates_among_half_similar_texts(spark):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(240)]
    own = [[f"d{d}w{i}" for i in range(40)] for d in range(300)]
    texts = [" ".join(template + words) for words in own]
    planted = rng.sample(range(300), 40)
    texts += [" ".join(template + own[d][:12] + [f"c{d}w{i}" for i in range(28)]) for d in planted]  # made-up edited copies
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, TABLE), shingle=2).collect()}
    assert got == {i: i for i in range(300)} | {300 + k: d for k, d in enumerate(planted)}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], TABLE)).count() == 0
    rows = [(1, None, None), (1, None, None), (None, "same text", None), (2, "same text", None)]
    found = near_duplicates(spark.createDataFrame(rows, TABLE)).collect()
    assert len(found) == 4 and all(r["kept"] for r in found)


def test_registers_agree_about_as_often_as_sets():
    words = [f"v{i}" for i in range(1000)]
    column = pa.array([" ".join(words), " ".join(words[:900])])
    a, b = sketch([s for w in word_slices(column) for s in shingle_sets(w, 1)])
    assert abs(np.mean(a == b) - 0.9) < 0.12
    assert (np.maximum(a, b) == a).all()  # the union's registers are the maxima


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 13, 20])))) for i in range(10)] + [(10, None), (11, "?!")]
    texts = [None, "", "...", "word1"]
    for _ in range(40):
        passage = rng.choice(items[:10])[1].split()
        cut = rng.randint(0, 3)
        texts.append(" , ".join([*rng.choices(words, k=rng.randint(0, 30)), *passage[cut:], *rng.choices(words, k=5)]).upper())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        have, hit, found = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for item, passage in items:
            want = re.findall("[a-z0-9]+", passage or "")
            size = min(13, len(want))
            for w in range(len(want) - size + 1 if size else 0):
                for at in range(len(have) - size + 1):
                    if have[at : at + size] == want[w : w + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        assert got[i] == (len(have), len(hit), sorted(found))


def test_no_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"]) for r in rows) == [(1, 2, 0), (2, 0, 0)]


def test_items_that_share_a_prompt_share_its_windows():
    prompt = np.arange(20, dtype=np.uint64)
    items = [np.append(prompt, np.uint64(100 + i)) for i in range(500)]
    bounds = np.arange(501) * 21
    found = build_windows(list(range(500)), bounds, np.concatenate(items), np.ones(21 * 500, np.int64), 13)
    assert len(found.keys) == 8 + 500  # eight windows of the prompt, and one more for each item
    sizes = np.diff(found.owner_bounds)
    assert sorted(sizes.tolist()) == [1] * 500 + [500] * 8
    assert all(len(set(found.owners[a:b])) == b - a for a, b in zip(found.owner_bounds, found.owner_bounds[1:]))


def test_only_white_space_parts_the_words_of_near_duplicates(spark):
    rows = [(1, "a\0b c d", None), (2, "A\0B C d", None), (3, "a b c d", None)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, TABLE), shingle=2).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (3, 3)}
