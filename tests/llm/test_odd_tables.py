"""Every text job and pipeline stage over odd tables: nulls, long texts, repeated rows, no rows, extra columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cdcvault.llm import jobs
from cdcvault.session import scratch_folder

# Extra columns bear names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, node string, mix string, size int, spans string, _copy int"
PAGES = "page_id long, url string, html string, host string, text string, id long"
PROSE = "the quiet river runs past the old mill and every morning the miller counts the sacks of flour by the door "

JOBS = {
    "token_files": jobs.token_files,
    "document_languages": jobs.document_languages,
    "near_duplicate_documents": jobs.near_duplicate_documents,
    "document_secrets": jobs.document_secrets,
    "document_personal_data": jobs.document_personal_data,
    "mixed_documents": jobs.mixed_documents,
    "document_quality": jobs.document_quality,
    "contaminated_documents": jobs.contaminated_documents,
    "accepted_urls": jobs.accepted_urls,
    "page_texts": jobs.page_texts,
    "document_toxicity": jobs.document_toxicity,
    "vector_code_errors": jobs.vector_code_errors,
}
KEYS = {"accepted_urls": ("pages", "page_id"), "page_texts": ("pages", "page_id"), "vector_code_errors": ("embeddings", "vec_id")}


def write(spark, docs, pages, benchmark, labels):
    folder = scratch_folder(spark, "odd-tables")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(pages, PAGES).write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string, doc_id long").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, [float(i % 5)] * 8, i % 2 or None, "x", 1, 2) for i in range(len(docs))]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int, code string, error int, same int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, blank, letterless, very long, repeated and one-word texts."""
    long = " ".join(f"{w}{i % 97}" for i in range(30_000) for w in ("river", "mill"))
    texts = [None, "", " \n\t", "123 -- !", PROSE * 3, PROSE * 3, PROSE.upper() * 3, long, "x" * 200_000, "word", "naïve\0 😀 ﻿ text"]
    texts += [f"{PROSE}{i} " * 2 for i in range(5)]
    docs = [(i, t, "en" if i % 3 else None, "s" if i % 4 else None, None, 1, "n", "m", 1, None, 2) for i, t in enumerate(texts)]
    pages = [
        (0, None, None, "h", "t", 1), (1, "", "", None, None, None), (2, "no scheme", "<", "h", "t", 1), (3, "http://", "<p>a<p>b &amp; c", "h", "t", 1),
        (4, "https://a.com/x", "<html><body><p>" + PROSE * 2000 + "</p></body></html>", "h", "t", 1), (5, "https://a.com/x", "<!--", "h", "t", 1),
    ]
    return write(spark, docs, pages, [(1, None, 1), (2, "", 1), (None, PROSE, 1), (3, PROSE, 1), (3, PROSE, 1)], [(4, 1, 0, "t"), (5, None, None, None), (999, 0, 1, "t")])


@pytest.fixture(scope="module")
def empty(spark):
    return write(spark, [], [], [], [])


@pytest.mark.parametrize("name", JOBS)
def test_jobs_return_each_row_once(spark, odd, name):
    source, key = KEYS.get(name, ("documents", "doc_id"))
    got = sorted(r[key] for r in JOBS[name](spark, odd).collect())
    assert got == sorted(r[key] for r in jobs.table(spark, odd, source).collect())


@pytest.mark.parametrize("name", JOBS)
def test_jobs_take_empty_tables(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []


def test_vocabularies_of_odd_and_of_no_documents(spark, odd, empty):
    found = jobs.source_vocabularies(spark, odd)
    assert {(r["lang"], r["source"]) for r in found.where("part = 'pair'").collect()} == {("en", "s"), ("en", ""), ("", "s"), ("", "")}
    assert jobs.source_vocabularies(spark, empty).collect() == []


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    kept = {name: stage(spark, docs, odd) for name, stage in corpus_pipeline.STAGES}
    for name in list(kept)[:-1]:
        assert kept[name].columns == docs.columns, name
    found = {name: sorted(r["doc_id"] for r in rows.select("doc_id").collect()) for name, rows in kept.items()}
    assert not {0, 1, 2, 3} & set(found["language"]) and {4, 5, 6, 7} <= set(found["language"])
    assert {4, 5, 6} & set(found["near duplicates"]) == {4} and {0, 1, 2} <= set(found["near duplicates"])
    assert not {4, 5, 6} & set(found["decontamination"]) and {0, 7, 8, 9} <= set(found["decontamination"])
    assert found["token files"] == list(range(16))


def test_pipeline_of_no_documents(spark, empty):
    assert corpus_pipeline.run(spark, empty).where(F.col("doc_id").isNotNull()).count() == 0
