"""Ready-made jobs over the text tables: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator to its whole table and reports the result row by row; texts, spans
and files are reduced to counts and checksums that can be compared between runs.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcvault.llm import decontamination, languages, main_text, mixing, near_duplicates, personal_data, quality_rules, secrets, source_divergence, token_blocks, toxicity, url_filter, vector_codes
from cdcvault.llm.joins import broadcast_if_small
from cdcvault.session import configure, scratch_folder

END_OF_TEXT = 2
URL_RULES = (
    ("com/", True),
    ("example.com/en/", False),
    ("www.example.com/en/", True),
    ("net/es/", False),
    ("net/fr/", False),
)
"""Hosts and paths with whether they are accepted."""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's JSON text, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _spans(found: str, kinds: Column | None = None) -> Column:
    """``kind:begin:end`` of each span, joined by commas; only those of some kinds if given."""
    spans = F.filter(found, lambda s: F.array_contains(kinds, s.kind)) if kinds is not None else F.col(found)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.end)), ",")


def _count(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s.kind == kind)).cast("long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents into token files and reports what the files hold for each document."""
    path = scratch_folder(spark, "token-files")
    token_blocks.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(), END_OF_TEXT)
    return token_blocks.token_documents(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by a model that a quarter of the documents never taught."""
    docs = table(spark, tables_dir, "documents")
    model = languages.fit(docs.where(~languages.held_out()))
    found = languages.identify(docs, model)
    return found.select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least four fifths alike."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle=2, percent=80)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    fixed = F.array(*map(F.lit, secrets.KINDS[:3]))
    return found.select(
        "doc_id",
        *[_count("secrets", kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(_spans("secrets", fixed), 256).alias("base_sha256"),
        _spans("secrets").alias("spans"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages; a twentieth of the words makes one contaminated."""
    hits = decontamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth or more of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, mixing.mixing_plan(docs))
    return mixed.select("doc_id", *[f"mix.{c}" for c in ("size", "source_size", "target", "taken", "copies")])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document, and whether fixed limits and learned rules keep it."""
    statistics = quality_rules.text_statistics(table(spark, tables_dir, "documents")).checkpoint()
    rules = quality_rules.learn_rules(statistics, table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~quality_rules.low_quality(rules)).alias("kept"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    fixed = F.array(*map(F.lit, personal_data.EXACT))
    return found.select(
        "doc_id",
        *[_count("spans", kind).alias(f"n_{kind}") for kind in personal_data.EXACT],
        F.sha2(_spans("spans", fixed), 256).alias("base_sha256"),
        _spans("spans").alias("spans"),
    )


def accepted_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by how the URL is written."""
    found = url_filter.filter_urls(table(spark, tables_dir, "pages"), URL_RULES)
    verdict = F.when(F.col("accepted"), "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages, url_filter.host_of(F.col("url")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, by a model that a fifth of the documents never taught."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~toxicity.held_out())
    model = toxicity.fit(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out().alias("held_out"), "score", predicted.alias("predicted"))


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors with the error of each one and of all that share its label."""
    vectors = table(spark, tables_dir, "embeddings")
    books = vector_codes.train(vectors)
    final = books[-1].entries.ravel().tolist() if books else []
    coded = vector_codes.encode(vectors, books).checkpoint()
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(table(spark, tables_dir, "documents"))
