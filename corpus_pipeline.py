"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of ``docs``, with the same
columns; the last one returns a row per document of the token files.  `run` stores each stage's
result in the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcvault.llm import jobs
from cdcvault.llm.decontamination import benchmark_hits
from cdcvault.llm.languages import UNKNOWN, fit, held_out, identify
from cdcvault.llm.mixing import mix, mixing_plan
from cdcvault.llm.near_duplicates import near_duplicates
from cdcvault.llm.token_blocks import token_documents, write_token_files
from cdcvault.session import configure, scratch_folder

LEAST_SHARE = 1 / 3
"""A document's main language must make up this share of its words."""


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that have no main language."""
    found = identify(docs, fit(docs.where(~held_out())))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SHARE)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose sets of five-word sequences are four fifths alike."""
    dropped = near_duplicates(docs, shingle=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    hits = benchmark_hits(docs, jobs.table(spark, tables_dir, "benchmark"))
    return docs.join(hits.where(jobs.contaminated()).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents until each source has its share of the words."""
    taken = "_" * max(map(len, docs.columns)) + "taken"  # longer than any column's name
    mixed = mix(docs, mixing_plan(docs), into=taken)
    copies = F.array_repeat(F.lit(1), F.col(f"{taken}.copies").cast("int"))
    return mixed.select(*docs.columns, F.explode(copies).alias(taken)).drop(taken)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the documents' token ids and reports what the files hold."""
    path = scratch_folder(spark, "corpus")
    write_token_files(docs, path, jobs.tokenizer_file(), jobs.END_OF_TEXT)
    return token_documents(spark, path)


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_by_source),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    configure(spark)
    docs = jobs.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_folder(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
