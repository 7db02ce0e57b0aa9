"""Reading change feeds.

:func:`cdc_scan` reads a Parquet feed and checks its declared columns and
types from the file footers before any row is read; a missing or retyped
column is an error rather than a silent NULL.  :func:`jdbc_window` reads one
load window from a database table with the window condition in the query the
database runs, so rows outside it are never transferred.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcvault.functions.time import ntz_text


SOURCE_FILE = "_source_file"


class SchemaMismatch(ValueError):
    """The source does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name!r}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name!r} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: Iterable[str], declared: T.StructType) -> None:
    """Check every file's own footer: a reader would fill a column that one file lacks with NULL.

    Footers are read a few at a time from the driver; no rows are.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    to_spark = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf()
    )

    def check(file: str) -> None:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            found = to_spark.convert(reader.getFileMetaData().getSchema())
        finally:
            reader.close()
        check_schema(T.StructType.fromJson(json.loads(found.json())), declared, file)

    with ThreadPoolExecutor(max_workers=16) as pool:
        for _ in pool.map(check, files):
            pass


def cdc_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The feed at ``path`` with exactly the declared columns, in declared order.

    Values pass through unchanged: no trimming, case change or Unicode
    normalisation, and timestamps stay ``timestamp_ntz``.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    files = df.inputFiles()
    if len(files) > 1:
        check_files(spark, files, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def feed_stream(spark: SparkSession, directory: str, file_pattern: str, schema: T.StructType, **options):
    """The feed files matching ``file_pattern`` in ``directory`` as a stream.

    A file stream source watches a directory; the pattern picks the feed's
    files among others kept there.  Each row names its file in ``_source_file``,
    so that a load can check the files of its micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(directory).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def window_query(table: str, columns: Iterable[str], stamp: str, begin: str | datetime, end: str | datetime) -> str:
    """The query for one load window. Column names are quoted: feeds have some like ``date`` or ``mcc-code``."""

    def quoted(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    return (
        f"SELECT {', '.join(map(quoted, columns))} FROM {table} "
        f"WHERE {quoted(stamp)} > TIMESTAMP '{ntz_text(begin)}' AND {quoted(stamp)} <= TIMESTAMP '{ntz_text(end)}'"
    )


def jdbc_window(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    stamp: str,
    begin: str | datetime,
    end: str | datetime,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One load window of a database table: ``begin < stamp <= end``.

    The window condition is part of the query sent to the database, and the
    declared column list is the only projection, so the database transfers
    only the window's rows and columns.  Timestamps are read without time
    zone.  Optional ``partition_column`` bounds split the read over several
    connections.
    """
    query = window_query(table, schema.names, stamp, begin, end)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) window_rows")
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
