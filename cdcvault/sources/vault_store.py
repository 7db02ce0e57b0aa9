"""Insert-only vault storage on Parquet with all-or-nothing loads.

Layout under one root folder::

    <root>/<table>/load_id=<n>/part-*.parquet   vault tables and the load log
    <root>/_stage/<name>/                       raw stage and stored delta

Every load takes ``load_id = latest logged id + 1`` and writes each target
straight into ``<table>/load_id=<id>/`` with overwrite, then appends its log
rows under the same id as its last write.  Reads keep only ``load_id`` up to
the latest logged one, so the partitions of a load that stopped before its
log row are invisible, and its retry (which takes the same id) replaces them.
This assumes one writer per vault.  Writing a directory directly, rather than
through dynamic partition overwrite, matters: a retry that has no rows for a
table still replaces the failed attempt's files there.

Row counts come from the writes themselves through an ``Observation``.

A compaction (:mod:`cdcvault.plans.compaction`) rewrites the rows of all past loads of a table into
files bucketed by its hash key::

    <root>/_clustered/<table>-<name>/           one file per bucket
    <root>/t_layouts/layout_id=<n>/             which clustered files are in use, and up to which load

The manifest rows of all tables are written as one file, which switches every table at once.  Readers
take a table's rows up to the compacted load from its clustered files, and later ones from the loads'
own partitions.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_TABLE = "t_loads"
LOAD_ID = "load_id"

# The load log: the window of each finished load, plus the stream's id, the micro-batch id
# and the arrival counts of streaming loads (NULL for batch loads).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("src_system", T.StringType()),
        T.StructField("begin_dtm", T.TimestampNTZType()),
        T.StructField("end_dtm", T.TimestampNTZType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("unstamped", T.LongType()),
        T.StructField("staged", T.LongType()),
        # The table of newest versions after the load: its name, the load that wrote its last whole
        # copy, the copy's rows, and the rows appended since.
        T.StructField("state_table", T.StringType()),
        T.StructField("state_start", T.IntegerType()),
        T.StructField("state_copied", T.LongType()),
        T.StructField("state_added", T.LongType()),
    ]
)

LAYOUT_TABLE = "t_layouts"
LAYOUT_SCHEMA = "table_name string, path string, key string, buckets int, upto int, files_before bigint, files_after bigint"


def _with_load_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(LOAD_ID, T.IntegerType())])


# Hash keys are random hex digits: only a codec that codes single characters halves them.
CODEC = "zstd"
# Rows lie by key, and this version of the format stores a repeated text as a reference to the row before.
FORMAT = {"parquet.writer.version": "PARQUET_2_0"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def counted_write(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet to ``path`` and return the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**FORMAT).parquet(path, compression=CODEC)
    return int(obs.get.get("rows", 0))


def remove_folder(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class Vault:
    """A vault of insert-only tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()  # folders of rows that this object wrote; only these may be removed
        self.schemas: dict[str, T.StructType] = {LOG_TABLE: LOG_SCHEMA}
        for name, schema in (schemas or {}).items():
            self.register(name, schema)

    # -- layout -----------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, load_id: int) -> str:
        return f"{self.root}/{table}/{LOAD_ID}={load_id}"

    def stage_path(self, name: str) -> str:
        return f"{self.root}/_stage/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # -- creation ---------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType],
        log_seed: DataFrame | None = None,
    ) -> Vault:
        """A new vault with empty tables; ``log_seed`` holds earlier log rows.

        The seed rows (``table_name, src_system, begin_dtm, end_dtm``) become
        load 0, so a first load starts at the seeded watermark.
        """
        vault = cls(spark, root, schemas)
        seed = spark.createDataFrame([], LOG_SCHEMA)
        if log_seed is not None:
            seed = log_seed.select(
                *[
                    (F.col(f.name) if f.name in log_seed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in LOG_SCHEMA.fields
                ]
            )
        counted_write(seed, vault.partition_path(LOG_TABLE, 0))
        return vault

    def register(self, table: str, schema: T.StructType) -> None:
        known = self.schemas.get(table)
        if known is not None and known != schema:
            raise ValueError(f"table {table} is already registered with another schema")
        self.schemas[table] = schema

    def ensure_tables(self, schemas: dict[str, T.StructType]) -> None:
        for name, schema in schemas.items():
            self.register(name, schema)

    # -- reads ------------------------------------------------------------
    def _read_all(self, table: str) -> DataFrame:
        # A table no load has written yet reads as empty with its schema.
        if not path_exists(self.spark, self.table_path(table)):
            # Written so that the optimizer sees it is empty, and leaves out joins with it.
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in _with_load_id(self.schemas[table]).fields]
            return self.spark.range(1).where(F.lit(False)).select(*columns)
        return (
            self.spark.read.schema(_with_load_id(self.schemas[table]))
            .option("basePath", self.table_path(table))
            .parquet(self.table_path(table))
        )

    def log_with_ids(self) -> DataFrame:
        """Every committed log row with its ``load_id``."""
        return self._read_all(LOG_TABLE)

    def committed_load_id(self) -> int:
        """The latest logged load id; later partitions are uncommitted."""
        row = self.log_with_ids().agg(F.max(LOAD_ID).alias("m")).collect()[0]
        return int(row["m"]) if row["m"] is not None else 0

    def log_state(self, table_name: str, src_system: str):
        """``(latest load id, watermark)`` from one pass over the log.

        The watermark is the latest logged end for exactly this table and
        source system (NULL when none); every log row is committed, since the
        log row is a load's last write.
        """
        match = (F.col("table_name") == F.lit(table_name)) & (F.col("src_system") == F.lit(src_system))
        row = (
            self.log_with_ids()
            .agg(F.max(LOAD_ID).alias("m"), F.max(F.when(match, F.col("end_dtm"))).alias("w"))
            .collect()[0]
        )
        return (int(row["m"]) if row["m"] is not None else 0), row["w"]

    def read(self, table: str, upto: int | None = None, with_load_id: bool = False) -> DataFrame:
        """Committed rows of ``table`` (loads up to ``upto``, default the latest logged)."""
        return reduce(DataFrame.unionByName, self.pieces(table, upto, with_load_id))

    def pieces(self, table: str, upto: int | None = None, with_load_id: bool = False) -> list[DataFrame]:
        """The rows of :meth:`read` by how they are stored: those clustered by key, if any, and those of later loads.

        A join or a grouping by the key reads the clustered piece without a shuffle; a union of both would need one.
        """
        if upto is None:
            upto = self.committed_load_id()
        found = self._read_all(table).where(F.col(LOAD_ID) <= F.lit(upto))
        layout = None if table == LOG_TABLE else self.layouts().get(table)
        pieces = [found] if layout is None else [
            self._clustered(table, layout).where(F.col(LOAD_ID) <= F.lit(upto)),
            found.where(F.col(LOAD_ID) > F.lit(layout.upto)),
        ]
        return pieces if with_load_id else [piece.drop(LOAD_ID) for piece in pieces]

    # -- tables clustered by key --------------------------------------------
    def layouts(self) -> dict[str, Row]:
        """For each compacted table, its newest manifest row."""
        path = self.table_path(LAYOUT_TABLE)
        if not path_exists(self.spark, path):
            return {}
        rows = self.spark.read.schema(f"{LAYOUT_SCHEMA}, layout_id int").parquet(path)
        newest = rows.groupBy("table_name").agg(F.max_by(F.struct(*rows.columns), "layout_id").alias("row"))
        return {r.table_name: r.row for r in newest.collect()}

    def _clustered(self, table: str, layout: Row) -> DataFrame:
        # Only a table of the catalog tells Spark how files are bucketed; it is registered anew in each session.
        name = "clustered_" + hashlib.md5(layout.path.encode()).hexdigest()
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _with_load_id(self.schemas[table]).fields)
            place = layout.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION '{place}'"
            )
        return self.spark.table(name)

    def write_clustered(self, table: str, rows: DataFrame, key: str, buckets: int) -> str:
        """Write rows with their load ids into one file per bucket of ``key``; they are not in use yet."""
        path = f"{self.root}/_clustered/{table}-{uuid.uuid4().hex[:12]}"
        self.written.add(path)
        name = "clustered_" + hashlib.md5(path.encode()).hexdigest()
        dealt = rows.select(*_with_load_id(self.schemas[table]).names).repartition(buckets, key)
        dealt.write.format("parquet").options(compression=CODEC, **FORMAT).bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
        return path

    def use_clustered(self, rows: list[tuple]) -> None:
        """Put clustered files into use: one manifest file for all tables."""
        layout_id = max((r.layout_id for r in self.layouts().values()), default=0) + 1
        manifest = self.spark.createDataFrame(rows, LAYOUT_SCHEMA).coalesce(1)
        counted_write(manifest, f"{self.table_path(LAYOUT_TABLE)}/layout_id={layout_id}")

    def remove_replaced(self, table: str, upto: int, before: Row | None) -> None:
        """Remove what a compaction up to load ``upto`` replaced, as far as this object wrote it."""
        replaced = [self.partition_path(table, i) for i in range(1, upto + 1)] + ([before.path] if before else [])
        for path in self.written.intersection(replaced):
            remove_folder(self.spark, path)
            self.written.discard(path)

    def log(self, upto: int | None = None) -> DataFrame:
        return self.read(LOG_TABLE, upto).select(*[f.name for f in LOG_SCHEMA.fields])

    def batch_logged(self, table_name: str, src_system: str, stream_id: str | None, batch_id: int) -> bool:
        """Whether this stream's batch is committed; a new checkpoint counts its batches from 0 again."""
        hit = (
            self.log_with_ids()
            .where(
                (F.col("table_name") == F.lit(table_name))
                & (F.col("src_system") == F.lit(src_system))
                & F.col("stream_id").eqNullSafe(F.lit(stream_id))
                & (F.col("batch_id") == F.lit(batch_id))
            )
            .limit(1)
            .collect()
        )
        return bool(hit)

    # -- writes -----------------------------------------------------------
    def write(self, table: str, df: DataFrame, load_id: int) -> int:
        """Replace partition ``load_id`` of ``table`` with ``df``; return its rows."""
        if load_id <= 0:
            raise ValueError("load ids start at 1; 0 holds the empty tables and the log seed")
        names = [f.name for f in self.schemas[table].fields]
        self.written.add(self.partition_path(table, load_id))
        return counted_write(df.select(*names), self.partition_path(table, load_id))

    def clear_attempt(self, load_id: int, rewritten: set[str]) -> None:
        """Empty what a stopped attempt left under ``load_id`` in tables that its retry doesn't rewrite."""
        for table in set(self.schemas) - rewritten - {LOG_TABLE}:
            if path_exists(self.spark, self.partition_path(table, load_id)):
                self.write(table, self.spark.createDataFrame([], self.schemas[table]), load_id)

    def append_log(self, load_id: int, rows: list[tuple]) -> int:
        """Commit load ``load_id`` by writing its log rows."""
        width = len(LOG_SCHEMA)
        df = self.spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], LOG_SCHEMA)
        return counted_write(df, self.partition_path(LOG_TABLE, load_id))

    def write_stage(self, name: str, df: DataFrame) -> int:
        """Overwrite the stage ``name``; an empty input leaves an empty stage."""
        return counted_write(df, self.stage_path(name))

    def read_stage(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.stage_path(name))
