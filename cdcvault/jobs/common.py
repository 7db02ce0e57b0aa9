"""Shared pieces of the ready-made jobs.

Every job takes ``(spark, tables_dir)``: the folder that holds the input
tables as ``<name>.parquet`` (the change feeds ``transactions_changes`` and
``categories_changes``, the load log ``t_loads``, and ``events``).  Jobs that
need a loaded vault build one under the session's checkpoint folder; vaults
built by the standard load sequences are kept per input folder for the life
of the process, since a vault is immutable once its loads are logged.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cdcvault.plans.load import run_load
from cdcvault.presets import CATEGORIES, EVENTS, TRANSACTIONS
from cdcvault.session import configure, scratch_folder
from cdcvault.sources.feed import cdc_scan
from cdcvault.sources.vault_store import Vault, path_exists
from cdcvault.spec import FeedModel

# Default window of the jobs: from the log's watermark up to this end.
DEFAULT_END = datetime(2026, 7, 1)
# Ends of the standard three consecutive loads.
THREE_ENDS = (datetime(2024, 9, 1), datetime(2025, 6, 1), datetime(2026, 7, 1))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def transactions_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return cdc_scan(spark, table_path(tables_dir, "transactions_changes"), TRANSACTIONS.schema)


def categories_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return cdc_scan(spark, table_path(tables_dir, "categories_changes"), CATEGORIES.schema)


def events_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return cdc_scan(spark, table_path(tables_dir, "events"), EVENTS.schema)


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "t_loads"))


def new_vault(spark: SparkSession, tables_dir: str, model: FeedModel = TRANSACTIONS, seed_log: bool = True) -> Vault:
    """An empty vault whose log starts as the given load log (or empty)."""
    configure(spark)
    seed = load_log(spark, tables_dir) if seed_log else None
    return Vault.create(spark, scratch_folder(spark, "vault"), model.table_schemas(), seed)


def input_version(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> tuple:
    """Files of the named tables with their sizes and times of change."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = hadoop.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


_built: dict[tuple, Vault] = {}
_lock = threading.Lock()


def vault_after_loads(
    spark: SparkSession,
    tables_dir: str,
    ends: tuple[datetime, ...],
    model: FeedModel = TRANSACTIONS,
) -> Vault:
    """A vault after consecutive loads of the transaction feed ending at ``ends``."""
    key = (input_version(spark, tables_dir, (model.feed, "t_loads")), ends, model)
    with _lock:
        vault = _built.get(key)
        if vault is not None and path_exists(spark, vault.table_path("t_loads")):
            return Vault(spark, vault.root, vault.schemas)
        feed = transactions_feed(spark, tables_dir)
        vault = new_vault(spark, tables_dir, model)
        for end in ends:
            run_load(spark, vault, model, feed, end=end)
        _built[key] = vault
        return vault


def vault_after_one_load(spark: SparkSession, tables_dir: str) -> Vault:
    """The vault after one load from the watermark to the default end."""
    return vault_after_loads(spark, tables_dir, (DEFAULT_END,))


def vault_after_three_loads(spark: SparkSession, tables_dir: str, model: FeedModel = TRANSACTIONS) -> Vault:
    """The vault after the three standard consecutive loads."""
    return vault_after_loads(spark, tables_dir, THREE_ENDS, model)
