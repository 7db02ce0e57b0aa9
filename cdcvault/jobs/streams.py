"""Jobs that keep a vault current from the change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from cdcvault.jobs.common import categories_feed, new_vault, transactions_feed
from cdcvault.jobs.loads import StopLoad, stop_after_writes
from cdcvault.jobs.reports import SAT_SQL
from cdcvault.operators.contract import ContractViolation
from cdcvault.presets import TRANSACTIONS, TRANSACTIONS_NARROW
from cdcvault.sources.feed import feed_stream
from cdcvault.sources.vault_store import Vault
from cdcvault.streaming import StreamLoad, start_stream_load

FEED_FILE = "transactions_changes.parquet"

# The satellite of one load whose window ends at the feed's largest stamp:
# what streaming the whole feed as one micro-batch gives.
STREAMED_SAT_SQL = SAT_SQL.replace(
    "TIMESTAMP '2026-07-01 00:00:00'", "(SELECT max(stamp) FROM transactions_changes)"
)


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream(spark, tables_dir, FEED_FILE, TRANSACTIONS.schema)


def run_stream(spark: SparkSession, tables_dir: str, vault: Vault, loader: StreamLoad, name: str = "feed") -> None:
    """Process every available feed file through ``loader``, then stop."""
    query = start_stream_load(_stream(spark, tables_dir), loader, vault.checkpoint_path(name))
    query.awaitTermination()


def streamed_vault(spark: SparkSession, tables_dir: str) -> tuple[Vault, StreamLoad]:
    vault = new_vault(spark, tables_dir)
    loader = StreamLoad(vault, TRANSACTIONS)
    run_stream(spark, tables_dir, vault, loader)
    return vault, loader


def stream_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The satellite after streaming the feed into an empty vault."""
    vault, _ = streamed_vault(spark, tables_dir)
    return vault.read("hs_transactions")


def stream_restart_from_checkpoint(spark: SparkSession, tables_dir: str, stop_after: int = 7) -> DataFrame:
    """Stop the stream part-way through a micro-batch's writes, restart it, read the satellite."""
    vault = new_vault(spark, tables_dir)
    failing = StreamLoad(vault, TRANSACTIONS, on_write=stop_after_writes(stop_after))
    try:
        run_stream(spark, tables_dir, vault, failing)
    except StreamingQueryException as stopped:
        if StopLoad.__name__ not in str(stopped):
            raise
    run_stream(spark, tables_dir, vault, StreamLoad(vault, TRANSACTIONS))
    return vault.read("hs_transactions")


def stream_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the stream's micro-batch twice; the log holds it once."""
    vault, loader = streamed_vault(spark, tables_dir)
    for result in list(loader.results):
        loader(transactions_feed(spark, tables_dir), result.batch_id)
    log = vault.read("t_loads", with_load_id=True).where(F.col("load_id") >= 1)
    return log.select("table_name", "src_system", "begin_dtm", "end_dtm", "batch_id")


def stream_late_rows_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival counts per micro-batch, kept with the load log."""
    vault, _ = streamed_vault(spark, tables_dir)
    log = vault.read("t_loads", with_load_id=True).where(F.col("batch_id").isNotNull())
    return log.select("batch_id", "begin_dtm", "arrived", "late", "unstamped", "staged")


def stream_narrow_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the narrow load; a batch breaking the contract stops the stream unwritten."""
    vault = new_vault(spark, tables_dir, TRANSACTIONS_NARROW)
    loader = StreamLoad(
        vault,
        TRANSACTIONS_NARROW,
        validate=True,
        extra_stages=[("categories_changes", categories_feed(spark, tables_dir), "stamp")],
    )
    try:
        run_stream(spark, tables_dir, vault, loader, "narrow")
    except StreamingQueryException as stopped:
        if ContractViolation.__name__ not in str(stopped):
            raise
    parts = [vault.read(t).select(F.lit(t).alias("table_name")) for t in ("h_transactions", "hs_transactions")]
    counts = parts[0].unionByName(parts[1]).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([("h_transactions",), ("hs_transactions",)], "table_name string")
    return names.join(counts, "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"))
