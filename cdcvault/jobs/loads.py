"""Jobs that run whole loads and read the vault tables they fill."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcvault.jobs.blocks import DELTA_SQL, LAGGED_SQL, WATERMARK
from cdcvault.jobs.common import (
    DEFAULT_END,
    THREE_ENDS,
    categories_feed,
    events_feed,
    new_vault,
    transactions_feed,
    vault_after_loads,
    vault_after_three_loads,
)
from cdcvault.operators.contract import ContractViolation, contract_violations, split_quarantine
from cdcvault.plans.backfill import run_backfill
from cdcvault.plans.compaction import compact
from cdcvault.plans.derived import SNAPSHOTS, TURNOVER, DerivedTable, followed, monthly_turnover
from cdcvault.plans.fingerprints import change_fingerprints
from cdcvault.plans.load import REPORT_SCHEMA, compute_delta, run_load
from cdcvault.plans.state import latest_versions
from cdcvault.sources.vault_store import Vault
from cdcvault.operators.projection import load_window_filter
from cdcvault.presets import CATEGORIES, EVENTS, TRANSACTIONS, TRANSACTIONS_NARROW

SAT_COLUMNS = [out for out, _ in TRANSACTIONS.target("hs_transactions").columns]


class StopLoad(RuntimeError):
    """Raised on purpose to stop a load part-way through its writes."""


def stop_after_writes(writes: int):
    seen = []

    def hook(table: str) -> None:
        seen.append(table)
        if len(seen) >= writes:
            raise StopLoad(f"load stopped after writing {seen}")

    return hook


def delta_transactions(
    spark: SparkSession, tables_dir: str, begin: datetime = WATERMARK, end: datetime = DEFAULT_END
) -> DataFrame:
    """The stored delta of one window against an empty history."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    vault.write_stage("transactions_changes", load_window_filter(feed, "stamp", begin, end))
    stage = vault.read_stage("transactions_changes", TRANSACTIONS.schema)
    stored = vault.read("hs_transactions")
    vault.write_stage("m_transactions", compute_delta(stage, stored, TRANSACTIONS, "PG"))
    return vault.read_stage("m_transactions", TRANSACTIONS.delta_schema())


DELTA_TRANSACTIONS_SQL = DELTA_SQL

DELTA_HS_TRANSACTIONS_SQL = f"""
SELECT transactions_sk, transactions_bk, src_system, src_change_dtm, src_action_type, row_hash, amount,
       transaction_dtm, type_sk, company_sk
FROM ({DELTA_SQL})
"""


def delta_hs_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow ten-column delta of the default window against an empty history.

    What breaks the stage contract is stored beside it; a load of this delta would stop there.
    """
    vault = new_vault(spark, tables_dir, TRANSACTIONS_NARROW)
    feed = transactions_feed(spark, tables_dir)
    vault.write_stage("transactions_changes", load_window_filter(feed, "stamp", WATERMARK, DEFAULT_END))
    stage = vault.read_stage("transactions_changes", TRANSACTIONS.schema)
    stored = vault.read("hs_transactions")
    vault.write_stage("m_hs_transactions", compute_delta(stage, stored, TRANSACTIONS_NARROW, "PG"))
    delta = vault.read_stage("m_hs_transactions", TRANSACTIONS_NARROW.delta_schema())
    vault.write_stage("m_hs_violations", contract_violations(delta, TRANSACTIONS_NARROW.not_null, TRANSACTIONS_NARROW.one_char))
    return delta


def load_transactions(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """One full load into an empty vault; rows appended per table."""
    vault = new_vault(spark, tables_dir)
    result = run_load(spark, vault, TRANSACTIONS, transactions_feed(spark, tables_dir), end=end)
    return result.report(spark)


def narrow_load(spark: SparkSession, tables_dir: str, feed: DataFrame, end: datetime = DEFAULT_END) -> list[tuple[str, int]]:
    """Load hub and satellite of ``feed`` into an empty vault; a broken contract is an error.

    Both feeds are staged for the window, and the narrow delta is validated before any vault write.
    """
    result = run_load(
        spark,
        new_vault(spark, tables_dir, TRANSACTIONS_NARROW),
        TRANSACTIONS_NARROW,
        feed,
        end=end,
        validate=True,
        extra_stages=[("categories_changes", categories_feed(spark, tables_dir), "stamp")],
    )
    return result.counts


def load_hs_transactions(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """The narrow load of the feed as sent and of the feed without rows that can't pass the contract.

    One row per run and table: whether the run's load failed on the contract, and rows written.
    """
    feed = transactions_feed(spark, tables_dir)
    rows = []
    for run, source in (("as_sent", feed), ("cleaned", split_quarantine(feed)[0])):
        try:
            counts, failed = narrow_load(spark, tables_dir, source, end), False
        except ContractViolation as broken:
            counts, failed = broken.counts, True
        rows += [(run, table, failed, n) for table, n in counts]
    return spark.createDataFrame(rows, "run string, table_name string, failed boolean, rows bigint")


def load_target_groups(
    spark: SparkSession, tables_dir: str, groups: tuple[str, ...] = ("hs", "l", "sat"), end: datetime = DEFAULT_END
) -> DataFrame:
    """Load chosen target groups from one stored delta; log once all are written."""
    vault = new_vault(spark, tables_dir)
    result = run_load(spark, vault, TRANSACTIONS, transactions_feed(spark, tables_dir), end=end, groups=groups)
    counts = [(t, n) for t, n in result.counts if t != TRANSACTIONS.feed]
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def load_three_windows(spark: SparkSession, tables_dir: str, ends: tuple[datetime, ...] = THREE_ENDS) -> DataFrame:
    """Consecutive loads into one vault, each from the previous end; counts per load."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    rows = []
    for no, end in enumerate(ends, start=1):
        result = run_load(spark, vault, TRANSACTIONS, feed, end=end)
        rows.extend((no, table, n) for table, n in result.counts)
    return spark.createDataFrame(rows, "load_no int, table_name string, rows bigint")


def load_rerun_same_window(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """The report of a second load with the same end: an empty window, all zeros."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    run_load(spark, vault, TRANSACTIONS, feed, end=end)
    return run_load(spark, vault, TRANSACTIONS, feed, end=end).report(spark)


VAULT_TABLES = [t.table for t in TRANSACTIONS.targets]


def load_restart_after_failure(
    spark: SparkSession, tables_dir: str, stop_after: int = 6, end: datetime = DEFAULT_END
) -> DataFrame:
    """Stop a load after ``stop_after`` writes, retry it, and count every table."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    try:
        run_load(spark, vault, TRANSACTIONS, feed, end=end, on_write=stop_after_writes(stop_after), parallel=1)
    except StopLoad:
        pass
    run_load(spark, vault, TRANSACTIONS, feed, end=end)
    parts = [vault.read(t).select(F.lit(t).alias("table_name")) for t in VAULT_TABLES]
    new_log = vault.read("t_loads", with_load_id=True).where(F.col("load_id") >= 1)
    parts.append(new_log.select(F.lit("t_loads_new").alias("table_name")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(t,) for t in VAULT_TABLES + ["t_loads_new"]], "table_name string")
    return names.join(counts, "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"))


def catch_up_daily_loads(
    spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END, step: timedelta = timedelta(days=1)
) -> DataFrame:
    """Daily windows from the watermark to ``end`` in one backfill; the final satellite."""
    vault = new_vault(spark, tables_dir)
    run_backfill(spark, vault, TRANSACTIONS, transactions_feed(spark, tables_dir), end=end, step=step)
    return vault.read("hs_transactions")


CATCH_UP_DAILY_LOADS_SQL = f"SELECT {', '.join(SAT_COLUMNS)} FROM ({DELTA_SQL})"


def load_second_source(
    spark: SparkSession, tables_dir: str, second: str = "ORA", end: datetime = DEFAULT_END
) -> DataFrame:
    """Load for PG, then the same feed for a second system with its own watermark."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    run_load(spark, vault, TRANSACTIONS, feed, end=end, src_system="PG")
    return run_load(spark, vault, TRANSACTIONS, feed, end=end, src_system=second).report(spark)


def _three(spark, tables_dir, table: str) -> DataFrame:
    return vault_after_three_loads(spark, tables_dir).read(table)


def hub_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction hub after the three standard loads."""
    return _three(spark, tables_dir, "h_transactions")


HUB_TRANSACTIONS_SQL = f"""
SELECT transactions_sk, min(transactions_bk) AS transactions_bk, 'PG' AS src_system,
       min(src_change_dtm) AS first_load_dtm
FROM ({DELTA_SQL}) GROUP BY transactions_sk
"""


def hub_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client hub after the three standard loads (one NULL row per load with client-less rows)."""
    return _three(spark, tables_dir, "h_clients")


def hub_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category hub after the three standard loads, keyed from the transactions."""
    return _three(spark, tables_dir, "h_categories")


def link_transactions_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction-client link after the three standard loads."""
    return _three(spark, tables_dir, "l_transactions_clients")


def link_transactions_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction-category link after the three standard loads."""
    return _three(spark, tables_dir, "l_transactions_categories")


def ref_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant reference table after the three standard loads."""
    return _three(spark, tables_dir, "r_companies")


def ref_transaction_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type reference table after the three standard loads."""
    return _three(spark, tables_dir, "r_transaction_types")


REF_TRANSACTION_TYPES_SQL = f"""
SELECT type_sk, min(subtype) AS subtype, min(transaction_type) AS transaction_type, 'PG' AS src_system,
       min(src_change_dtm) AS src_change_dtm
FROM ({DELTA_SQL}) GROUP BY type_sk
"""


def sat_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction satellite after the three standard loads."""
    return _three(spark, tables_dir, "hs_transactions")


SAT_TRANSACTIONS_SQL = CATCH_UP_DAILY_LOADS_SQL


def current_vault_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each transaction, which the three standard loads kept up to date."""
    state = latest_versions(vault_after_three_loads(spark, tables_dir), TRANSACTIONS)
    return state.select("transactions_sk", "row_hash", "src_change_dtm")


CURRENT_VAULT_STATE_SQL = f"""
SELECT transactions_sk, row_hash, src_change_dtm FROM ({DELTA_SQL})
QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) = 1
"""


def link_sat_transactions_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client link's change history after the three standard loads."""
    return _three(spark, tables_dir, "ls_transactions_clients")


LINK_SAT_TRANSACTIONS_CLIENTS_SQL = f"""
SELECT transactions_clients_sk, src_system, src_change_dtm, src_action_type, row_hash FROM ({DELTA_SQL})
"""


def link_sat_transactions_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category link's change history after the three standard loads."""
    return _three(spark, tables_dir, "ls_transactions_categories")


LINK_SAT_TRANSACTIONS_CATEGORIES_SQL = f"""
SELECT transactions_categories_sk, src_system, src_change_dtm, src_action_type, row_hash FROM ({DELTA_SQL})
"""

# The opt-in behaviours, all switched on: grouped links, no NULL-key hub
# rows, separated type keys.  Each changes only its own tables.
OPTIONS = TRANSACTIONS.with_settings(dedupe_links=True, null_keys="skip", type_key="separated")


def _three_with_options(spark, tables_dir, table: str) -> DataFrame:
    return vault_after_three_loads(spark, tables_dir, OPTIONS).read(table)


def link_transactions_clients_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client link with grouping: one row per pair with its earliest change time."""
    return _three_with_options(spark, tables_dir, "l_transactions_clients")


LINK_TRANSACTIONS_CLIENTS_DEDUP_SQL = f"""
SELECT transactions_clients_sk, min(transactions_sk) AS transactions_sk, min(clients_sk) AS clients_sk,
       'PG' AS src_system, min(src_change_dtm) AS first_load_dtm
FROM ({DELTA_SQL}) GROUP BY transactions_clients_sk
"""


def hub_clients_skip_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client hub when rows without a client add no hub row."""
    return _three_with_options(spark, tables_dir, "h_clients")


HUB_CLIENTS_SKIP_NULL_KEYS_SQL = f"""
SELECT clients_sk, min(clients_bk) AS clients_bk, 'PG' AS src_system, min(src_change_dtm) AS first_load_dtm
FROM ({DELTA_SQL}) WHERE clients_sk IS NOT NULL GROUP BY clients_sk
"""


def ref_transaction_types_separated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type reference table with keys that keep every distinct pair apart."""
    df = _three_with_options(spark, tables_dir, "r_transaction_types")
    return df.select("type_sk", "transaction_type", "subtype", "src_system", "src_change_dtm")


def sat_categories(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """The category feed loaded into its own hub and satellite, from 1900-01-01 to ``end``."""
    vault = new_vault(spark, tables_dir, CATEGORIES, seed_log=False)
    run_load(spark, vault, CATEGORIES, categories_feed(spark, tables_dir), end=end)
    return vault.read("hs_categories").select(
        "categories_sk", "src_change_dtm", "src_action_type", "name", "description", "mcc_code", "row_hash"
    )


def load_events_vault(spark: SparkSession, tables_dir: str, end: datetime = datetime(2100, 1, 1)) -> DataFrame:
    """The user event feed loaded with the same loader, keyed by user, tracking the event type."""
    vault = new_vault(spark, tables_dir, EVENTS, seed_log=False)
    run_load(spark, vault, EVENTS, events_feed(spark, tables_dir), end=end)
    return vault.read("hs_events").select("user_sk", "src_change_dtm", "event_id", "row_hash")


LOAD_EVENTS_VAULT_SQL = """
SELECT user_sk, src_change_dtm, event_id, row_hash FROM (
  SELECT md5(CAST(user_id AS VARCHAR)) AS user_sk, ts AS src_change_dtm, event_id,
         md5(concat_ws('', event_type)) AS row_hash,
         lag(md5(concat_ws('', event_type)), 1, '0') OVER (
             PARTITION BY md5(CAST(user_id AS VARCHAR))
             ORDER BY ts, event_id NULLS LAST, md5(concat_ws('', event_type))) AS prev_row_hash
  FROM events
  WHERE ts > TIMESTAMP '1900-01-01 00:00:00' AND ts <= TIMESTAMP '2100-01-01 00:00:00')
WHERE row_hash <> prev_row_hash
"""


def vault_compaction(spark: SparkSession, tables_dir: str, ends: tuple[datetime, ...] = THREE_ENDS) -> DataFrame:
    """Loads with a compaction before the last one: rows of each table around it and at the end."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)

    def rows(moment: str) -> DataFrame:
        tables = [vault.read(t).agg(F.count(F.lit(1)).alias(moment)).select(F.lit(t).alias("table_name"), moment) for t in VAULT_TABLES]
        return reduce(DataFrame.unionByName, tables).checkpoint()

    for end in ends[:-1]:
        run_load(spark, vault, TRANSACTIONS, feed, end=end)
    before = rows("rows_before")
    compact(vault, TRANSACTIONS)
    after = rows("rows_after")
    run_load(spark, vault, TRANSACTIONS, feed, end=ends[-1])
    return before.join(after, "table_name").join(rows("rows_final"), "table_name")


WITH_SUBTYPE = replace(
    TRANSACTIONS,
    hashdiff=(("amount", False), ("date", False), (("transaction_type", "subtype"), True), ("product_company", True), ("operation", False)),
)
"""The transaction vault with a fingerprint that also tracks the subtype."""

CHANGE_TRACKED_ATTRIBUTES_SQL = f"""
WITH stored AS (
    SELECT transactions_sk, md5(concat_ws('', CAST(amount AS VARCHAR), CAST(transaction_dtm AS VARCHAR), type_sk, company_sk, src_action_type)) AS hash
    FROM ({DELTA_SQL.replace("2026-07-01", "2025-06-01")})
    QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, hash DESC) = 1)
SELECT {", ".join(SAT_COLUMNS)}
FROM ({LAGGED_SQL.replace("2024-02-01", "2025-06-01").replace("md5(transaction_type)", "md5(concat_ws('', transaction_type, subtype))")})
LEFT JOIN stored USING (transactions_sk)
WHERE row_hash <> CASE prev_row_hash WHEN '0' THEN coalesce(hash, '0') ELSE prev_row_hash END
"""


def change_tracked_attributes(spark: SparkSession, tables_dir: str, ends: tuple[datetime, ...] = THREE_ENDS) -> DataFrame:
    """Versions that the last load appends once the subtype is tracked and the stored history is converted."""
    vault = new_vault(spark, tables_dir)
    feed = transactions_feed(spark, tables_dir)
    for end in ends[:-1]:
        run_load(spark, vault, TRANSACTIONS, feed, end=end)
    change_fingerprints(vault, WITH_SUBTYPE, ("amount", "transaction_dtm", "type_sk", "company_sk", "src_action_type"))
    last = run_load(spark, vault, WITH_SUBTYPE, feed, end=ends[-1])
    return vault.read("hs_transactions", with_load_id=True).where(F.col("load_id") == last.load_id).drop("load_id")


def _followed(spark: SparkSession, tables_dir: str, table: DerivedTable, ends: tuple[datetime, ...]) -> Vault:
    model = followed(table)
    vault = new_vault(spark, tables_dir, model)
    feed = transactions_feed(spark, tables_dir)
    for end in ends:
        run_load(spark, vault, model, feed, end=end, derived=[table])
    return vault


def snapshot_index(spark: SparkSession, tables_dir: str, ends: tuple[datetime, ...] = THREE_ENDS) -> DataFrame:
    """The version and links each transaction had at every month's start, extended by three loads."""
    return _followed(spark, tables_dir, SNAPSHOTS, ends).read(SNAPSHOTS.table)


SNAPSHOT_INDEX_SQL = f"""
SELECT snapshot_dtm, transactions_sk, src_change_dtm, row_hash, transactions_clients_sk, transactions_categories_sk
FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH) AS r(snapshot_dtm)
JOIN ({DELTA_SQL}) ON src_change_dtm <= snapshot_dtm
QUALIFY row_number() OVER (PARTITION BY snapshot_dtm, transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) = 1
"""


def merchant_monthly_turnover(spark: SparkSession, tables_dir: str, ends: tuple[datetime, ...] = THREE_ENDS) -> DataFrame:
    """Transactions and amounts per merchant and month, brought up to date by three loads."""
    return monthly_turnover(_followed(spark, tables_dir, TURNOVER, ends))


MERCHANT_MONTHLY_TURNOVER_SQL = f"""
SELECT company_sk, CAST(date_trunc('month', transaction_dtm) AS DATE) AS month, min(company_name) AS company_name,
       count(*) AS transactions, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total_amount
FROM (SELECT * FROM ({DELTA_SQL})
      QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) = 1)
WHERE transaction_dtm IS NOT NULL AND coalesce(src_action_type, '') NOT IN ('D', 'd')
GROUP BY company_sk, month
"""
