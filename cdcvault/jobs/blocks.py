"""Jobs that run one building block of a load over the input tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Where the
result can be stated in SQL, a ``*_SQL`` constant beside the job gives it over
the same tables (registered as views under their names) for tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcvault.functions import hashing as H
from cdcvault.functions.time import EPOCH, ntz_literal
from cdcvault.jobs.common import (
    DEFAULT_END,
    THREE_ENDS,
    categories_feed,
    load_log,
    new_vault,
    transactions_feed,
    vault_after_loads,
    vault_after_one_load,
    vault_after_three_loads,
)
from cdcvault.operators import change_detection as cd
from cdcvault.operators.contract import contract_violations, split_quarantine
from cdcvault.operators.loaders import anti_join_new_keys as keys_not_in
from cdcvault.operators.loaders import group_min_per_key as min_per_key
from cdcvault.operators.projection import hash_stage_projection as project
from cdcvault.operators.projection import load_window_filter as window_filter
from cdcvault.operators.projection import order_columns
from cdcvault.plans.load import compute_delta, run_load
from cdcvault.plans.load import watermark_lookup as lookup_watermark
from cdcvault.presets import CATEGORIES, TRANSACTIONS, TRANSACTIONS_NARROW
from cdcvault.session import scratch_folder
from cdcvault.sources.vault_store import counted_write

WATERMARK = datetime(2024, 2, 1)
FEED_COLUMNS = [f.name for f in TRANSACTIONS.schema.fields]
FEED_COLUMNS_SQL = ", ".join(FEED_COLUMNS)

# The hash-stage projection of the default window, in SQL.
PROJECTION_SQL = """
SELECT md5(CAST(id AS VARCHAR)) AS transactions_sk,
       CAST(id AS VARCHAR) AS transactions_bk,
       'PG' AS src_system,
       stamp AS src_change_dtm,
       operation AS src_action_type,
       md5(concat_ws('', CAST(amount AS VARCHAR), CAST(date AS VARCHAR), md5(transaction_type),
                     md5(product_company), operation)) AS row_hash,
       md5(CAST(client_id AS VARCHAR)) AS clients_sk,
       CAST(client_id AS VARCHAR) AS clients_bk,
       md5(CAST(product_category AS VARCHAR)) AS categories_sk,
       CAST(product_category AS VARCHAR) AS categories_bk,
       md5(concat_ws('', md5(CAST(id AS VARCHAR)), md5(CAST(client_id AS VARCHAR)))) AS transactions_clients_sk,
       md5(concat_ws('', md5(CAST(id AS VARCHAR)), md5(CAST(product_category AS VARCHAR))))
           AS transactions_categories_sk,
       amount,
       date AS transaction_dtm,
       md5(concat_ws('', transaction_type, subtype)) AS type_sk,
       transaction_type,
       subtype,
       md5(product_company) AS company_sk,
       product_company AS company_name
FROM transactions_changes
WHERE stamp > TIMESTAMP '2024-02-01 00:00:00' AND stamp <= TIMESTAMP '2026-07-01 00:00:00'
"""

# Previous fingerprint per transaction in change order, over the default window.
LAGGED_SQL = f"""
WITH p AS ({PROJECTION_SQL.replace("product_company AS company_name", "product_company AS company_name, client_id AS o_client, product_category AS o_category")})
SELECT *, lag(row_hash, 1, '0') OVER (
    PARTITION BY transactions_sk
    ORDER BY src_change_dtm, row_hash, o_client NULLS LAST, o_category NULLS LAST, subtype NULLS LAST,
             transaction_type NULLS LAST, company_name NULLS LAST, amount NULLS LAST,
             transaction_dtm NULLS LAST, src_action_type NULLS LAST) AS prev_row_hash
FROM p
"""

DELTA_COLUMNS_SQL = (
    "transactions_sk, transactions_bk, src_system, src_change_dtm, src_action_type, row_hash, "
    "clients_sk, clients_bk, categories_sk, categories_bk, transactions_clients_sk, "
    "transactions_categories_sk, amount, transaction_dtm, type_sk, transaction_type, subtype, "
    "company_sk, company_name"
)

# The delta of the default window against an empty history.
DELTA_SQL = f"SELECT {DELTA_COLUMNS_SQL} FROM ({LAGGED_SQL}) WHERE row_hash <> prev_row_hash"

CDC_SCAN_SQL = f"SELECT {FEED_COLUMNS_SQL} FROM transactions_changes"


def cdc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction feed with its declared columns and types, checked before reading."""
    return transactions_feed(spark, tables_dir)


LOAD_WINDOW_FILTER_SQL = f"""
SELECT {FEED_COLUMNS_SQL} FROM transactions_changes
WHERE stamp > TIMESTAMP '2024-09-01 00:00:00' AND stamp <= TIMESTAMP '2025-06-01 00:00:00'
"""


def load_window_filter(
    spark: SparkSession,
    tables_dir: str,
    begin: datetime = datetime(2024, 9, 1),
    end: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Feed rows with ``begin < stamp <= end``."""
    return window_filter(transactions_feed(spark, tables_dir), "stamp", begin, end)


STAGE_TRANSACTIONS_CHANGES_SQL = f"""
SELECT {FEED_COLUMNS_SQL} FROM transactions_changes
WHERE stamp > TIMESTAMP '2024-02-01 00:00:00' AND stamp <= TIMESTAMP '2026-07-01 00:00:00'
"""


def stage_transactions_changes(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """Replace the raw stage with the window from the watermark to ``end``; read it back."""
    vault = new_vault(spark, tables_dir)
    begin = lookup_watermark(vault.log(), "hs_transactions", "PG").collect()[0]["watermark"] or EPOCH
    feed = transactions_feed(spark, tables_dir)
    vault.write_stage("transactions_changes", window_filter(feed, "stamp", begin, end))
    return vault.read_stage("transactions_changes", TRANSACTIONS.schema)


STAGE_CATEGORIES_CHANGES_SQL = """
SELECT operation, stamp, id, name, description, mcc_code FROM categories_changes
WHERE stamp > TIMESTAMP '2024-02-01 00:00:00' AND stamp <= TIMESTAMP '2026-07-01 00:00:00'
"""


def stage_categories_changes(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """Replace the category stage with the load window of the category feed; read it back."""
    vault = new_vault(spark, tables_dir)
    begin = lookup_watermark(vault.log(), "hs_transactions", "PG").collect()[0]["watermark"] or EPOCH
    feed = categories_feed(spark, tables_dir)
    vault.write_stage("categories_changes", window_filter(feed, "stamp", begin, end))
    return vault.read_stage("categories_changes", CATEGORIES.schema)


def _window_delta(spark, tables_dir, begin, end, model=TRANSACTIONS, stored=None) -> DataFrame:
    feed = transactions_feed(spark, tables_dir)
    if stored is None:
        stored = spark.createDataFrame([], model.target_schema(model.sat_table))
    return compute_delta(window_filter(feed, "stamp", begin, end), stored, model, "PG")


STAGE_OVERWRITE_SQL = DELTA_SQL.replace("2024-02-01 00:00:00", "2024-09-01 00:00:00")


def stage_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one delta, then another in the same stage; the stage holds only the second."""
    vault = new_vault(spark, tables_dir)
    first = _window_delta(spark, tables_dir, WATERMARK, datetime(2024, 9, 1))
    vault.write_stage("m_transactions", first)
    second = _window_delta(spark, tables_dir, datetime(2024, 9, 1), DEFAULT_END)
    vault.write_stage("m_transactions", second)
    return vault.read_stage("m_transactions", TRANSACTIONS.delta_schema())


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a load's satellite rows twice to an empty table, by column name."""
    delta = _window_delta(spark, tables_dir, WATERMARK, datetime(2024, 9, 1))
    sat = TRANSACTIONS.target("hs_transactions")
    rows = delta.select(*[F.col(src).alias(out) for out, src in sat.columns])
    path = scratch_folder(spark, "hs_transactions")
    schema = TRANSACTIONS.target_schema("hs_transactions")
    counted_write(spark.createDataFrame([], schema), path)
    for _ in range(2):
        counted_write(append_by_name(rows, schema), path, mode="append")
    counted_write(append_by_name(rows.limit(0), schema), path, mode="append")
    return spark.read.schema(schema).parquet(path)


def append_by_name(df: DataFrame, schema) -> DataFrame:
    """``df`` with the target's columns in the target's order, matched by name."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def typed_stage_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken rule of the narrow delta of the default window, one row each."""
    delta = _window_delta(spark, tables_dir, WATERMARK, DEFAULT_END, TRANSACTIONS_NARROW)
    return contract_violations(delta, TRANSACTIONS_NARROW.not_null, TRANSACTIONS_NARROW.one_char)


def hash_distribute(spark: SparkSession, tables_dir: str, clusters: int = 64) -> DataFrame:
    """The satellite stored bucketed by its hash key into ``clusters`` files per bucket id.

    Rows of one key share a bucket, so a later per-key window or join on the
    key reads the table without a shuffle.
    """
    vault = vault_after_one_load(spark, tables_dir)
    sat = vault.read("hs_transactions")
    name = "hs_transactions_clustered_" + scratch_folder(spark, "x").rsplit("-", 1)[-1]
    (
        sat.write.format("parquet")
        .bucketBy(clusters, "transactions_sk")
        .sortBy("transactions_sk")
        .option("path", scratch_folder(spark, name))
        .saveAsTable(name)
    )
    return spark.table(name)


def load_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log rows appended by the three standard loads."""
    vault = vault_after_three_loads(spark, tables_dir)
    log = vault.read("t_loads", with_load_id=True)
    return log.where(F.col("load_id") >= 1).select("table_name", "src_system", "begin_dtm", "end_dtm")


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended per write by a first load ending 2024-09-01 into an empty vault."""
    vault = new_vault(spark, tables_dir)
    result = run_load(spark, vault, TRANSACTIONS, transactions_feed(spark, tables_dir), end=THREE_ENDS[0])
    return result.report(spark)


HASH_STAGE_PROJECTION_SQL = PROJECTION_SQL


def hash_stage_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the default window in vault form."""
    feed = transactions_feed(spark, tables_dir)
    return project(window_filter(feed, "stamp", WATERMARK, DEFAULT_END), TRANSACTIONS, "PG")


def projected_window(spark, tables_dir, begin=WATERMARK, end=DEFAULT_END) -> DataFrame:
    feed = transactions_feed(spark, tables_dir)
    return project(window_filter(feed, "stamp", begin, end), TRANSACTIONS, "PG", keep_order_columns=True)


LAG_PREV_HASH_SQL = f"SELECT transactions_sk, src_change_dtm, row_hash, prev_row_hash FROM ({LAGGED_SQL})"


def lag_prev_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged change with the fingerprint of its key's previous change."""
    lagged = cd.lag_prev_hash(
        projected_window(spark, tables_dir), "transactions_sk", order_columns(TRANSACTIONS), TRANSACTIONS.settings.split_minutes
    )
    return lagged.select("transactions_sk", "src_change_dtm", "row_hash", "prev_row_hash")


CHANGED_ROWS_FILTER_SQL = f"""
SELECT transactions_sk, src_change_dtm, src_action_type, row_hash, clients_bk, categories_bk, subtype
FROM ({LAGGED_SQL}) WHERE row_hash <> prev_row_hash
"""


def _changed(spark, tables_dir, begin=WATERMARK, end=DEFAULT_END) -> DataFrame:
    lagged = cd.lag_prev_hash(
        projected_window(spark, tables_dir, begin, end),
        "transactions_sk",
        order_columns(TRANSACTIONS),
        TRANSACTIONS.settings.split_minutes,
    )
    return cd.changed_rows_filter(lagged)


def changed_rows_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged changes whose fingerprint differs from the key's previous change."""
    return _changed(spark, tables_dir).select(
        "transactions_sk", "src_change_dtm", "src_action_type", "row_hash", "clients_bk", "categories_bk", "subtype"
    )


VERSION_NUMBER_SQL = f"""
SELECT transactions_sk, src_change_dtm, row_hash,
       CAST(row_number() OVER (
           PARTITION BY transactions_sk
           ORDER BY src_change_dtm, row_hash, o_client NULLS LAST, o_category NULLS LAST, subtype NULLS LAST,
                    transaction_type NULLS LAST, company_name NULLS LAST, amount NULLS LAST,
                    transaction_dtm NULLS LAST, src_action_type NULLS LAST) AS INTEGER) AS rn
FROM ({LAGGED_SQL}) WHERE row_hash <> prev_row_hash
"""


def _numbered(spark, tables_dir, begin=WATERMARK, end=DEFAULT_END) -> DataFrame:
    return cd.version_number(
        _changed(spark, tables_dir, begin, end),
        "transactions_sk",
        order_columns(TRANSACTIONS),
        TRANSACTIONS.settings.split_minutes,
    )


def version_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real change numbered 1, 2, 3, ... per transaction, oldest first."""
    return _numbered(spark, tables_dir).select("transactions_sk", "src_change_dtm", "row_hash", "rn")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's latest satellite version after the first two standard loads."""
    vault = vault_after_three_loads(spark, tables_dir)
    sat = vault.read("hs_transactions", upto=_load_id_of(vault, 2))
    return cd.latest_per_key(sat, "transactions_sk").select("transactions_sk", "row_hash", "src_change_dtm")


def _load_id_of(vault, load_no: int) -> int:
    """The load id of the ``load_no``-th load this vault logged."""
    ids = (
        vault.read("t_loads", with_load_id=True)
        .where(F.col("load_id") >= 1)
        .select("load_id")
        .distinct()
        .orderBy("load_id")
        .limit(load_no)
        .collect()
    )
    return ids[load_no - 1]["load_id"]


def anti_join_first_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First changes of the third window dropped for repeating the stored latest version."""
    vault = vault_after_three_loads(spark, tables_dir)
    latest = cd.latest_per_key(vault.read("hs_transactions", upto=_load_id_of(vault, 2)), "transactions_sk")
    batch = _numbered(spark, tables_dir, THREE_ENDS[1], THREE_ENDS[2]).where(F.col("rn") == 1)
    return cd.first_version_matches(batch, latest, "transactions_sk", "left_semi").select(
        "transactions_sk", "src_change_dtm", "row_hash"
    )


def anti_join_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client keys of the third window's delta that the client hub did not hold before it."""
    vault = vault_after_three_loads(spark, tables_dir)
    upto = _load_id_of(vault, 2)
    delta = _window_delta(
        spark, tables_dir, THREE_ENDS[1], THREE_ENDS[2], stored=vault.read("hs_transactions", upto=upto)
    )
    keys = delta.select("clients_sk").distinct()
    return keys_not_in(keys, vault.read("h_clients", upto=upto), "clients_sk")


WATERMARK_LOOKUP_SQL = """
SELECT max(end_dtm) AS watermark FROM t_loads
WHERE table_name = 'hs_transactions' AND src_system = 'PG'
"""


def watermark_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the next transaction load from PG starts: the latest logged end."""
    return lookup_watermark(load_log(spark, tables_dir), "hs_transactions", "PG")


GROUP_MIN_PER_KEY_SQL = f"""
SELECT type_sk, min(subtype) AS subtype, min(transaction_type) AS transaction_type,
       min(src_change_dtm) AS src_change_dtm
FROM ({DELTA_SQL}) GROUP BY type_sk
"""


def group_min_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per type key of the default delta, each column's minimum on its own."""
    delta = _window_delta(spark, tables_dir, WATERMARK, DEFAULT_END)
    return min_per_key(
        delta,
        "type_sk",
        [("subtype", "subtype"), ("transaction_type", "transaction_type"), ("src_change_dtm", "src_change_dtm")],
    )


TEXT_CAST_SQL = """
SELECT CAST(id AS VARCHAR) AS transactions_bk, CAST(client_id AS VARCHAR) AS clients_bk,
       CAST(product_category AS VARCHAR) AS categories_bk, CAST(amount AS VARCHAR) AS amount_text,
       CAST(date AS VARCHAR) AS date_text
FROM transactions_changes
"""


def text_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text forms of the business keys and fingerprint parts of every feed row."""
    feed = transactions_feed(spark, tables_dir)
    return feed.select(
        H.text("id").alias("transactions_bk"),
        H.text("client_id").alias("clients_bk"),
        H.text("product_category").alias("categories_bk"),
        H.text("amount").alias("amount_text"),
        H.text("date").alias("date_text"),
    )


CONCAT_SKIP_NULLS_SQL = """
SELECT DISTINCT transaction_type, subtype, concat_ws('', transaction_type, subtype) AS joined
FROM transactions_changes
"""


def concat_skip_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (type, subtype) pair joined without separator, NULLs left out."""
    pairs = transactions_feed(spark, tables_dir).select("transaction_type", "subtype").distinct()
    return pairs.withColumn("joined", H.concat_skip_nulls("transaction_type", "subtype"))


HUB_HASH_KEY_SQL = """
SELECT DISTINCT 'transactions' AS hub, CAST(id AS VARCHAR) AS bk, md5(CAST(id AS VARCHAR)) AS sk FROM transactions_changes
UNION ALL
SELECT DISTINCT 'clients', CAST(client_id AS VARCHAR), md5(CAST(client_id AS VARCHAR)) FROM transactions_changes
UNION ALL
SELECT DISTINCT 'categories', CAST(product_category AS VARCHAR), md5(CAST(product_category AS VARCHAR))
FROM transactions_changes
UNION ALL
SELECT DISTINCT 'companies', product_company, md5(product_company) FROM transactions_changes
"""


def hub_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash key of every distinct business key value, per hub."""
    feed = transactions_feed(spark, tables_dir)
    parts = []
    for hub, column in (
        ("transactions", "id"),
        ("clients", "client_id"),
        ("categories", "product_category"),
        ("companies", "product_company"),
    ):
        values = feed.select(H.text(column).alias("bk")).distinct()
        parts.append(values.select(F.lit(hub).alias("hub"), "bk", F.md5("bk").alias("sk")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINK_HASH_KEY_SQL = """
SELECT DISTINCT 'clients' AS link, id, client_id AS other_id,
       md5(concat_ws('', md5(CAST(id AS VARCHAR)), md5(CAST(client_id AS VARCHAR)))) AS link_sk
FROM transactions_changes
UNION ALL
SELECT DISTINCT 'categories', id, product_category,
       md5(concat_ws('', md5(CAST(id AS VARCHAR)), md5(CAST(product_category AS VARCHAR))))
FROM transactions_changes
"""


def link_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link key of every distinct transaction-client and transaction-category pair."""
    feed = transactions_feed(spark, tables_dir)
    parts = []
    for link, column in (("clients", "client_id"), ("categories", "product_category")):
        pairs = feed.select("id", F.col(column).alias("other_id")).distinct()
        parts.append(pairs.select(F.lit(link).alias("link"), "id", "other_id", H.link_hash_key("id", "other_id").alias("link_sk")))
    return parts[0].unionByName(parts[1])


COMPOSITE_HASH_KEY_SQL = """
SELECT DISTINCT transaction_type, subtype, md5(concat_ws('', transaction_type, subtype)) AS type_sk
FROM transactions_changes
"""


def composite_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type key of every distinct (type, subtype) pair."""
    pairs = transactions_feed(spark, tables_dir).select("transaction_type", "subtype").distinct()
    return pairs.withColumn("type_sk", H.composite_hash_key("transaction_type", "subtype"))


ROW_HASHDIFF_SQL = """
SELECT id, stamp, md5(concat_ws('', CAST(amount AS VARCHAR), CAST(date AS VARCHAR), md5(transaction_type),
                                md5(product_company), operation)) AS row_hash
FROM transactions_changes
"""


def row_hashdiff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change fingerprint of every feed row."""
    feed = transactions_feed(spark, tables_dir)
    return feed.select("id", "stamp", H.row_hashdiff(TRANSACTIONS.hashdiff).alias("row_hash"))


LOAD_WINDOW_BOUNDS_SQL = """
SELECT s.src_system,
       coalesce(max(l.end_dtm), TIMESTAMP '1900-01-01 00:00:00') AS begin_dtm,
       TIMESTAMP '2026-07-01 00:00:00' AS end_dtm
FROM (VALUES ('PG'), ('ORA'), ('pg'), ('MSSQL')) AS s(src_system)
LEFT JOIN t_loads l ON l.src_system = s.src_system AND l.table_name = 'hs_transactions'
GROUP BY s.src_system
"""


def load_window_bounds(
    spark: SparkSession,
    tables_dir: str,
    systems: tuple[str, ...] = ("PG", "ORA", "pg", "MSSQL"),
    end: datetime | None = DEFAULT_END,
    table_name: str = "hs_transactions",
) -> DataFrame:
    """Each source system's next window: begin at its watermark or 1900-01-01, end as given."""
    log = load_log(spark, tables_dir).where(F.col("table_name") == F.lit(table_name))
    marks = log.groupBy("src_system").agg(F.max("end_dtm").alias("_mark"))
    wanted = spark.createDataFrame([(s,) for s in systems], "src_system string")
    end_col = ntz_literal(end) if end is not None else F.localtimestamp().cast("timestamp_ntz")
    return wanted.join(marks, "src_system", "left").select(
        "src_system",
        F.coalesce(F.col("_mark"), ntz_literal(EPOCH)).alias("begin_dtm"),
        end_col.alias("end_dtm"),
    )


FEED_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {FEED_COLUMNS_SQL},
         CASE WHEN operation IS NULL THEN 'operation_null'
              WHEN length(operation) <> 1 THEN 'operation_length'
              WHEN stamp IS NULL THEN 'stamp_null'
              WHEN date IS NULL THEN 'date_null' END AS reason
  FROM transactions_changes) WHERE reason IS NOT NULL
"""


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that can never pass the stage contract, set apart with their reason.

    The clean rows go to the stage unchanged; the quarantined ones to their
    own table, which is returned.
    """
    vault = new_vault(spark, tables_dir)
    clean, quarantined = split_quarantine(transactions_feed(spark, tables_dir))
    vault.write_stage("transactions_changes", clean)
    vault.write_stage("transactions_changes_quarantine", quarantined)
    schema = T.StructType(list(TRANSACTIONS.schema.fields) + [T.StructField("reason", T.StringType())])
    return vault.read_stage("transactions_changes_quarantine", schema)
