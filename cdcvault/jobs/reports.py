"""Report jobs: views, audits and monitoring over the vault and the feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcvault.jobs.blocks import DELTA_SQL, WATERMARK, projected_window
from cdcvault.jobs.common import (
    DEFAULT_END,
    categories_feed,
    load_log,
    transactions_feed,
    vault_after_one_load,
    vault_after_three_loads,
)
from cdcvault.operators.projection import order_columns
from cdcvault.plans import audits
from cdcvault.plans.mart import write_mart
from cdcvault.plans.merchants import stored_same_merchants
from cdcvault.presets import TRANSACTIONS
from cdcvault.session import checkpoint_root, scratch_folder

# The satellite after one load over the default window, in SQL.
SAT_SQL = f"""
SELECT transactions_sk, src_system, src_change_dtm, src_action_type, row_hash, amount, transaction_dtm,
       type_sk, company_sk
FROM ({DELTA_SQL})
"""


def _one(spark, tables_dir, table):
    return vault_after_one_load(spark, tables_dir).read(table)


def approx_changed_transactions_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per month and an estimate of distinct changed transactions."""
    return audits.changed_per_month(_one(spark, tables_dir, "hs_transactions"))


def approx_version_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail of versions per transaction, with the exact maximum."""
    return audits.version_quantiles(_one(spark, tables_dir, "hs_transactions"))


def most_changed_transactions(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The top transactions by number of versions."""
    vault = vault_after_one_load(spark, tables_dir)
    return audits.most_changed(vault.read("hs_transactions"), vault.read("h_transactions"), top)


MOST_CHANGED_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY versions DESC, transactions_bk) AS INTEGER) AS rank,
       transactions_bk, versions
FROM (SELECT min(transactions_bk) AS transactions_bk, count(*) AS versions
      FROM ({DELTA_SQL}) GROUP BY transactions_sk)
ORDER BY versions DESC, transactions_bk LIMIT 20
"""


def client_reassignment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients connected through transactions moved between them."""
    checkpoint_root(spark)
    vault = vault_after_one_load(spark, tables_dir)
    link = vault.read("l_transactions_clients").where(F.col("clients_sk").isNotNull())
    hub = vault.read("h_clients").where(F.col("clients_sk").isNotNull()).select("clients_sk", "clients_bk").distinct()
    pairs = link.join(hub, "clients_sk").select(
        "transactions_sk", F.col("clients_bk").cast("long").alias("client_id")
    )
    return audits.client_groups(pairs)


def orphan_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL keys of links and satellites missing from the tables they point to."""
    v = vault_after_three_loads(spark, tables_dir)
    t = v.read
    refs = [
        ("l_transactions_clients", t("l_transactions_clients"), "transactions_sk", "h_transactions", t("h_transactions"), "transactions_sk"),
        ("l_transactions_categories", t("l_transactions_categories"), "transactions_sk", "h_transactions", t("h_transactions"), "transactions_sk"),
        ("hs_transactions", t("hs_transactions"), "transactions_sk", "h_transactions", t("h_transactions"), "transactions_sk"),
        ("l_transactions_clients", t("l_transactions_clients"), "clients_sk", "h_clients", t("h_clients"), "clients_sk"),
        ("l_transactions_categories", t("l_transactions_categories"), "categories_sk", "h_categories", t("h_categories"), "categories_sk"),
        ("hs_transactions", t("hs_transactions"), "type_sk", "r_transaction_types", t("r_transaction_types"), "type_sk"),
        ("hs_transactions", t("hs_transactions"), "company_sk", "r_companies", t("r_companies"), "company_sk"),
        ("ls_transactions_clients", t("ls_transactions_clients"), "transactions_clients_sk", "l_transactions_clients", t("l_transactions_clients"), "transactions_clients_sk"),
        ("ls_transactions_categories", t("ls_transactions_categories"), "transactions_categories_sk", "l_transactions_categories", t("l_transactions_categories"), "transactions_categories_sk"),
    ]
    return audits.orphan_keys(refs)


def consecutive_hashdiff_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satellite versions, keys, and consecutive versions sharing a fingerprint."""
    return audits.consecutive_hashdiff(vault_after_three_loads(spark, tables_dir).read("hs_transactions"))


CONSECUTIVE_HASHDIFF_CHECK_SQL = f"""
SELECT count(*) AS versions, count(DISTINCT transactions_sk) AS keys, CAST(0 AS BIGINT) AS violations
FROM ({DELTA_SQL})
"""


def type_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and subtype pairs whose unseparated key another pair shares."""
    return audits.type_collisions(transactions_feed(spark, tables_dir))


TYPE_KEY_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT transaction_type, subtype, md5(concat_ws('', transaction_type, subtype)) AS type_sk
           FROM transactions_changes),
     s AS (SELECT type_sk, count(*) AS pairs FROM p GROUP BY type_sk HAVING count(*) >= 2)
SELECT p.transaction_type, p.subtype, p.type_sk, s.pairs FROM p JOIN s USING (type_sk)
"""


def untracked_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped repeats that changed the client, category or subtype."""
    projected = projected_window(spark, tables_dir).withColumn("_id", F.col("transactions_bk").cast("long")).withColumn(
        "_stamp", F.col("src_change_dtm")
    )
    return audits.untracked_changes(
        projected, "transactions_sk", order_columns(TRANSACTIONS), TRANSACTIONS.settings.split_minutes
    )


def tie_stamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with differing changes at one stamp."""
    return audits.tie_stamps(transactions_feed(spark, tables_dir))


TIE_STAMPS_REPORT_SQL = """
SELECT id, stamp, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT operation, stamp, id, client_id, product_category, product_company, subtype, amount, date,
         transaction_type, count(*) AS n
  FROM transactions_changes WHERE stamp IS NOT NULL
  GROUP BY ALL) GROUP BY id, stamp HAVING count(*) >= 2
"""


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies."""
    return audits.duplicate_rows(transactions_feed(spark, tables_dir))


DUPLICATE_FEED_ROWS_SQL = """
SELECT operation, stamp, id, client_id, product_category, product_company, subtype, amount, date,
       transaction_type, count(*) AS copies
FROM transactions_changes GROUP BY ALL HAVING count(*) >= 2
"""


VAULT_TABLES = [t.table for t in TRANSACTIONS.targets]


def vault_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct keys per vault table after the three standard loads."""
    vault = vault_after_three_loads(spark, tables_dir)
    return audits.table_counts([(t, vault.read(t)) for t in VAULT_TABLES])


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and transactions per day and operation."""
    return audits.daily_changes(_one(spark, tables_dir, "hs_transactions"))


DAILY_CHANGE_COUNTS_SQL = f"""
SELECT CAST(src_change_dtm AS DATE) AS day, src_action_type, count(*) AS versions,
       count(DISTINCT transactions_sk) AS transactions
FROM ({SAT_SQL}) GROUP BY ALL
"""


def deleted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose latest real change is a delete."""
    vault = vault_after_one_load(spark, tables_dir)
    return audits.deleted(vault.read("hs_transactions"), vault.read("h_transactions"))


DELETED_TRANSACTIONS_SQL = f"""
SELECT transactions_bk, src_change_dtm AS deleted_at FROM (
  SELECT transactions_bk, src_change_dtm, src_action_type,
         row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) AS r
  FROM ({DELTA_SQL})) WHERE r = 1 AND src_action_type IN ('D', 'd')
"""


def watermark_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows logged and how far, per table and source system."""
    return audits.watermarks(load_log(spark, tables_dir))


WATERMARK_PER_SOURCE_SQL = """
SELECT table_name, src_system, count(*) AS loads, min(begin_dtm) AS first_begin, max(end_dtm) AS last_end
FROM t_loads GROUP BY table_name, src_system
"""


def unloaded_feed_rows(
    spark: SparkSession, tables_dir: str, begin: datetime = WATERMARK, end: datetime = DEFAULT_END
) -> DataFrame:
    """Feed rows the standard loads never stage, with why."""
    return audits.unloaded(transactions_feed(spark, tables_dir), begin, end)


UNLOADED_FEED_ROWS_SQL = """
SELECT id, stamp, operation,
       CASE WHEN stamp IS NULL THEN 'no_stamp'
            WHEN stamp <= TIMESTAMP '2024-02-01 00:00:00' THEN 'late'
            ELSE 'future' END AS reason
FROM transactions_changes
WHERE stamp IS NULL OR stamp <= TIMESTAMP '2024-02-01 00:00:00' OR stamp > TIMESTAMP '2026-07-01 00:00:00'
"""


def satellite_point_in_time(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Every transaction's state as of ``as_of``."""
    return audits.point_in_time(_one(spark, tables_dir, "hs_transactions"), as_of)


SATELLITE_POINT_IN_TIME_SQL = f"""
SELECT transactions_sk, src_change_dtm, src_action_type, row_hash, amount, transaction_dtm, type_sk, company_sk
FROM (SELECT *, row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) AS r
      FROM ({SAT_SQL}) WHERE src_change_dtm <= TIMESTAMP '2025-01-01 00:00:00') WHERE r = 1
"""


def satellite_effectivity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's validity range."""
    return audits.effectivity(_one(spark, tables_dir, "hs_transactions"))


SATELLITE_EFFECTIVITY_RANGES_SQL = f"""
SELECT transactions_sk, row_hash, src_change_dtm AS valid_from,
       lead(src_change_dtm) OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm, row_hash) AS valid_to,
       lead(src_change_dtm) OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm, row_hash) IS NULL
           AS is_current
FROM ({SAT_SQL})
"""


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable current state of every transaction."""
    v = vault_after_one_load(spark, tables_dir)
    return audits.current_view(
        v.read("h_transactions"), v.read("hs_transactions"), v.read("r_transaction_types"), v.read("r_companies")
    )


def current_client_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client each transaction belongs to now."""
    v = vault_after_one_load(spark, tables_dir)
    return audits.current_client(v.read("l_transactions_clients"), v.read("ls_transactions_clients"))


CURRENT_CLIENT_PER_TRANSACTION_SQL = f"""
SELECT transactions_sk, clients_sk, src_change_dtm AS since FROM (
  SELECT transactions_sk, clients_sk, src_change_dtm,
         row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) AS r
  FROM ({DELTA_SQL})) WHERE r = 1
"""


def category_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's current state from its change feed."""
    return audits.category_latest(categories_feed(spark, tables_dir))


CATEGORY_CURRENT_SQL = """
SELECT id, stamp, operation, name, description, mcc_code FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp DESC, name DESC NULLS LAST,
                               description DESC NULLS LAST, mcc_code DESC NULLS LAST,
                               operation DESC NULLS LAST) AS r
  FROM categories_changes WHERE stamp IS NOT NULL) WHERE r = 1
"""


def vault_growth_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each of the three standard loads appended to each vault table."""
    vault = vault_after_three_loads(spark, tables_dir)
    tables = [(t, vault.read(t, with_load_id=True)) for t in VAULT_TABLES]
    return audits.growth_per_load(tables, vault.read("t_loads", with_load_id=True))


def turnover_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business month's turnover as it was known at every later month's start."""
    return audits.turnover_by_knowledge(_one(spark, tables_dir, "hs_transactions"), date(2024, 3, 1), date(2026, 7, 1))


TURNOVER_RESTATEMENTS_SQL = f"""
WITH known AS (SELECT CAST(d AS DATE) AS known_at
               FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH) AS r(d)),
states AS (SELECT known_at, src_action_type, transaction_dtm, amount,
                  row_number() OVER (PARTITION BY known_at, transactions_sk
                                     ORDER BY src_change_dtm DESC, row_hash DESC) AS r
           FROM known JOIN ({SAT_SQL}) ON src_change_dtm <= known_at)
SELECT CAST(date_trunc('month', transaction_dtm) AS DATE) AS month, known_at, count(*) AS transactions,
       CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total_amount
FROM states
WHERE r = 1 AND transaction_dtm IS NOT NULL AND coalesce(upper(src_action_type), '') <> 'D'
GROUP BY ALL
"""


def source_reconciliation(spark: SparkSession, tables_dir: str, end: datetime = DEFAULT_END) -> DataFrame:
    """Every difference between the source's last row of a transaction and its state in the vault."""
    feed = transactions_feed(spark, tables_dir).where(F.col("stamp") <= F.lit(end).cast("timestamp_ntz"))
    source = audits.last_feed_rows(feed, TRANSACTIONS)

    v = vault_after_one_load(spark, tables_dir)
    keys = v.read("h_transactions").select("transactions_sk", "transactions_bk")
    state = current_transactions(spark, tables_dir).join(keys, "transactions_bk")
    return audits.reconcile(source, audits.with_owners(v, state))


MERCHANT_SAME_AS_SQL = f"""
WITH c AS (
    SELECT DISTINCT company_sk, product_company AS company_name,
        trim(lower(nfc_normalize(product_company)), E' \\t\\n\\r') AS plain
    FROM (SELECT d.company_sk, t.product_company FROM ({DELTA_SQL}) d
          JOIN (SELECT DISTINCT product_company FROM transactions_changes) t ON md5(t.product_company) = d.company_sk)
)
SELECT company_sk, company_name, min(company_sk) OVER (PARTITION BY plain) AS master_sk,
    count(*) OVER (PARTITION BY plain) AS entries
FROM c
"""


def merchant_same_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant entry with the one entry that stands for all spellings of its name."""
    return stored_same_merchants(vault_after_one_load(spark, tables_dir))


REPORTING_MART_SQL = f"""
WITH latest AS (
    SELECT * FROM ({DELTA_SQL})
    QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY src_change_dtm DESC, row_hash DESC) = 1),
types AS (SELECT type_sk, min(transaction_type) AS transaction_type, min(subtype) AS subtype FROM ({DELTA_SQL}) GROUP BY type_sk),
versions AS (
    SELECT CAST(id AS VARCHAR) AS id, stamp, name, mcc_code FROM categories_changes WHERE stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, stamp ORDER BY name DESC NULLS LAST, description DESC NULLS LAST,
                               mcc_code DESC NULLS LAST, operation DESC NULLS LAST) = 1)
SELECT transactions_bk, transaction_dtm, amount, t.transaction_type, t.subtype, company_name, clients_bk, categories_bk,
       v.name AS category_name, v.mcc_code
FROM latest JOIN types t USING (type_sk)
ASOF LEFT JOIN versions v ON latest.categories_bk = v.id AND latest.transaction_dtm >= v.stamp
WHERE coalesce(src_action_type, '') NOT IN ('D', 'd')
"""


def reporting_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current transactions with client, merchant and the category's name at the time of the transaction."""
    vault = vault_after_one_load(spark, tables_dir)
    return write_mart(vault, categories_feed(spark, tables_dir), scratch_folder(spark, "mart"))[1]
