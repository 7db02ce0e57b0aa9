"""Feeds of several files, new stream checkpoints, broken contracts and shared folders."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cdcvault.jobs import common, loads
from cdcvault.jobs.common import new_vault, transactions_feed
from cdcvault.operators.contract import ContractViolation
from cdcvault.plans.audits import reconcile
from cdcvault.plans.backfill import run_backfill
from cdcvault.presets import TRANSACTIONS
from cdcvault.session import NoSharedFolder, checkpoint_root, scratch_folder
from cdcvault.sources.feed import SchemaMismatch, cdc_scan, window_query
from cdcvault.sources.vault_store import counted_write


def halves(spark, tables, lacking=()):
    """The feed in two folders of files; the second lacks some columns."""
    feed = transactions_feed(spark, tables)
    folder = scratch_folder(spark, "feed-parts")
    feed.where("id % 2 = 0").write.parquet(f"{folder}/a")
    feed.where("id % 2 = 1").drop(*lacking).write.parquet(f"{folder}/b")
    return folder


def test_every_file_is_checked(spark, small_tables):
    folder = halves(spark, small_tables)
    assert cdc_scan(spark, f"{folder}/*", TRANSACTIONS.schema).count() == transactions_feed(spark, small_tables).count()
    with pytest.raises(SchemaMismatch, match="amount"):
        cdc_scan(spark, f"{halves(spark, small_tables, ['amount'])}/*", TRANSACTIONS.schema)


def test_the_narrow_load_fails_as_sent_and_succeeds_cleaned(spark, small_tables):
    rows = {(r["run"], r["table_name"]): (r["failed"], r["rows"]) for r in loads.load_hs_transactions(spark, small_tables).collect()}
    assert len(rows) == 10
    assert all(failed and n == 0 for (run, _), (failed, n) in rows.items() if run == "as_sent")
    assert all(not failed and n > 0 for (run, _), (failed, n) in rows.items() if run == "cleaned")
    with pytest.raises(ContractViolation):
        loads.narrow_load(spark, small_tables, transactions_feed(spark, small_tables))


def test_a_stage_is_replaced(spark, small_tables):
    vault, feed = new_vault(spark, small_tables), transactions_feed(spark, small_tables)
    vault.write_stage("transactions_changes", feed)
    vault.write_stage("transactions_changes", feed.limit(3))
    assert vault.read_stage("transactions_changes", TRANSACTIONS.schema).count() == 3


def test_stored_hash_keys_take_half_their_length(spark, tmp_path):
    rows = counted_write(spark.range(50_000).selectExpr("md5(CAST(id AS string)) AS k").coalesce(1), str(tmp_path / "keys"))
    assert sum(f.stat().st_size for f in (tmp_path / "keys").glob("*.parquet")) < 24 * rows


def test_a_backfill_commits_with_one_file(spark, small_tables):
    vault = new_vault(spark, small_tables)
    done = run_backfill(spark, vault, TRANSACTIONS, transactions_feed(spark, small_tables), end=common.DEFAULT_END)
    log = vault.read("t_loads", with_load_id=True).where(F.col("load_id") == done.load_id)
    assert log.count() == done.windows > 300
    assert log.select(F.input_file_name()).distinct().count() == 1


def test_cached_vaults_follow_their_inputs(spark, small_tables):
    folder = scratch_folder(spark, "tables")
    for name in ("transactions_changes", "t_loads"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = common.vault_after_one_load(spark, folder)
    assert common.vault_after_one_load(spark, folder).root == first.root
    spark.read.parquet(f"{small_tables}/transactions_changes.parquet").limit(10).write.mode("append").parquet(f"{folder}/transactions_changes.parquet")
    assert common.vault_after_one_load(spark, folder).root != first.root


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda _key, default: default))
    with pytest.raises(NoSharedFolder):
        checkpoint_root(session)


def test_database_windows_quote_column_names():
    query = window_query("feed", ["date", "mcc-code"], "stamp", "2024-01-01", "2024-02-01")
    assert query.startswith('SELECT "date", "mcc-code" FROM feed WHERE "stamp" > TIMESTAMP \'2024-01-01')
    assert '"stamp" <= TIMESTAMP \'2024-02-01' in query


def test_reconciliation_lists_each_difference(spark):
    # Two sources' worth of made-up rows: id 1 agrees, 2 differs in two columns, 3 is not in the vault.
    feed = spark.createDataFrame(
        [(i, "U", 5, None, "debit", "pos", "acme", 7, 8) for i in (1, 2, 3)],
        "id long, operation string, amount int, date timestamp_ntz, transaction_type string, subtype string, product_company string, client_id long, product_category long",
    )
    state = spark.createDataFrame(
        [("1", "U", 5, None, "debit", "pos", "acme", "7", "8"), ("2", "U", None, None, "debit", "POS", "acme", "7", "8")],
        "transactions_bk string, src_action_type string, amount int, transaction_dtm timestamp_ntz, transaction_type string, subtype string, company_name string, clients_bk string, categories_bk string",
    )
    assert sorted(map(tuple, reconcile(feed, state).collect())) == [(2, "amount", "5", None), (2, "subtype", "pos", "POS"), (3, "id", "3", None)]
