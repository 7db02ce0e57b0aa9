"""The table of newest versions: equal to the satellite's, read instead of it, all or nothing."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cdcvault.operators.change_detection import latest_per_key
from cdcvault.plans.load import compute_delta, run_load
from cdcvault.plans.state import latest_versions, stored_state
from cdcvault.presets import TRANSACTIONS
from cdcvault.session import scratch_folder
from cdcvault.sources.vault_store import Vault
from tests import golden

KEY, ORDER = TRANSACTIONS.delta_key, TRANSACTIONS.latest_order
TABLES = [t.table for t in TRANSACTIONS.targets]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def new_vault(spark):
    return Vault.create(spark, scratch_folder(spark, "test-vault"), TRANSACTIONS.table_schemas())


def load(spark, vault, end, **options):
    return run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=end, **options)


def from_satellite(vault):
    return rows_of(latest_per_key(vault.read("hs_transactions"), KEY, ORDER))


def test_state_follows_the_satellite_load_by_load(spark):
    vault, copies = new_vault(spark), []
    for step in range(5):
        load(spark, vault, golden.ts(1, 12) + timedelta(hours=12 * step))
        assert rows_of(latest_versions(vault, TRANSACTIONS)) == from_satellite(vault)
        copies.append(stored_state(vault, TRANSACTIONS).copied)
    assert None not in copies


def test_delta_reads_the_state_and_not_the_satellite(spark):
    vault = new_vault(spark)
    load(spark, vault, golden.LOAD1_END)
    delta = compute_delta(golden.feed(spark), stored_state(vault, TRANSACTIONS).rows, TRANSACTIONS, "PG")
    files = " ".join(delta.inputFiles())
    assert "/hs_transactions_latest/" in files and "/hs_transactions/" not in files


def test_state_is_built_for_a_vault_that_has_none(spark):
    old, new = new_vault(spark), new_vault(spark)
    load(spark, new, golden.LOAD1_END)
    for table in TABLES:
        old.write(table, new.read(table), 1)
    old.append_log(1, [tuple(r) for r in new.log().collect()])
    assert stored_state(old, TRANSACTIONS).copied is None
    for vault in (old, new):
        load(spark, vault, golden.LOAD2_END)
    assert rows_of(latest_versions(old, TRANSACTIONS)) == rows_of(latest_versions(new, TRANSACTIONS)) == from_satellite(old)


def test_stopped_load_leaves_the_state_even_if_its_retry_skips_the_satellite(spark):
    vault = new_vault(spark)
    load(spark, vault, golden.LOAD1_END)
    before, satellite = rows_of(latest_versions(vault, TRANSACTIONS)), rows_of(vault.read("hs_transactions"))

    def stop(table):
        if table == TABLES[-1]:
            raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        load(spark, vault, golden.LOAD2_END, on_write=stop, parallel=1)
    assert rows_of(latest_versions(vault, TRANSACTIONS)) == before
    load(spark, vault, golden.LOAD2_END, groups=["l"])
    assert rows_of(vault.read("hs_transactions")) == satellite
    assert rows_of(latest_versions(vault, TRANSACTIONS)) == before


def test_an_older_version_changes_nothing(spark):
    vault = new_vault(spark)
    load(spark, vault, golden.LOAD2_END)
    before = rows_of(latest_versions(vault, TRANSACTIONS))
    old = golden.feed(spark).where(F.col("id") == 1).withColumn("stamp", F.expr("stamp - interval 400 days"))
    late = run_load(spark, vault, TRANSACTIONS, old.withColumn("amount", F.lit(99)), begin=golden.ts(1, 0) - timedelta(days=999), end=golden.LOAD2_END)
    assert late.count("hs_transactions") > 0
    assert rows_of(latest_versions(vault, TRANSACTIONS)) == before
