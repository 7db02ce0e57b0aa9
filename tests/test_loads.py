"""Whole loads: the golden case, reruns, failures, target groups, backfills."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cdcvault.operators.contract import ContractViolation
from cdcvault.plans.backfill import run_backfill
from cdcvault.plans.load import WindowError, run_load
from cdcvault.presets import TRANSACTIONS, TRANSACTIONS_NARROW
from cdcvault.session import scratch_folder
from cdcvault.sources.vault_store import Vault
from tests import golden

TABLES = [t.table for t in TRANSACTIONS.targets]


def new_vault(spark, model=TRANSACTIONS):
    return Vault.create(spark, scratch_folder(spark, "test-vault"), model.table_schemas())


def snapshot(vault, tables=TABLES):
    return {t: sorted(map(tuple, vault.read(t).collect()), key=repr) for t in tables}


def golden_loads(spark, model=TRANSACTIONS):
    vault = new_vault(spark, model)
    first_feed = golden.feed(spark, [r for i, r in enumerate(golden.ROWS) if i != 10])
    r1 = run_load(spark, vault, model, first_feed, end=golden.LOAD1_END)
    r2 = run_load(spark, vault, model, golden.feed(spark), end=golden.LOAD2_END)
    return vault, r1, r2


def test_golden_case(spark):
    vault, r1, r2 = golden_loads(spark)
    assert dict(r1.counts) == golden.LOAD1_COUNTS
    assert dict(r2.counts) == golden.LOAD2_COUNTS
    assert r1.begin == datetime(1900, 1, 1) and r2.begin == golden.LOAD1_END
    hub = {r["transactions_bk"]: r["first_load_dtm"] for r in vault.read("h_transactions").collect()}
    assert hub["1"] == golden.ts(1, 10)
    types = vault.read("r_transaction_types").where(F.col("type_sk") == F.md5(F.lit("aba"))).collect()
    assert [(r["transaction_type"], r["subtype"]) for r in types] == [("a", "a")]
    log = vault.read("t_loads").collect()
    assert sorted((r["begin_dtm"], r["end_dtm"]) for r in log) == [
        (datetime(1900, 1, 1), golden.LOAD1_END),
        (golden.LOAD1_END, golden.LOAD2_END),
    ]


def test_rerun_with_same_end_appends_nothing(spark):
    vault, _, _ = golden_loads(spark)
    before = snapshot(vault)
    again = run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END)
    assert all(n == 0 for _, n in again.counts)
    assert snapshot(vault) == before
    assert vault.read("t_loads").count() == 3
    with pytest.raises(WindowError):
        run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD1_END)


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_after", [1, 4, 9, 12])
def test_retry_after_stop_equals_clean_run(spark, stop_after):
    clean = new_vault(spark)
    run_load(spark, clean, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END)
    vault = new_vault(spark)
    seen = []

    def hook(table):
        seen.append(table)
        if len(seen) >= stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END, on_write=hook, parallel=1)
    assert all(vault.read(t).count() == 0 for t in TABLES)
    run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END)
    assert snapshot(vault) == snapshot(clean)
    assert vault.read("t_loads").count() == 1


def test_target_groups_are_independent(spark):
    full = new_vault(spark)
    run_load(spark, full, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END)
    for groups in (["hs"], ["l"], ["sat", "hs"]):
        vault = new_vault(spark)
        result = run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END, groups=groups)
        chosen = [t.table for t in TRANSACTIONS.targets if t.group in groups]
        assert [t for t, _ in result.counts[2:]] == chosen
        assert snapshot(vault, chosen) == snapshot(full, chosen)
        others = [t for t in TABLES if t not in chosen]
        assert all(vault.read(t).count() == 0 for t in others)
    with pytest.raises(ValueError):
        run_load(spark, new_vault(spark), TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END, groups=[])


def test_narrow_load_fails_whole_on_a_bad_row(spark):
    rows = list(golden.ROWS)
    rows[0] = ("UPD",) + rows[0][1:]  # made up for the test: a multi-letter operation
    vault = new_vault(spark, TRANSACTIONS_NARROW)
    with pytest.raises(ContractViolation) as broken:
        run_load(spark, vault, TRANSACTIONS_NARROW, golden.feed(spark, rows), end=golden.LOAD2_END, validate=True)
    assert broken.value.column == "src_action_type"
    assert vault.read("hs_transactions").count() == 0
    assert vault.read("t_loads").count() == 0
    ok = run_load(spark, vault, TRANSACTIONS_NARROW, golden.feed(spark), end=golden.LOAD2_END, validate=True)
    assert ok.count("hs_transactions") == 8


def test_second_source_shares_keys_and_history(spark):
    vault = new_vault(spark)
    pg = run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END, src_system="PG")
    ora = run_load(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END, src_system="ORA")
    assert ora.begin == datetime(1900, 1, 1)
    assert pg.count("hs_transactions") == 8
    # Ids 3 and 4 have one version each, which the second source's first change
    # repeats; ids 1 and 2 start with a change unlike their stored latest one.
    assert ora.count("hs_transactions") == 6
    assert ora.count("h_transactions") == 0
    systems = {r[0] for r in vault.read("hs_transactions").select("src_system").distinct().collect()}
    assert systems == {"PG", "ORA"}


def test_backfill_equals_consecutive_loads(spark):
    ends = [golden.ts(1, 12), golden.ts(1, 18), golden.ts(2, 0), golden.ts(2, 6), golden.ts(2, 12), golden.ts(2, 18), golden.ts(3, 0)]
    begin = golden.ts(1, 6)
    seq = new_vault(spark)
    seq.append_log(0, [("hs_transactions", "PG", datetime(1900, 1, 1), begin, None, None, None, None, None, None)])
    for end in ends:
        run_load(spark, seq, TRANSACTIONS, golden.feed(spark), end=end)
    one = new_vault(spark)
    one.append_log(0, [("hs_transactions", "PG", datetime(1900, 1, 1), begin, None, None, None, None, None, None)])
    result = run_backfill(spark, one, TRANSACTIONS, golden.feed(spark), end=golden.ts(3, 0), step=timedelta(hours=6))
    assert result.windows == len(ends)
    assert snapshot(one) == snapshot(seq)
    assert windows(one) == windows(seq)


def windows(vault):
    return sorted((r["begin_dtm"], r["end_dtm"]) for r in vault.read("t_loads").collect())


def test_growth_per_load_matches_load_reports(spark):
    from cdcvault.plans.audits import growth_per_load

    vault, r1, r2 = golden_loads(spark)
    growth = growth_per_load([(t, vault.read(t, with_load_id=True)) for t in TABLES], vault.read("t_loads", with_load_id=True))
    got = sorted((r["load_id"], r["table_name"], r["rows"]) for r in growth.collect())
    want = sorted((r.load_id, t, n) for r in (r1, r2) for t, n in r.counts if t in TABLES)
    assert got == want


def test_backfill_stores_its_delta_as_feed_rows(spark):
    vault = new_vault(spark)
    run_backfill(spark, vault, TRANSACTIONS, golden.feed(spark), end=golden.LOAD2_END)
    assert spark.read.parquet(vault.stage_path(TRANSACTIONS.delta_table)).columns == TRANSACTIONS.schema.names
