"""Tables that follow the loads, on made-up changes: windows, stopped loads and gaps."""

from datetime import datetime

import pytest

from cdcvault.plans.derived import FOLLOWED, SNAPSHOTS, TURNOVER, NotFollowed, monthly_turnover
from cdcvault.plans.load import run_load
from cdcvault.session import SHUFFLE_CLEANUP, scratch_folder
from cdcvault.sources.vault_store import Vault

TABLES = [SNAPSHOTS, TURNOVER]


def at(month, day=1, hour=0):
    return datetime(2024, month, day, hour)


def change(op, stamp, key, amount, company="acme", date=at(1, 5), client=10):
    return (op, stamp, key, client, 1, company, "pos", amount, date, "debit")


ROWS = [
    change("I", at(1, 10), 1, 50),
    change("U", at(2), 1, 60),  # exactly at a month's start
    change("U", at(2, 1, 1), 1, 70, client=11),
    change("U", at(4, 9), 1, 70, company="bolt"),
    change("I", at(1, 11), 2, None, company=None),
    change("D", at(3, 2), 2, None, company=None),
    change("I", at(3, 3), 3, 5, date=None),
    change("U", at(4, 3), 3, 5, date=at(2, 2)),
]


def load(spark, vault, *ends, **options):
    for end in ends:
        run_load(spark, vault, FOLLOWED, spark.createDataFrame(ROWS, FOLLOWED.schema), end=end, **options)


def new_vault(spark):
    return Vault.create(spark, scratch_folder(spark, "test-vault"), FOLLOWED.table_schemas())


def contents(vault):
    snapshots = vault.read(SNAPSHOTS.table)
    return sorted(map(tuple, snapshots.collect()), key=repr), sorted(map(tuple, monthly_turnover(vault).drop("company_sk").collect()), key=repr)


def test_windows_do_not_change_the_tables(spark):
    one, many = new_vault(spark), new_vault(spark)
    load(spark, one, at(5), derived=TABLES)
    load(spark, many, at(1, 20), at(2), at(2, 10), at(4, 5), at(5), derived=TABLES)
    snapshots, turnover = contents(one)
    assert contents(many) == (snapshots, turnover)
    assert turnover == sorted([(at(1).date(), "bolt", 1, 70), (at(2).date(), "acme", 1, 5)], key=repr)
    stamps = {}
    for month, key, stamp, *_ in snapshots:
        stamps.setdefault(key, []).append((month.month, stamp))
    assert sorted(stamps.values()) == [
        [(2, at(1, 11)), (3, at(1, 11)), (4, at(3, 2)), (5, at(3, 2))],
        [(2, at(2)), (3, at(2, 1, 1)), (4, at(2, 1, 1)), (5, at(4, 9))],
        [(4, at(3, 3)), (5, at(4, 3))],
    ]


def test_a_stopped_load_counts_nothing_twice(spark):
    vault, whole = new_vault(spark), new_vault(spark)

    def stop(table):
        if table == TURNOVER.table:
            raise InterruptedError

    load(spark, vault, at(2, 10), derived=TABLES)
    before = contents(vault)
    with pytest.raises(InterruptedError):
        load(spark, vault, at(5), derived=TABLES, on_write=stop)
    assert contents(vault) == before
    load(spark, vault, at(5), derived=TABLES)
    load(spark, whole, at(5), derived=TABLES)
    assert contents(vault) == contents(whole)


def test_a_load_that_left_a_table_out_is_reported(spark):
    vault = new_vault(spark)
    load(spark, vault, at(2, 10))
    with pytest.raises(NotFollowed):
        load(spark, vault, at(5), derived=TABLES)


def test_newest_versions_without_a_needed_column_are_reported(spark):
    vault = new_vault(spark)
    load(spark, vault, at(2, 10), derived=TABLES)
    path = vault.partition_path(FOLLOWED.state_table, 1)
    spark.read.parquet(path).drop("clients_bk").localCheckpoint().write.mode("overwrite").parquet(path)
    with pytest.raises(NotFollowed, match="clients_bk"):
        load(spark, vault, at(5), derived=TABLES)


def test_snapshots_name_the_links_of_their_version(spark):
    vault = new_vault(spark)
    rows = [*ROWS, change("I", at(1, 12), 4, 1, client=None)]
    for end in (at(2, 10), at(5)):
        run_load(spark, vault, FOLLOWED, spark.createDataFrame(rows, FOLLOWED.schema), end=end, derived=[SNAPSHOTS])
    snapshots = vault.read(SNAPSHOTS.table)
    for table, link in (("ls_transactions_clients", "transactions_clients_sk"), ("ls_transactions_categories", "transactions_categories_sk")):
        assert snapshots.count() == snapshots.join(vault.read(table), [link, "src_change_dtm", "row_hash"], "left_semi").count() == 14


def test_a_load_stores_its_delta_as_feed_rows_and_drops_finished_shuffles(spark):
    vault, before, during = new_vault(spark), spark.conf.get(SHUFFLE_CLEANUP), []
    load(spark, vault, at(5), on_write=lambda _table: during.append(spark.conf.get(SHUFFLE_CLEANUP)))
    assert spark.read.parquet(vault.stage_path(FOLLOWED.delta_table)).columns == FOLLOWED.schema.names
    assert set(during) == {"true"} and spark.conf.get(SHUFFLE_CLEANUP) == before
