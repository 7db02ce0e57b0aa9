"""Streaming loads: equal to a batch load, replay-safe, restartable."""

from pyspark.sql import functions as F

from cdcvault.jobs import streams
from cdcvault.jobs.common import transactions_feed


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replayed_batch_adds_nothing(spark, small_tables):
    vault, loader = streams.streamed_vault(spark, small_tables)
    before = {t: vault.read(t).count() for t in ("hs_transactions", "h_transactions", "t_loads")}
    for result in loader.results:
        loader(transactions_feed(spark, small_tables), result.batch_id)
    after = {t: vault.read(t).count() for t in ("hs_transactions", "h_transactions", "t_loads")}
    assert before == after
    assert loader.skipped == [r.batch_id for r in loader.results]
    log = vault.read("t_loads", with_load_id=True).where(F.col("batch_id").isNotNull()).collect()
    assert len(log) == 1
    row = log[0]
    assert row["arrived"] == row["late"] + row["unstamped"] + row["staged"]


def test_restart_equals_uninterrupted_run(spark, small_tables):
    clean, _ = streams.streamed_vault(spark, small_tables)
    restarted = streams.stream_restart_from_checkpoint(spark, small_tables, stop_after=5)
    assert rows_of(restarted) == rows_of(clean.read("hs_transactions"))


def test_narrow_stream_stops_on_contract(spark, small_tables):
    counts = {r["table_name"]: r["rows"] for r in streams.stream_narrow_load(spark, small_tables).collect()}
    assert counts == {"h_transactions": 0, "hs_transactions": 0}
