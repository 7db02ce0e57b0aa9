"""Physical plans: pushed-down windows, pruned columns, no Python in the hot path."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cdcvault.operators.loaders import target_rows, with_packed_keys
from cdcvault.operators.projection import hash_stage_projection, load_window_filter
from cdcvault.plans.load import compute_delta
from cdcvault.presets import TRANSACTIONS
from cdcvault.session import scratch_folder
from cdcvault.sources.feed import SchemaMismatch, cdc_scan
from cdcvault.sources.vault_store import Vault
from cdcvault.spec import SAT


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    plan = plan_of(load_window_filter(feed, "stamp", "2024-09-01", "2025-06-01").select("id"))
    assert "PushedFilters: [IsNotNull(stamp), GreaterThan(stamp,2024-09-01T00:00), LessThanOrEqual(stamp,2025-06-01T00:00)]" in plan
    assert "ReadSchema: struct<stamp:timestamp_ntz,id:bigint>" in plan


def test_delta_plan_is_jvm_only(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    stored = spark.createDataFrame([], TRANSACTIONS.target_schema("hs_transactions"))
    plan = plan_of(compute_delta(load_window_filter(feed, "stamp", "2024-02-01", "2026-07-01"), stored, TRANSACTIONS, "PG"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_first_delta_reads_the_stage_once(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    stored = spark.createDataFrame([], TRANSACTIONS.target_schema("hs_transactions")).limit(0)
    plan = plan_of(compute_delta(load_window_filter(feed, "stamp", "2024-02-01", "2026-07-01"), stored, TRANSACTIONS, "PG"))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == plan.count("Window [") == 1


def test_feed_rows_are_sent_without_their_hashes(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    stored = spark.createDataFrame([], TRANSACTIONS.target_schema("hs_transactions")).limit(0)
    _, sent = plan_of(compute_delta(feed, stored, TRANSACTIONS, "PG")).split("REPARTITION_BY_COL")
    assert "FileScan" in sent and "md5(" not in sent


def test_schema_is_checked_before_reading(spark, small_tables):
    from pyspark.sql import types as T

    wrong = T.StructType(list(TRANSACTIONS.schema.fields[:-1]) + [T.StructField("transaction_type", T.IntegerType())])
    with pytest.raises(SchemaMismatch):
        cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", wrong)
    missing = T.StructType(list(TRANSACTIONS.schema.fields) + [T.StructField("nope", T.StringType())])
    with pytest.raises(SchemaMismatch):
        cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", missing)


@pytest.mark.parametrize("target", [t for t in TRANSACTIONS.targets if t.kind != SAT], ids=lambda t: t.table)
def test_new_rows_are_found_by_keys_of_half_the_size(spark, small_tables, target):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    delta = hash_stage_projection(feed, TRANSACTIONS, "PG")
    stored = delta.where("transactions_bk % 2 = 0").selectExpr(*[f"{src} AS {out}" for out, src in target.columns])
    find, seen = partial(target_rows, target=target, settings=TRANSACTIONS.settings), []

    def watched(delta, existing):
        seen.extend([delta.schema[target.key].dataType.typeName(), existing[0].schema[target.columns[0][0]].dataType.typeName()])
        return find(delta, existing)

    found = with_packed_keys(watched, delta, [stored], target, TRANSACTIONS)
    plain = find(delta, [stored])
    assert seen == ["binary", "binary"]
    assert found.schema.simpleString() == plain.schema.simpleString()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_keys_are_stored_by_what_differs_from_the_row_before(spark):
    vault = Vault(spark, scratch_folder(spark, "test-vault"))
    vault.write_stage("keys", spark.range(0, 1000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("key")))
    file = spark.read.parquet(vault.stage_path("keys")).inputFiles()[0]
    assert "DELTA_BYTE_ARRAY" in pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).encodings
