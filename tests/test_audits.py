"""Audits, contract checks and views on small hand-written rows, all made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cdcvault.operators.change_detection import first_version_matches
from cdcvault.operators.contract import contract_violations
from cdcvault.plans import audits
from cdcvault.plans.merchants import same_merchants
from cdcvault.presets import TRANSACTIONS

START = datetime(2024, 1, 1)
SAT = "transactions_sk string, src_change_dtm timestamp_ntz, row_hash string"


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_broken_rule_is_listed(spark):
    rows = [("a", START, "h", "U", 1), ("b", START, "h", None, None), ("c", START, "h", "UPD", 1), ("d", START, "h", "", None)]
    delta = spark.createDataFrame(rows, f"{SAT}, op string, amount int")
    got = contract_violations(delta, ["op", "amount"], ["op"]).select("transactions_sk", "column_name", "problem")
    assert found(got) == [("b", "amount", "null"), ("b", "op", "null"), ("c", "op", "length"), ("d", "amount", "null"), ("d", "op", "length")]


def test_first_changes_that_repeat_the_stored_version(spark):
    batch = spark.createDataFrame([("a", START, "1"), ("b", START, "2"), ("c", START, "3"), (None, START, "4")], SAT)
    latest = spark.createDataFrame([("a", START, "1"), ("b", START, "1"), (None, START, "4")], SAT)
    repeats = first_version_matches(batch, latest, "transactions_sk", "left_semi").select("transactions_sk")
    new = first_version_matches(batch, latest, "transactions_sk", "left_anti").select("transactions_sk")
    assert found(repeats) == [("a",), (None,)] and found(new) == [("b",), ("c",)]


def test_orphans_are_counted_by_row(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    got = audits.orphan_keys([("child", child, "k", "parent", parent, "p"), ("parent", parent, "p", "child", child, "k")])
    assert found(got) == [("child", "k", "parent", 3), ("parent", "p", "child", 0)]


def test_tables_are_counted_by_rows_and_keys(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    assert found(audits.table_counts([("t", table), ("none", table.where("false"))])) == [("none", 0, 0), ("t", 4, 2)]


def test_estimates_keep_their_error(spark):
    sat = spark.range(20_000).select(
        F.concat(F.lit("k"), F.col("id") % 5_000).alias("transactions_sk"),
        F.when(F.col("id") % 2 == 0, F.lit(START)).otherwise(F.lit(START + timedelta(days=40))).cast("timestamp_ntz").alias("src_change_dtm"),
    )
    months = {str(r["month"]): (r["versions"], r["approx_transactions"]) for r in audits.changed_per_month(sat).collect()}
    assert set(months) == {"2024-01-01", "2024-02-01"}
    assert all(versions == 10_000 and abs(keys - 2_500) < 50 for versions, keys in months.values())
    sizes = spark.range(1, 101).select(F.explode(F.array_repeat(F.col("id").cast("string"), F.col("id").cast("int"))).alias("transactions_sk"))
    assert found(audits.version_quantiles(sizes)) == [(0.5, 50, 100), (0.9, 90, 100), (0.99, 99, 100)]


def test_untracked_changes_of_repeats(spark):
    names = "transactions_sk string, src_change_dtm timestamp_ntz, row_hash string, _ord_client_id long, _ord_product_category long, subtype string, _id long, _stamp timestamp_ntz"
    changes = [("1", 1, 1, "web"), ("1", 2, 1, "web"), ("2", 3, 1, "web"), ("2", 3, None, "pos"), ("2", 3, None, "pos")]
    rows = [("a", START + timedelta(hours=i), *c, 7, START + timedelta(hours=i)) for i, c in enumerate(changes)]
    got = audits.untracked_changes(spark.createDataFrame(rows, names), "transactions_sk", ["row_hash"], 60)
    assert found(got) == [(7, rows[1][1], True, False, False), (7, rows[3][1], False, True, True)]


def test_current_view_resolves_names(spark):
    hub = spark.createDataFrame([("a", "1"), ("b", "2")], "transactions_sk string, transactions_bk string")
    versions = [("a", START, "h", "I", 1, START, "t", "c"), ("a", START + timedelta(1), "g", "U", 2, None, "t", None)]
    sat = spark.createDataFrame(versions, f"{SAT}, src_action_type string, amount int, transaction_dtm timestamp_ntz, type_sk string, company_sk string")
    types = spark.createDataFrame([("t", "debit", "web")], "type_sk string, transaction_type string, subtype string")
    companies = spark.createDataFrame([("c", "acme"), (None, "nobody")], "company_sk string, company_name string")
    got = audits.current_view(hub, sat, types, companies)
    assert found(got) == [("1", START + timedelta(1), "U", 2, None, "debit", "web", None), ("2", *[None] * 7)]


def test_spellings_of_one_merchant(spark):
    names = ["Café Sol", "CAFÉ SOL ", "Cafe Sol", "Café  Sol", "Vel Foods", "Vel Foods LLC", " vel foods"]
    rows = [(f"k{i}", n) for i, n in enumerate(names)] + [(None, "Vel Foods")]
    got = same_merchants(spark.createDataFrame(rows, "company_sk string, company_name string"))
    assert {r["company_sk"]: (r["master_sk"], r["entries"]) for r in got.collect()} == {
        "k0": ("k0", 2), "k1": ("k0", 2), "k2": ("k2", 1), "k3": ("k3", 1), "k4": ("k4", 2), "k5": ("k5", 1), "k6": ("k4", 2),
    }


def test_last_feed_row_in_change_order(spark):
    def row(hour, id, client, amount=5):
        return ("U", START + timedelta(hours=hour), id, client, 100, "acme", "pos", amount, START, "debit")

    rows = [row(1, 1, 10), row(2, 1, 12), row(2, 1, 11), row(0, 2, None, None), row(3, 3, None), row(3, 3, 10), row(3, 3, 10)]
    last = audits.last_feed_rows(spark.createDataFrame(rows, TRANSACTIONS.schema), TRANSACTIONS)
    assert last.columns == TRANSACTIONS.schema.names
    assert found(last) == found(spark.createDataFrame([rows[1], rows[3], rows[4]], TRANSACTIONS.schema))


def test_current_client_meets_each_link_once(spark):
    link = spark.createDataFrame([("ab", "a", "b"), ("ab", "a", "b"), ("ac", "a", "c"), ("d", "d", None)], "transactions_clients_sk string, transactions_sk string, clients_sk string")
    versions = [("ab", START, "1"), ("ac", START + timedelta(1), "2"), ("ab", START + timedelta(2), "1"), ("d", START, "3")]
    history = spark.createDataFrame(versions, "transactions_clients_sk string, src_change_dtm timestamp_ntz, row_hash string")
    current = audits.current_client(link, history)
    assert found(current) == [("a", "b", START + timedelta(2)), ("d", None, START)]
    with_merge = current.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = audits.current_client(link, history)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_merge)
    assert plan.count("Exchange hashpartitioning") == 3
