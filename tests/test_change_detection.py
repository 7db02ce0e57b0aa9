"""Change detection: in-batch repeats, stored history, slicing and window cuts."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcvault.operators import change_detection as cd
from cdcvault.operators.projection import hash_stage_projection, load_window_filter, order_columns
from cdcvault.plans.load import compute_delta, run_load
from cdcvault.presets import TRANSACTIONS
from cdcvault.session import scratch_folder
from cdcvault.sources.feed import cdc_scan
from cdcvault.sources.vault_store import Vault

SAT = TRANSACTIONS.target_schema("hs_transactions")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def empty_sat(spark):
    return spark.createDataFrame([], SAT)


def test_abab_keeps_returns(spark):
    base = datetime(2024, 3, 1)
    amounts = [1, 1, 2, 1, 1, 3]
    data = [("U", base + timedelta(hours=i), 7, 1, 1, "m", "s", a, base, "t") for i, a in enumerate(amounts)]
    feed = spark.createDataFrame(data, TRANSACTIONS.schema)
    delta = compute_delta(feed, empty_sat(spark), TRANSACTIONS, "PG")
    assert [r["amount"] for r in delta.orderBy("src_change_dtm").collect()] == [1, 2, 1, 3]


def test_slicing_gives_the_same_delta(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    stage = load_window_filter(feed, "stamp", "2024-02-01", "2026-07-01")
    stored = compute_delta(load_window_filter(feed, "stamp", "2023-01-01", "2024-02-01"), empty_sat(spark), TRANSACTIONS, "PG")
    stored = stored.select(*SAT.fieldNames())
    results = []
    for split, hot_rows in ((None, 0), (1, 0), (60, 20), (24 * 60, 0)):  # 20: some keys are hot, most are not
        model = TRANSACTIONS.with_settings(split_minutes=split, hot_rows=hot_rows)
        results.append(rows_of(compute_delta(stage, stored, model, "PG")))
    assert results[0] == results[1] == results[2] == results[3]
    assert len(results[0]) > 0


def test_version_number_and_reverse_lag_match_unsliced(spark, small_tables):
    feed = cdc_scan(spark, f"{small_tables}/transactions_changes.parquet", TRANSACTIONS.schema)
    projected = hash_stage_projection(
        load_window_filter(feed, "stamp", "2024-02-01", "2026-07-01"), TRANSACTIONS, "PG", keep_order_columns=True
    )
    order = order_columns(TRANSACTIONS)
    cols = ["transactions_sk", "src_change_dtm", "row_hash", "rn"]
    a = rows_of(cd.version_number(projected, "transactions_sk", order, None).select(*cols))
    b = rows_of(cd.version_number(projected, "transactions_sk", order, 30, hot_rows=20).select(*cols))
    assert a == b
    nxt = [
        rows_of(
            cd.previous_in_key(projected, "transactions_sk", order, "row_hash", "n", split, reverse=True, hot_rows=20).select(
                "transactions_sk", "src_change_dtm", "row_hash", "n"
            )
        )
        for split in (None, 30)
    ]
    assert nxt[0] == nxt[1]


def mk(hour, op, amount):
    base = datetime(2024, 3, 1)
    return (op, base + timedelta(hours=hour), 1, 1, 1, "m", "s", amount, base, "t")


def test_first_change_repeating_stored_version_is_dropped(spark):
    first = spark.createDataFrame([mk(0, "I", 5), mk(1, "U", 6)], TRANSACTIONS.schema)
    stored = compute_delta(first, empty_sat(spark), TRANSACTIONS, "PG").select(*SAT.fieldNames())
    batch = spark.createDataFrame([mk(2, "U", 6), mk(3, "U", 5), mk(4, "U", 6)], TRANSACTIONS.schema)
    delta = compute_delta(batch, stored, TRANSACTIONS, "PG")
    assert [r["amount"] for r in delta.orderBy("src_change_dtm").collect()] == [5, 6]


change = st.tuples(
    st.integers(0, 3),  # id
    st.integers(0, 40),  # hour offset
    st.sampled_from(["I", "U", "D"]),
    st.sampled_from([1, 2, None]),  # amount
    st.sampled_from([10, 11, None]),  # client
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=1, max_size=25), st.lists(st.integers(1, 39), max_size=3, unique=True))
def test_satellite_does_not_depend_on_window_cuts(spark, changes, cuts):
    base = datetime(2024, 3, 1)
    seen = set()
    data = []
    for i, hour, op, amount, client in changes:
        if (i, hour) in seen:  # one change per (id, stamp), as in a well-formed feed
            continue
        seen.add((i, hour))
        data.append((op, base + timedelta(hours=hour), i, client, 1, "m", "s", amount, base, "t"))
    feed = spark.createDataFrame(data, TRANSACTIONS.schema)
    ends = [base + timedelta(hours=c) for c in sorted(cuts)] + [base + timedelta(hours=41)]

    def load(ends):
        vault = Vault.create(spark, scratch_folder(spark, "prop"), TRANSACTIONS.table_schemas())
        vault.append_log(0, [("hs_transactions", "PG", datetime(1900, 1, 1), base - timedelta(hours=1), None, None, None, None, None, None)])
        for end in ends:
            run_load(spark, vault, TRANSACTIONS, feed, end=end, parallel=1)
        return vault

    one, many = load(ends[-1:]), load(ends)
    for table in ("hs_transactions", "ls_transactions_clients", "h_transactions"):
        assert rows_of(one.read(table)) == rows_of(many.read(table))
    sat = many.read("hs_transactions")
    lagged = cd.previous_in_key(sat, "transactions_sk", ["row_hash"], "row_hash", "p", 60, hot_rows=0)
    assert lagged.where(F.col("row_hash") == F.col("p")).count() == 0
