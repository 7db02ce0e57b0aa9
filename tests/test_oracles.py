"""Jobs against their SQL statements, run by DuckDB over the same small tables."""

import duckdb
import pytest

from cdcvault.jobs import blocks, loads, reports, streams

CASES = [
    ("cdc_scan", blocks.cdc_scan, blocks.CDC_SCAN_SQL),
    ("load_window_filter", blocks.load_window_filter, blocks.LOAD_WINDOW_FILTER_SQL),
    ("stage_transactions_changes", blocks.stage_transactions_changes, blocks.STAGE_TRANSACTIONS_CHANGES_SQL),
    ("stage_overwrite", blocks.stage_overwrite, blocks.STAGE_OVERWRITE_SQL),
    ("hash_stage_projection", blocks.hash_stage_projection, blocks.HASH_STAGE_PROJECTION_SQL),
    ("lag_prev_hash", blocks.lag_prev_hash, blocks.LAG_PREV_HASH_SQL),
    ("changed_rows_filter", blocks.changed_rows_filter, blocks.CHANGED_ROWS_FILTER_SQL),
    ("version_number", blocks.version_number, blocks.VERSION_NUMBER_SQL),
    ("group_min_per_key", blocks.group_min_per_key, blocks.GROUP_MIN_PER_KEY_SQL),
    ("hub_hash_key", blocks.hub_hash_key, blocks.HUB_HASH_KEY_SQL),
    ("link_hash_key", blocks.link_hash_key, blocks.LINK_HASH_KEY_SQL),
    ("row_hashdiff", blocks.row_hashdiff, blocks.ROW_HASHDIFF_SQL),
    ("load_window_bounds", blocks.load_window_bounds, blocks.LOAD_WINDOW_BOUNDS_SQL),
    ("feed_quarantine", blocks.feed_quarantine, blocks.FEED_QUARANTINE_SQL),
    ("delta_transactions", loads.delta_transactions, loads.DELTA_TRANSACTIONS_SQL),
    ("sat_transactions", loads.sat_transactions, loads.SAT_TRANSACTIONS_SQL),
    ("current_vault_state", loads.current_vault_state, loads.CURRENT_VAULT_STATE_SQL),
    ("hub_transactions", loads.hub_transactions, loads.HUB_TRANSACTIONS_SQL),
    ("ref_transaction_types", loads.ref_transaction_types, loads.REF_TRANSACTION_TYPES_SQL),
    ("catch_up_daily_loads", loads.catch_up_daily_loads, loads.CATCH_UP_DAILY_LOADS_SQL),
    ("link_transactions_clients_dedup", loads.link_transactions_clients_dedup, loads.LINK_TRANSACTIONS_CLIENTS_DEDUP_SQL),
    ("hub_clients_skip_null_keys", loads.hub_clients_skip_null_keys, loads.HUB_CLIENTS_SKIP_NULL_KEYS_SQL),
    ("change_tracked_attributes", loads.change_tracked_attributes, loads.CHANGE_TRACKED_ATTRIBUTES_SQL),
    ("snapshot_index", loads.snapshot_index, loads.SNAPSHOT_INDEX_SQL),
    ("merchant_monthly_turnover", loads.merchant_monthly_turnover, loads.MERCHANT_MONTHLY_TURNOVER_SQL),
    ("load_events_vault", loads.load_events_vault, loads.LOAD_EVENTS_VAULT_SQL),
    ("stream_incremental_load", streams.stream_incremental_load, streams.STREAMED_SAT_SQL),
    ("most_changed_transactions", reports.most_changed_transactions, reports.MOST_CHANGED_TRANSACTIONS_SQL),
    ("consecutive_hashdiff_check", reports.consecutive_hashdiff_check, reports.CONSECUTIVE_HASHDIFF_CHECK_SQL),
    ("type_key_collisions", reports.type_key_collisions, reports.TYPE_KEY_COLLISIONS_SQL),
    ("tie_stamps_report", reports.tie_stamps_report, reports.TIE_STAMPS_REPORT_SQL),
    ("duplicate_feed_rows", reports.duplicate_feed_rows, reports.DUPLICATE_FEED_ROWS_SQL),
    ("deleted_transactions", reports.deleted_transactions, reports.DELETED_TRANSACTIONS_SQL),
    ("unloaded_feed_rows", reports.unloaded_feed_rows, reports.UNLOADED_FEED_ROWS_SQL),
    ("satellite_point_in_time", reports.satellite_point_in_time, reports.SATELLITE_POINT_IN_TIME_SQL),
    ("satellite_effectivity_ranges", reports.satellite_effectivity_ranges, reports.SATELLITE_EFFECTIVITY_RANGES_SQL),
    ("current_client_per_transaction", reports.current_client_per_transaction, reports.CURRENT_CLIENT_PER_TRANSACTION_SQL),
    ("turnover_restatements", reports.turnover_restatements, reports.TURNOVER_RESTATEMENTS_SQL),
    ("merchant_same_as", reports.merchant_same_as, reports.MERCHANT_SAME_AS_SQL),
    ("reporting_mart", reports.reporting_mart, reports.REPORTING_MART_SQL),
    ("category_current", reports.category_current, reports.CATEGORY_CURRENT_SQL),
]


def normalise(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r])


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    for t in ("transactions_changes", "categories_changes", "t_loads", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_tables, duck, name, job, sql):
    got = normalise(job(spark, small_tables).collect())
    want = normalise(duck.execute(sql).fetchall())
    assert got == want
