"""A hand-written twelve-row feed whose load results are worked out by hand.

All rows are made up for the tests.  Load 1 ends 2024-01-02 00:00 and load 2
ends 2024-01-03 00:00; row 11 reaches the feed only after load 1.
"""

from datetime import datetime

from cdcvault.presets import TRANSACTIONS


def ts(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


DATE = ts(1, 9)

# (operation, stamp, id, client_id, product_category, product_company, subtype, amount, transaction_type)
ROWS = [
    ("I", ts(1, 10), 1, 10, 100, "acme", "pos", 50, "debit"),
    ("U", ts(1, 11), 1, 10, 100, "acme", "pos", 50, "debit"),
    ("U", ts(1, 12), 1, 10, 100, "acme", "pos", 50, "debit"),
    ("U", ts(1, 13), 1, 11, 100, "acme", "web", 50, "debit"),
    ("U", ts(2, 9), 1, 11, 100, "acme", "web", 50, "debit"),
    ("U", ts(2, 10), 1, 11, 100, "acme", "web", 60, "debit"),
    ("U", ts(2, 11), 1, 11, 100, "acme", "web", 50, "debit"),
    ("I", ts(2, 0), 2, None, 100, None, "a", None, "ab"),
    ("D", ts(2, 12), 2, None, 100, None, "a", None, "ab"),
    ("I", ts(1, 14), 3, 10, 101, "acme", "ba", 70, "a"),
    ("I", ts(1, 15), 4, 12, 100, "acme", "pos", 80, "debit"),
    ("I", ts(3, 0, 1), 5, 13, 100, "acme", "pos", 90, "debit"),
]

LOAD1_END = ts(2, 0)
LOAD2_END = ts(3, 0)

LOAD1_COUNTS = {
    "transactions_changes": 6,
    "m_transactions": 4,
    "h_transactions": 3,
    "h_clients": 2,
    "h_categories": 2,
    "l_transactions_clients": 4,
    "l_transactions_categories": 4,
    "r_companies": 2,
    "r_transaction_types": 2,
    "hs_transactions": 4,
    "ls_transactions_clients": 4,
    "ls_transactions_categories": 4,
}

LOAD2_COUNTS = {
    "transactions_changes": 4,
    "m_transactions": 3,
    "h_transactions": 0,
    "h_clients": 2,
    "h_categories": 0,
    "l_transactions_clients": 2,
    "l_transactions_categories": 0,
    "r_companies": 1,
    "r_transaction_types": 1,
    "hs_transactions": 3,
    "ls_transactions_clients": 3,
    "ls_transactions_categories": 3,
}


def feed(spark, rows=ROWS):
    data = [(op, st, i, c, cat, co, sub, amt, DATE, tt) for op, st, i, c, cat, co, sub, amt, tt in rows]
    return spark.createDataFrame(data, TRANSACTIONS.schema)
