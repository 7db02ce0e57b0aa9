"""Feed models shipped with the library.

* :data:`TRANSACTIONS` – the full transaction vault: three hubs, two links, two
  reference tables and three satellites loaded from one 19-column delta.
* :data:`TRANSACTIONS_NARROW` – the same change detection feeding only the
  transaction hub and its satellite through a validated 10-column delta.
* :data:`CATEGORIES` – the category change feed into its own hub and satellite.
* :data:`EVENTS` – a user event stream keyed by user, tracking the event type.
"""

from __future__ import annotations

from pyspark.sql import types as T

from cdcvault.spec import (
    COPY,
    HUB,
    HUB_KEY,
    LINK,
    LINK_KEY,
    REF,
    ROW_HASH,
    SAT,
    SYSTEM,
    TEXT,
    TYPE_KEY,
    Derive,
    FeedModel,
    Target,
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("operation", T.StringType()),
        T.StructField("stamp", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_category", T.LongType()),
        T.StructField("product_company", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("transaction_type", T.StringType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("operation", T.StringType()),
        T.StructField("stamp", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("mcc_code", T.IntegerType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("src_system", T.StringType()),
        T.StructField("begin_dtm", T.TimestampNTZType()),
        T.StructField("end_dtm", T.TimestampNTZType()),
    ]
)

# The change fingerprint of a transaction: amount, business date, the hash of
# the type, the hash of the merchant, and the operation, in this order.
TRANSACTION_HASHDIFF = (
    ("amount", False),
    ("date", False),
    ("transaction_type", True),
    ("product_company", True),
    ("operation", False),
)

_TX_DELTA = (
    Derive("transactions_sk", HUB_KEY, ("id",)),
    Derive("transactions_bk", TEXT, ("id",)),
    Derive("src_system", SYSTEM),
    Derive("src_change_dtm", COPY, ("stamp",)),
    Derive("src_action_type", COPY, ("operation",)),
    Derive("row_hash", ROW_HASH),
    Derive("clients_sk", HUB_KEY, ("client_id",)),
    Derive("clients_bk", TEXT, ("client_id",)),
    Derive("categories_sk", HUB_KEY, ("product_category",)),
    Derive("categories_bk", TEXT, ("product_category",)),
    Derive("transactions_clients_sk", LINK_KEY, ("id", "client_id")),
    Derive("transactions_categories_sk", LINK_KEY, ("id", "product_category")),
    Derive("amount", COPY, ("amount",)),
    Derive("transaction_dtm", COPY, ("date",)),
    Derive("type_sk", TYPE_KEY, ("transaction_type", "subtype")),
    Derive("transaction_type", COPY, ("transaction_type",)),
    Derive("subtype", COPY, ("subtype",)),
    Derive("company_sk", HUB_KEY, ("product_company",)),
    Derive("company_name", COPY, ("product_company",)),
)

_SAT_COLUMNS = (
    "transactions_sk",
    "src_system",
    "src_change_dtm",
    "src_action_type",
    "row_hash",
    "amount",
    "transaction_dtm",
    "type_sk",
    "company_sk",
)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


H_TRANSACTIONS = Target(
    "h_transactions",
    HUB,
    "transactions_sk",
    _same("transactions_sk", "transactions_bk", "src_system") + (("first_load_dtm", "src_change_dtm"),),
    group="hs",
    nullable_key=False,
)
HS_TRANSACTIONS = Target("hs_transactions", SAT, "transactions_sk", _same(*_SAT_COLUMNS), group="hs")

TRANSACTION_TARGETS = (
    H_TRANSACTIONS,
    Target(
        "h_clients",
        HUB,
        "clients_sk",
        _same("clients_sk", "clients_bk", "src_system") + (("first_load_dtm", "src_change_dtm"),),
        group="l",
    ),
    Target(
        "h_categories",
        HUB,
        "categories_sk",
        _same("categories_sk", "categories_bk", "src_system") + (("first_load_dtm", "src_change_dtm"),),
        group="l",
    ),
    Target(
        "l_transactions_clients",
        LINK,
        "transactions_clients_sk",
        _same("transactions_clients_sk", "transactions_sk", "clients_sk", "src_system")
        + (("first_load_dtm", "src_change_dtm"),),
        group="l",
    ),
    Target(
        "l_transactions_categories",
        LINK,
        "transactions_categories_sk",
        _same("transactions_categories_sk", "transactions_sk", "categories_sk", "src_system")
        + (("first_load_dtm", "src_change_dtm"),),
        group="l",
    ),
    Target(
        "r_companies",
        REF,
        "company_sk",
        _same("company_sk", "company_name", "src_system", "src_change_dtm"),
        group="sat",
    ),
    Target(
        "r_transaction_types",
        REF,
        "type_sk",
        _same("type_sk", "subtype", "transaction_type", "src_system", "src_change_dtm"),
        group="sat",
        nullable_key=False,
    ),
    HS_TRANSACTIONS,
    Target(
        "ls_transactions_clients",
        SAT,
        "transactions_clients_sk",
        _same("transactions_clients_sk", "src_system", "src_change_dtm", "src_action_type", "row_hash"),
        group="sat",
    ),
    Target(
        "ls_transactions_categories",
        SAT,
        "transactions_categories_sk",
        _same("transactions_categories_sk", "src_system", "src_change_dtm", "src_action_type", "row_hash"),
        group="sat",
    ),
)

# Per-key order of transaction changes after the change time: fingerprint,
# then client and category as numbers, then subtype, then the remaining raw
# values so that equal stamps never leave the order undefined.
TRANSACTION_ORDER = (
    "row_hash",
    "feed:client_id",
    "feed:product_category",
    "subtype",
    "transaction_type",
    "company_name",
    "amount",
    "transaction_dtm",
    "src_action_type",
)

TRANSACTIONS = FeedModel(
    feed="transactions_changes",
    schema=TRANSACTIONS_SCHEMA,
    key="id",
    stamp="stamp",
    operation="operation",
    hashdiff=TRANSACTION_HASHDIFF,
    delta_table="m_transactions",
    delta=_TX_DELTA,
    delta_key="transactions_sk",
    sat_table="hs_transactions",
    log_table="hs_transactions",
    targets=TRANSACTION_TARGETS,
    order=TRANSACTION_ORDER,
    latest_order=("row_hash",),
)

_NARROW_COLUMNS = (
    "transactions_sk",
    "transactions_bk",
    "src_system",
    "src_change_dtm",
    "src_action_type",
    "row_hash",
    "amount",
    "transaction_dtm",
    "type_sk",
    "company_sk",
)

# The narrow delta keeps the order columns it needs only while ordering.
TRANSACTIONS_NARROW = FeedModel(
    feed="transactions_changes",
    schema=TRANSACTIONS_SCHEMA,
    key="id",
    stamp="stamp",
    operation="operation",
    hashdiff=TRANSACTION_HASHDIFF,
    delta_table="m_hs_transactions",
    delta=tuple(d for d in _TX_DELTA if d.name in _NARROW_COLUMNS),
    delta_key="transactions_sk",
    sat_table="hs_transactions",
    log_table="hs_transactions",
    targets=(H_TRANSACTIONS, HS_TRANSACTIONS),
    order=(
        "row_hash",
        "feed:client_id",
        "feed:product_category",
        "feed:subtype",
        "feed:transaction_type",
        "feed:product_company",
        "amount",
        "transaction_dtm",
        "src_action_type",
    ),
    latest_order=("row_hash",),
    not_null=(
        "transactions_sk",
        "transactions_bk",
        "src_system",
        "src_change_dtm",
        "src_action_type",
        "row_hash",
        "transaction_dtm",
    ),
    one_char=("src_action_type",),
)

CATEGORIES = FeedModel(
    feed="categories_changes",
    schema=CATEGORIES_SCHEMA,
    key="id",
    stamp="stamp",
    operation="operation",
    hashdiff=(("name", False), ("description", False), ("mcc_code", False), ("operation", False)),
    row_hash_kind="exact",
    delta_table="m_categories",
    delta=(
        Derive("categories_sk", HUB_KEY, ("id",)),
        Derive("categories_bk", TEXT, ("id",)),
        Derive("src_system", SYSTEM),
        Derive("src_change_dtm", COPY, ("stamp",)),
        Derive("src_action_type", COPY, ("operation",)),
        Derive("name", COPY, ("name",)),
        Derive("description", COPY, ("description",)),
        Derive("mcc_code", COPY, ("mcc_code",)),
        Derive("row_hash", ROW_HASH),
    ),
    delta_key="categories_sk",
    sat_table="hs_categories",
    log_table="hs_categories",
    targets=(
        Target(
            "h_categories",
            HUB,
            "categories_sk",
            _same("categories_sk", "categories_bk", "src_system") + (("first_load_dtm", "src_change_dtm"),),
            group="hs",
            nullable_key=False,
        ),
        Target(
            "hs_categories",
            SAT,
            "categories_sk",
            _same(
                "categories_sk",
                "src_system",
                "src_change_dtm",
                "src_action_type",
                "name",
                "description",
                "mcc_code",
                "row_hash",
            ),
            group="hs",
        ),
    ),
    order=("name", "description", "mcc_code", "src_action_type", "row_hash"),
    latest_order=("name", "description", "mcc_code", "src_action_type", "row_hash"),
)

EVENTS = FeedModel(
    feed="events",
    schema=EVENTS_SCHEMA,
    key="user_id",
    stamp="ts",
    operation=None,
    hashdiff=(("event_type", False),),
    delta_table="m_events",
    delta=(
        Derive("user_sk", HUB_KEY, ("user_id",)),
        Derive("user_bk", TEXT, ("user_id",)),
        Derive("src_system", SYSTEM),
        Derive("src_change_dtm", COPY, ("ts",)),
        Derive("event_id", COPY, ("event_id",)),
        Derive("event_type", COPY, ("event_type",)),
        Derive("row_hash", ROW_HASH),
    ),
    delta_key="user_sk",
    sat_table="hs_events",
    log_table="hs_events",
    targets=(
        Target(
            "h_users",
            HUB,
            "user_sk",
            _same("user_sk", "user_bk", "src_system") + (("first_load_dtm", "src_change_dtm"),),
            group="hs",
        ),
        Target(
            "hs_events",
            SAT,
            "user_sk",
            _same("user_sk", "src_system", "src_change_dtm", "event_id", "event_type", "row_hash"),
            group="hs",
        ),
    ),
    order=("event_id", "row_hash"),
    latest_order=("event_id", "row_hash"),
)
