"""Views and checks over a loaded vault and over raw change feeds.

All functions take and return DataFrames.  Per-key orderings reuse the
sliced windows of :mod:`cdcvault.operators.change_detection`, and per-key
"latest" lookups are grouped ``max`` aggregates, so a key holding a large
share of the history is pre-aggregated map-side instead of landing in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcvault.operators.components import connected_components
from cdcvault.functions.hashing import composite_hash_key
from cdcvault.functions.time import ntz_literal
from cdcvault.operators.change_detection import previous_in_key
from cdcvault.operators.projection import ORDER_PREFIX, RAW, change_projection, order_columns
from cdcvault.sources.vault_store import Vault
from cdcvault.spec import COPY, FeedModel

SAT_KEY = "transactions_sk"


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]


def latest_rows(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each ``key``, the values of ``columns`` from its greatest row by ``order``.

    ``order`` columns compare ascending with NULLs last (so a NULL is the
    greatest value); the result keeps ``key`` and ``columns``.
    """
    fields = []
    for c in order:
        fields.extend(_nulls_last(c))
    extra = [c for c in columns if c not in order]
    fields.extend(F.col(c).alias(c) for c in extra)
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns])


def last_feed_rows(feed: DataFrame, model: FeedModel, src_system: str = "PG") -> DataFrame:
    """Each key's last feed row in change order, with the feed's columns.

    The columns that order a key's changes hold every value of the feed row, so nothing else is compared or sent.
    """
    order = ["src_change_dtm", *order_columns(model)]
    names = {d.sources[0]: d.name for d in model.delta if d.kind == COPY} | {n[len(ORDER_PREFIX) :]: n for n in order if n.startswith(ORDER_PREFIX)}
    keyed = change_projection(feed, model, src_system).select(F.col(f"{RAW}.{model.key}").alias(model.key), *order)
    last = latest_rows(keyed, model.key, order, order)
    return last.select(*[F.col(names.get(c, c)).alias(c) for c in model.schema.names])


def changed_per_month(sat: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Versions per calendar month and an estimate of the distinct transactions among them."""
    month = F.trunc(F.to_date("src_change_dtm"), "month").alias("month")
    return sat.groupBy(month).agg(
        F.count(F.lit(1)).alias("versions"),
        F.approx_count_distinct(SAT_KEY, relative_error).cast("double").alias("approx_transactions"),
    )


def version_quantiles(sat: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000):
    """Approximate quantiles of versions per transaction, with the exact maximum."""
    per_key = sat.groupBy(SAT_KEY).agg(F.count(F.lit(1)).alias("v"))
    stats = per_key.agg(
        F.percentile_approx("v", list(quantiles), accuracy).alias("_qs"),
        F.max("v").alias("max_versions"),
    )
    qs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_qs").alias("versions"))
    return stats.select(F.explode(qs).alias("_z"), "max_versions").select(
        F.col("_z.q").alias("q"), F.col("_z.versions").cast("long").alias("versions"), F.col("max_versions").cast("long")
    )


def most_changed(sat: DataFrame, hub: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` transactions by versions, then business key; ranked 1..top."""
    counts = sat.groupBy(SAT_KEY).agg(F.count(F.lit(1)).alias("versions"))
    named = counts.join(hub.select(SAT_KEY, "transactions_bk"), SAT_KEY)
    order = [F.col("versions").desc(), F.col("transactions_bk").asc()]
    # A global top-k: each task keeps its own best ``top`` rows before one
    # small final sort, so the rank window sees at most ``top`` rows.
    best = named.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
        "transactions_bk",
        "versions",
    )


def client_groups(pairs: DataFrame) -> DataFrame:
    """Connected groups of clients that share a transaction, chains included.

    ``pairs`` holds ``(transactions_sk, client_id)``; the result is
    ``client_id, group_id, group_size`` for clients in groups of two or more,
    ``group_id`` being the group's smallest client id.

    Each transaction links its smallest client to its others, so pairs of
    clients are never formed, and chains of any length are followed in a
    number of rounds that grows with the logarithm of their length.
    """
    pairs = pairs.select("transactions_sk", "client_id").distinct()
    first = pairs.groupBy("transactions_sk").agg(F.min("client_id").alias("first"), F.count(F.lit(1)).alias("clients"))
    links = pairs.join(first.where("clients > 1"), "transactions_sk").select("first", "client_id")
    groups = connected_components(links, "first", "client_id").checkpoint()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"), "group_size"
    )


def orphan_keys(references: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Per reference ``(child, child df, column, parent, parent df, parent column)``, rows whose key is missing."""
    parts = []
    for child, child_df, column, parent, parent_df, parent_column in references:
        keys = child_df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        missing = keys.join(parent_df.select(F.col(parent_column).alias("_k")), "_k", "left_anti")
        parts.append(
            missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows")).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consecutive_hashdiff(sat: DataFrame, split_minutes: int | None = 60) -> DataFrame:
    """Versions, keys, and versions repeating the previous version's fingerprint."""
    lagged = previous_in_key(sat, SAT_KEY, ["row_hash"], "row_hash", "_prev", split_minutes)
    return lagged.agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(SAT_KEY).alias("keys"),
        F.count(F.when(F.col("row_hash") == F.col("_prev"), 1)).alias("violations"),
    )


def type_collisions(feed: DataFrame) -> DataFrame:
    """Distinct (type, subtype) pairs whose type key another distinct pair shares."""
    pairs = feed.select("transaction_type", "subtype").distinct()
    keyed = pairs.withColumn("type_sk", composite_hash_key("transaction_type", "subtype"))
    shared = keyed.groupBy("type_sk").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= 2)
    return keyed.join(shared, "type_sk").select("transaction_type", "subtype", "type_sk", "pairs")


def untracked_changes(projected: DataFrame, key: str, order: Sequence[str], split_minutes: int | None) -> DataFrame:
    """Dropped repeats whose client, category or subtype differs from the change before."""
    tracked = F.struct("row_hash", "_ord_client_id", "_ord_product_category", "subtype", "_id", "_stamp")
    prev = previous_in_key(projected, key, order, tracked, "_p", split_minutes)
    same = F.col("row_hash") == F.col("_p.row_hash")
    client = ~F.col("_ord_client_id").eqNullSafe(F.col("_p._ord_client_id"))
    category = ~F.col("_ord_product_category").eqNullSafe(F.col("_p._ord_product_category"))
    subtype = ~F.col("subtype").eqNullSafe(F.col("_p.subtype"))
    return prev.where(same & (client | category | subtype)).select(
        F.col("_id").alias("id"),
        F.col("_stamp").alias("stamp"),
        client.alias("client_changed"),
        category.alias("category_changed"),
        subtype.alias("subtype_changed"),
    )


def tie_stamps(feed: DataFrame) -> DataFrame:
    """``(id, stamp)`` held by two or more differing feed rows."""
    distinct = feed.where(F.col("stamp").isNotNull()).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct.groupBy("id", "stamp")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Feed rows stored two or more times, identical in every column, with their copies."""
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def table_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows and distinct non-NULL first-column values per table."""
    parts = []
    for name, df in tables:
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(first).alias("keys")).select(
                F.lit(name).alias("table_name"), "rows", "keys"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_changes(sat: DataFrame) -> DataFrame:
    """Versions and distinct transactions per day and operation as sent."""
    return sat.groupBy(F.to_date("src_change_dtm").alias("day"), "src_action_type").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct(SAT_KEY).alias("transactions")
    )


def deleted(sat: DataFrame, hub: DataFrame) -> DataFrame:
    """Transactions whose latest version is a delete (``D`` or ``d``)."""
    latest = latest_rows(sat, SAT_KEY, ["src_change_dtm", "row_hash"], ["src_change_dtm", "src_action_type"])
    gone = latest.where(F.col("src_action_type").isin("D", "d"))
    return gone.join(hub.select(SAT_KEY, "transactions_bk"), SAT_KEY).select(
        "transactions_bk", F.col("src_change_dtm").alias("deleted_at")
    )


def watermarks(log: DataFrame) -> DataFrame:
    """Windows logged and how far, per exact (table, source system)."""
    return log.groupBy("table_name", "src_system").agg(
        F.count(F.lit(1)).alias("loads"), F.min("begin_dtm").alias("first_begin"), F.max("end_dtm").alias("last_end")
    )


def unloaded(feed: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Feed rows outside ``(begin, end]``, with why."""
    s = F.col("stamp")
    reason = (
        F.when(s.isNull(), F.lit("no_stamp"))
        .when(s <= ntz_literal(begin), F.lit("late"))
        .when(s > ntz_literal(end), F.lit("future"))
    )
    return feed.select("id", "stamp", "operation", reason.alias("reason")).where(F.col("reason").isNotNull())


SAT_STATE = ["src_change_dtm", "src_action_type", "row_hash", "amount", "transaction_dtm", "type_sk", "company_sk"]


def point_in_time(sat: DataFrame, as_of: datetime) -> DataFrame:
    """Each transaction's latest version at or before ``as_of``."""
    before = sat.where(F.col("src_change_dtm") <= ntz_literal(as_of))
    return latest_rows(before, SAT_KEY, ["src_change_dtm", "row_hash"], SAT_STATE).select(SAT_KEY, *SAT_STATE)


def effectivity(sat: DataFrame, split_minutes: int | None = 60) -> DataFrame:
    """Each version's validity: from its change time to the next version's."""
    nxt = previous_in_key(sat, SAT_KEY, ["row_hash"], "src_change_dtm", "valid_to", split_minutes, reverse=True)
    return nxt.select(
        SAT_KEY,
        "row_hash",
        F.col("src_change_dtm").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def current_view(hub: DataFrame, sat: DataFrame, types: DataFrame, companies: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every hub row with its latest version, type pair and merchant name; ``also`` names hash keys to keep."""
    latest = latest_rows(
        sat,
        SAT_KEY,
        ["src_change_dtm", "row_hash"],
        ["src_change_dtm", "src_action_type", "amount", "transaction_dtm", "type_sk", "company_sk"],
    )
    return (
        hub.select(SAT_KEY, "transactions_bk")
        .join(latest, SAT_KEY, "left")
        .join(types.select("type_sk", "transaction_type", "subtype"), "type_sk", "left")
        .join(companies.where(F.col("company_sk").isNotNull()).select("company_sk", "company_name"), "company_sk", "left")
        .select(
            *also,
            "transactions_bk",
            "src_change_dtm",
            "src_action_type",
            "amount",
            "transaction_dtm",
            "transaction_type",
            "subtype",
            "company_name",
        )
    )


def _newest_links(link: DataFrame, link_sat: DataFrame, link_key: str, owner: str) -> DataFrame:
    """Each link's newest version with the two keys that it joins.

    Both sides are reduced to one row per link before they meet, and stay where the join needs them.
    """
    pairs = link.groupBy(link_key).agg(F.max(F.struct(SAT_KEY, owner)).alias("_pair"))
    newest = latest_rows(link_sat, link_key, ["src_change_dtm", "row_hash"], ["src_change_dtm", "row_hash"])
    return newest.join(pairs, link_key).select("src_change_dtm", "row_hash", "_pair.*")


def current_client(link: DataFrame, link_sat: DataFrame) -> DataFrame:
    """Each transaction's client per its latest client-link version."""
    versions = _newest_links(link, link_sat, "transactions_clients_sk", "clients_sk")
    latest = latest_rows(versions, SAT_KEY, ["src_change_dtm", "row_hash"], ["src_change_dtm", "clients_sk"])
    return latest.select(SAT_KEY, "clients_sk", F.col("src_change_dtm").alias("since"))


def current_category(link: DataFrame, link_sat: DataFrame) -> DataFrame:
    """Each transaction's category per its latest category-link version."""
    versions = _newest_links(link, link_sat, "transactions_categories_sk", "categories_sk")
    return latest_rows(versions, SAT_KEY, ["src_change_dtm", "row_hash"], ["categories_sk"])


def with_owners(vault: Vault, state: DataFrame) -> DataFrame:
    """Add the business keys ``clients_bk`` and ``categories_bk`` of each transaction's client and category now."""
    client = current_client(vault.read("l_transactions_clients"), vault.read("ls_transactions_clients")).drop("since")
    category = current_category(vault.read("l_transactions_categories"), vault.read("ls_transactions_categories"))
    for name, current in (("clients", client), ("categories", category)):
        names = vault.read(f"h_{name}").where(F.col(f"{name}_sk").isNotNull()).select(f"{name}_sk", f"{name}_bk").distinct()
        state = state.join(current.join(names, f"{name}_sk").drop(f"{name}_sk"), SAT_KEY, "left")
    return state


def category_latest(feed: DataFrame) -> DataFrame:
    """Each category's latest change; ties by name, description, code (NULL lowest), then operation."""
    cols = ["stamp", "name", "description", "mcc_code", "operation"]
    fields = []
    for c in cols:
        fields.extend([F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(c)])
    best = feed.where(F.col("stamp").isNotNull()).groupBy("id").agg(F.max(F.struct(*fields)).alias("_b"))
    return best.select(
        "id",
        F.col("_b.stamp").alias("stamp"),
        F.col("_b.operation").alias("operation"),
        F.col("_b.name").alias("name"),
        F.col("_b.description").alias("description"),
        F.col("_b.mcc_code").alias("mcc_code"),
    )


def growth_per_load(tables: Sequence[tuple[str, DataFrame]], log: DataFrame) -> DataFrame:
    """Rows each logged load appended to each table, with the load's window.

    ``tables`` are ``(name, rows with load_id)``; ``log`` the log with
    ``load_id``.  Loads that appended nothing to a table show 0.
    """
    parts = [df.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)) for name, df in tables]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    loads = log.where(F.col("load_id") >= 1).groupBy("load_id").agg(
        F.min("begin_dtm").alias("begin_dtm"), F.max("end_dtm").alias("end_dtm")
    )
    grid = loads.withColumn("table_name", F.explode(F.array(*[F.lit(n) for n, _ in tables])))
    return grid.join(counts, ["load_id", "table_name"], "left").select(
        "load_id", "begin_dtm", "end_dtm", "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def turnover_by_knowledge(sat: DataFrame, first: date, last: date, split_minutes: int | None = 60) -> DataFrame:
    """Each business month's turnover as known at the start of every month from ``first`` to ``last``.

    A version adds its amount from the first of these dates at which it is the current state, and
    takes it away at the first at which it no longer is.  Running sums over the few dates of a month
    then give every figure, without repeating versions per date.
    """
    ranges = previous_in_key(sat, SAT_KEY, ["row_hash"], "src_change_dtm", "valid_to", split_minutes, reverse=True)
    counted = ranges.where(~F.upper("src_action_type").eqNullSafe("D") & F.col("transaction_dtm").isNotNull())

    def known(stamp: str) -> Column:
        month = F.trunc(stamp, "month")
        later = F.when(month.cast("timestamp_ntz") < F.col(stamp), F.add_months(month, 1)).otherwise(month)
        return F.greatest(later, F.lit(first))

    steps = F.array(
        F.struct(known("src_change_dtm").alias("known_at"), F.lit(1).alias("sign")),
        F.struct(F.when(F.col("valid_to").isNotNull(), known("valid_to")).alias("known_at"), F.lit(-1).alias("sign")),
    )
    amount = F.coalesce("amount", F.lit(0)).cast("long")
    changes = (
        counted.select(F.trunc("transaction_dtm", "month").alias("month"), amount.alias("amount"), F.explode(steps).alias("s"))
        .where(F.col("s.known_at") <= F.lit(last))
        .groupBy("month", "s.known_at")
        .agg(F.sum("s.sign").alias("n"), F.sum(F.col("s.sign") * F.col("amount")).alias("total"))
    )
    dates = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    grid = changes.select("month").distinct().withColumn("known_at", F.explode(dates))
    upto = Window.partitionBy("month").orderBy("known_at")
    return (
        grid.join(changes, ["month", "known_at"], "left")
        .select("month", "known_at", F.sum("n").over(upto).alias("transactions"), F.sum("total").over(upto).alias("total_amount"))
        .where("transactions > 0")
    )


RECONCILED = {
    "operation": "src_action_type",
    "amount": "amount",
    "date": "transaction_dtm",
    "transaction_type": "transaction_type",
    "subtype": "subtype",
    "product_company": "company_name",
    "client_id": "clients_bk",
    "product_category": "categories_bk",
}
"""Feed columns with the vault's columns that should agree with them."""


def reconcile(source: DataFrame, vault_state: DataFrame) -> DataFrame:
    """``id, attribute, source_value, vault_value`` for every difference between source and vault.

    ``source`` has one feed row per id, ``vault_state`` one row per ``transactions_bk``.  An id that
    the vault lacks gives one row with the attribute ``id``.
    """
    both = source.alias("s").join(vault_state.alias("v"), F.col("s.id").cast("string") == F.col("v.transactions_bk"), "left")
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("attribute"), F.col(f"s.{name}").cast("string").alias("source_value"), F.col(f"v.{column}").cast("string").alias("vault_value"))
            for name, column in RECONCILED.items()
        ]
    )
    missing = F.struct(F.lit("id").alias("attribute"), F.col("s.id").cast("string").alias("source_value"), F.lit(None).cast("string").alias("vault_value"))
    differing = F.filter(pairs, lambda p: ~p.source_value.eqNullSafe(p.vault_value))
    found = F.when(F.col("v.transactions_bk").isNull(), F.array(missing)).otherwise(differing)
    return both.select("s.id", F.explode(found).alias("_d")).select("id", "_d.*")
