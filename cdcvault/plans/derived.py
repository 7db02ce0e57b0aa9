"""Tables for reports that each load extends from its own changes, without reading the history again.

A load hands a :class:`DerivedTable` its delta and the newest versions stored before it.  The rows that
come back are written under the load's id, before its log row: they become visible with the load, and
a retry replaces them.  A table must follow its vault from the first load on, by a model that carries the columns it
needs (:func:`followed`).

* :data:`SNAPSHOTS`: the version that each transaction had at every month's start.
* :data:`TURNOVER`: what each load changed in the merchants' monthly turnover; :func:`monthly_turnover`
  adds the changes up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcvault.functions.hashing import packed, unpacked
from cdcvault.functions.time import ntz_literal
from cdcvault.plans.state import State
from cdcvault.presets import TRANSACTIONS
from cdcvault.sources.vault_store import Vault, path_exists
from cdcvault.spec import FeedModel

# Link keys with the business key that each joins to the transaction's: far shorter to keep and to move.
LINKS = {"transactions_clients_sk": "clients_bk", "transactions_categories_sk": "categories_bk"}
FACTS = ("src_action_type", "company_sk", "transaction_dtm", "amount")

KEY = TRANSACTIONS.delta_key
_VERSION = ("src_change_dtm", "row_hash")
_HASHES = (KEY, "row_hash")


@dataclass(frozen=True)
class DerivedTable:
    """``rows(delta, stored, begin, end)`` gives what a load of the window ``(begin, end]`` appends.

    ``carried`` names the delta columns it needs of the versions stored before.
    """

    table: str
    schema: T.StructType
    rows: Callable[[DataFrame, DataFrame, datetime, datetime], DataFrame]
    carried: tuple[str, ...]


def followed(*tables: DerivedTable) -> FeedModel:
    """The transaction vault, its newest versions holding what ``tables`` need."""
    return replace(TRANSACTIONS, carried=tuple(dict.fromkeys(name for table in tables for name in table.carried)))


class NotFollowed(RuntimeError):
    """An earlier load did not extend a derived table, or did not keep what it needs, so it has a gap."""


def check_followed(vault: Vault, model: FeedModel, state: State, tables: Sequence[DerivedTable]) -> None:
    if state.last is None or not tables:
        return
    kept = vault.spark.read.parquet(vault.partition_path(model.state_table, state.start)).columns
    for table in tables:
        if not path_exists(vault.spark, vault.partition_path(table.table, state.last)):
            raise NotFollowed(f"load {state.last} of {model.log_table} did not extend {table.table}")
        if missing := set(table.carried) - set(kept):
            raise NotFollowed(f"load {state.start} of {model.log_table} did not keep {sorted(missing)} for {table.table}")


def _month_from(time: Column) -> Column:
    """The first month's start at or after ``time``, as a date."""
    month = F.trunc(time.cast("date"), "month")
    return F.when(month.cast("timestamp_ntz") == time, month).otherwise(F.add_months(month, 1))


def snapshot_rows(delta: DataFrame, stored: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Every key's newest version at each month's start in ``(begin, end]``.

    A version holds from the first month's start after it to the next version's.  Only the newest one of
    each month is kept before versions are put in order, so a key with many changes has few rows there.
    """
    after_begin = _month_from(ntz_literal(begin + timedelta(microseconds=1)))
    first = F.greatest(_month_from(F.col("src_change_dtm")), after_begin)
    last = F.trunc(ntz_literal(end).cast("date"), "month")
    columns = (KEY, *_VERSION, *LINKS.values())
    versions = delta.select(*columns).unionByName(stored.select(*columns)).withColumn("_from", first).where(F.col("_from") <= last)
    newest = packed(versions, _HASHES).groupBy(KEY, "_from").agg(F.max(F.struct(*columns[1:])).alias("_v"))
    following = F.lead("_from").over(Window.partitionBy(KEY).orderBy("_from"))
    months = F.sequence("_from", F.coalesce(F.add_months(following, -1), last), F.expr("INTERVAL 1 MONTH"))
    held = unpacked(newest.select(KEY, "_v.*", months.cast("array<timestamp_ntz>").alias("_months")), _HASHES)
    linked = held.withColumns({link: F.md5(F.concat_ws("", KEY, F.md5(end_key))) for link, end_key in LINKS.items()})
    return linked.select(KEY, *_VERSION, *LINKS, F.explode("_months").alias("snapshot_dtm"))


def turnover_rows(delta: DataFrame, stored: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """What the load changes per merchant and month: new newest versions count, those they replace count back.

    Deletes and transactions without a date count nowhere; a missing amount counts as 0.
    """
    columns = (*_VERSION, *FACTS)
    keys = delta.select(F.col(KEY).alias("_key")).distinct()
    changed = stored.join(keys, F.col(KEY).eqNullSafe(F.col("_key")), "left_semi")
    versions = delta.select(KEY, F.struct(*columns).alias("v"), F.lit(True).alias("new")).unionByName(
        changed.select(KEY, F.struct(*columns).alias("v"), F.lit(False).alias("new"))
    )
    both = versions.groupBy(KEY).agg(F.max("v").alias("after"), F.max(F.when(~F.col("new"), F.col("v"))).alias("before"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    counted = both.select(F.inline(signed)).where(
        F.col("v.transaction_dtm").isNotNull() & ~F.coalesce(F.col("v.src_action_type").isin("D", "d"), F.lit(False))
    )
    totals = counted.groupBy("v.company_sk", F.trunc(F.col("v.transaction_dtm").cast("date"), "month").alias("month")).agg(
        F.sum("sign").alias("transactions"), F.sum(F.col("sign") * F.coalesce(F.col("v.amount").cast("long"), F.lit(0))).alias("total_amount")
    )
    return totals.where((F.col("transactions") != 0) | (F.col("total_amount") != 0))


def monthly_turnover(vault: Vault) -> DataFrame:
    """Transactions and their total amount per merchant and month, as of the last load."""
    totals = vault.read(TURNOVER.table).groupBy("company_sk", "month").agg(F.sum("transactions").alias("transactions"), F.sum("total_amount").alias("total_amount"))
    names = vault.read("r_companies").where(F.col("company_sk").isNotNull()).groupBy("company_sk").agg(F.min("company_name").alias("company_name"))
    return totals.where(F.col("transactions") > 0).join(names, "company_sk", "left").select("company_sk", "month", "company_name", "transactions", "total_amount")


_DELTA = TRANSACTIONS.delta_schema()
SNAPSHOTS = DerivedTable(
    "s_transactions_monthly",
    T.StructType([T.StructField("snapshot_dtm", T.TimestampNTZType()), *[_DELTA[n] for n in (KEY, *_VERSION, *LINKS)]]),
    snapshot_rows,
    tuple(LINKS.values()),
)
TURNOVER = DerivedTable(
    "s_merchant_turnover",
    T.StructType([_DELTA["company_sk"], T.StructField("month", T.DateType()), T.StructField("transactions", T.LongType()), T.StructField("total_amount", T.LongType())]),
    turnover_rows,
    FACTS,
)

FOLLOWED = followed(SNAPSHOTS, TURNOVER)
"""The model for a vault that all tables above follow."""
