"""Change detection: which staged changes are real versions.

A change is real when its fingerprint differs from the change just before it
for the same key (``A A B A`` keeps ``A B A``), and a key's first change in a
batch is also compared with the latest version already stored.

Per-key windows and hot keys
----------------------------
A window partitioned by the key sends every change of one key to one task,
which suits all keys but a few: one may hold a large share of the feed.  Rows
are therefore counted first, by a hash of their key.  Keys whose hash meets more
than ``hot_rows`` rows are cut into time slices (``Settings.split_minutes``): the
lag runs per ``(key, slice)``, a small per-slice summary carries the last
fingerprint of each slice to the next one, and a join on ``(key, slice)`` hands
it to the first row of the following slice.  All other keys take a plain window.
The result is the same because slices are ordered like the change time, the
first ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcvault.functions.time import EPOCH_TEXT
from cdcvault.operators.projection import RAW, change_projection, delta_column, order_columns
from cdcvault.spec import FeedModel

STAMP = "src_change_dtm"
HASH = "row_hash"
PREV = "prev_row_hash"
FIRST_HASH = "0"  # prev_row_hash of a key's first change; never an MD5

_PK = "_cd_key"
_SLICE = "_cd_slice"
_LAG = "_cd_lag"
_LAST = "_cd_last"
_CARRY = "_cd_carry"
_BEFORE = "_cd_before"
_VAL = "_cd_value"

HOT_ROWS = 1_000_000
_HASHES = 1 << 16


def _order(columns: Sequence[str]) -> list[Column]:
    return [F.col(STAMP).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in columns]


def _reverse(columns: Sequence[str]) -> list[Column]:
    # The exact reverse of the ascending, NULLs-last change order.
    return [F.col(STAMP).desc_nulls_first()] + [F.col(c).desc_nulls_first() for c in columns]


def _slice_of(split_minutes: int) -> Column:
    minutes = F.timestamp_diff("MINUTE", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col(STAMP))
    return F.floor(minutes / F.lit(split_minutes))


def _key_hash() -> Column:
    return F.pmod(F.xxhash64(_PK), F.lit(_HASHES)).cast("int")


def _hot_hashes(rows: DataFrame, hot_rows: int) -> list[int]:
    """Hashes of ``_cd_key`` that more than ``hot_rows`` rows share, and far more than the average."""
    counts = rows.groupBy(_key_hash().alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    many = F.collect_list(F.when(F.col("n") > hot_rows, F.struct("n", "hash")))
    total, found = counts.agg(F.sum("n"), many).first()
    return sorted(r["hash"] for r in found if r["n"] > 4 * total / _HASHES)


def _order_struct(columns: Sequence[str]) -> Column:
    # Struct whose ordering equals the per-key change order: NULLs order
    # last, so each column enters as (is null, value).
    fields = [F.col(STAMP).isNull().alias("_n"), F.col(STAMP).alias("_s")]
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def _stored_latest(
    stored: DataFrame, key: str, latest_order: Sequence[str], batch: DataFrame | None = None
) -> DataFrame:
    """``(_cd_key, _cd_before)``: the hash each key's stored history ends with.

    With ``batch`` (rows keyed by ``_cd_key``), the history is first reduced
    to the batch's keys by a semi join, which adaptive execution can run as a
    broadcast of the batch's distinct keys.
    """
    keyed = stored.withColumn(_PK, F.coalesce(F.col(key), F.lit("")))
    if batch is not None:
        keyed = keyed.join(batch.select(_PK).distinct(), _PK, "left_semi")
    latest = latest_per_key(keyed, _PK, latest_order)
    return latest.select(_PK, F.col(HASH).alias(_BEFORE))


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str | Column,
    out: str,
    split_minutes: int | None = 60,
    *,
    reverse: bool = False,
    before: DataFrame | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in change order.

    ``reverse`` walks the order backwards, giving the next row's value.  The
    first row of a key gets the ``_cd_before`` value of ``before`` (keyed by
    ``_cd_key``), else NULL.  See the module docstring for the slicing.
    """
    val = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn(_PK, F.coalesce(F.col(key), F.lit(""))).withColumn(_VAL, val)
    sort = _order(order) if not reverse else _reverse(order)

    def plain(rows: DataFrame) -> DataFrame:
        if before is not None:
            rows = rows.join(before, _PK, "left")
        w = Window.partitionBy(_PK).orderBy(*sort)
        start = F.col(_BEFORE) if before is not None else F.lit(None)
        return rows.withColumn(out, F.coalesce(F.lag(_VAL).over(w), start)).drop(_PK, _BEFORE, _VAL)

    hot = [] if split_minutes is None else _hot_hashes(rows, hot_rows)
    if not hot:
        return plain(rows)
    others, rows = rows.where(~_key_hash().isin(hot)), rows.where(_key_hash().isin(hot))
    rows = rows.withColumn(_SLICE, _slice_of(split_minutes))
    # Last value of every (key, slice) in walking order, from a partial
    # aggregate, then carried to the key's next slice.
    edge = F.min_by if reverse else F.max_by
    slices = Window.partitionBy(_PK).orderBy(F.col(_SLICE).desc() if reverse else F.col(_SLICE))
    # Lagging the fingerprint under an order that starts with it: rows tied on
    # (time, fingerprint) share the value, so those two fields decide it and
    # the carry sorts far narrower rows.
    decisive = list(order[:1]) if isinstance(value, str) and value == HASH and list(order[:1]) == [HASH] else order
    carry = (
        rows.groupBy(_PK, _SLICE)
        .agg(edge(_VAL, _order_struct(decisive)).alias(_LAST))
        .withColumn(_CARRY, F.lag(_LAST).over(slices))
    )
    if before is not None:
        carry = carry.join(before, _PK, "left").withColumn(_CARRY, F.coalesce(F.col(_CARRY), F.col(_BEFORE)))
    carry = carry.select(_PK, _SLICE, _CARRY)
    w = Window.partitionBy(_PK, _SLICE).orderBy(*sort)
    sliced = (
        rows.withColumn(_LAG, F.lag(_VAL).over(w))
        .join(carry, [_PK, _SLICE], "left")
        .withColumn(out, F.coalesce(F.col(_LAG), F.col(_CARRY)))
        .drop(_PK, _SLICE, _LAG, _CARRY, _VAL)
    )
    return plain(others).unionByName(sliced)


def lag_prev_hash(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    split_minutes: int | None = 60,
    stored: DataFrame | None = None,
    latest_order: Sequence[str] = (HASH,),
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add ``prev_row_hash``: the fingerprint of the key's previous change.

    ``order`` lists the columns that order a key's changes after
    ``src_change_dtm`` (ascending, NULLs last).  A key's first change gets
    the hash of its latest version in ``stored`` (a satellite), or ``'0'``
    when there is none, so that one comparison both drops repeats inside the
    batch and drops a first change that repeats the stored version.
    """
    batch = df.select(F.coalesce(F.col(key), F.lit("")).alias(_PK))
    before = None if stored is None else _stored_latest(stored, key, latest_order, batch)
    lagged = previous_in_key(df, key, order, HASH, PREV, split_minutes, before=before, hot_rows=hot_rows)
    return lagged.withColumn(PREV, F.coalesce(F.col(PREV), F.lit(FIRST_HASH)))


def changed_rows_filter(df: DataFrame) -> DataFrame:
    """Keep changes whose fingerprint differs from the previous change's."""
    return df.where(F.col(HASH) != F.col(PREV))


def version_number(
    df: DataFrame, key: str, order: Sequence[str], split_minutes: int | None = 60, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Add ``rn``: 1, 2, 3, ... per key in change order, without gaps.

    For hot keys, ``rn`` is the row number inside the slice plus the number of
    rows in the key's earlier slices, taken from a per-slice count.
    """
    rows = df.withColumn(_PK, F.coalesce(F.col(key), F.lit("")))
    hot = [] if split_minutes is None else _hot_hashes(rows, hot_rows)
    others = rows.where(~_key_hash().isin(hot)) if hot else rows
    plain = others.withColumn("rn", F.row_number().over(Window.partitionBy(_PK).orderBy(*_order(order)))).drop(_PK)
    if not hot:
        return plain
    rows = rows.where(_key_hash().isin(hot)).withColumn(_SLICE, _slice_of(split_minutes))
    w = Window.partitionBy(_PK, _SLICE).orderBy(*_order(order))
    before = Window.partitionBy(_PK).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(_PK, _SLICE)
        .agg(F.count(F.lit(1)).alias("_cd_n"))
        .withColumn("_cd_offset", F.coalesce(F.sum("_cd_n").over(before), F.lit(0)))
        .drop("_cd_n")
    )
    sliced = (
        rows.withColumn("_cd_local", F.row_number().over(w))
        .join(offsets, [_PK, _SLICE], "left")
        .withColumn("rn", (F.col("_cd_local") + F.col("_cd_offset")).cast("int"))
        .drop(_PK, _SLICE, "_cd_local", "_cd_offset")
    )
    return plain.unionByName(sliced)


def _latest_struct(latest_order: Sequence[str]) -> Column:
    # NULLs order last, so a NULL value is the greatest: compare (is null, value).
    fields = [F.col(STAMP).alias(STAMP)]
    for i, c in enumerate(latest_order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def latest_per_key(satellite: DataFrame, key: str, latest_order: Sequence[str] = (HASH,)) -> DataFrame:
    """Each key's newest stored version: greatest change time, then ``latest_order``.

    Written as a grouped ``max`` over a struct, so partial aggregation collapses
    each key before the shuffle; a key with a long history costs one row per
    map task, not one task for its whole history.  The operation and source
    system do not matter: a delete can be the latest version.
    """
    cols = [STAMP] + [c for c in latest_order]
    m = F.max(_latest_struct(latest_order)).alias("_latest")
    out = satellite.groupBy(key).agg(m)
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in dict.fromkeys(cols)])


def first_version_matches(batch_first: DataFrame, latest: DataFrame, key: str, how: str) -> DataFrame:
    """Join a key's first batch change with the stored latest version.

    ``how='left_anti'`` keeps first changes that are new, ``'left_semi'`` the
    ones that repeat the stored version.  The key compares NULL-safely, since
    a satellite keeps NULL-key rows as one key.
    """
    cond = batch_first[key].eqNullSafe(latest[key]) & (batch_first[HASH] == latest[HASH])
    return batch_first.join(latest.select(key, HASH), cond, how)


def detect_changes(stage: DataFrame, stored: DataFrame, model: FeedModel, src_system: str) -> DataFrame:
    """The staged feed rows of changes that are real versions.

    ``stored`` is the satellite already loaded.  A change is kept when its
    fingerprint differs from the previous change of its key, the stored
    latest version standing in as the previous change of the key's first one.

    Feed rows are dealt to tasks by key before their hashes are derived: a feed row
    is much narrower than its hash keys, fingerprint and order columns.
    """
    settings = model.settings
    hashed = F.coalesce(delta_column(model, src_system, model.delta_key), F.lit(""))

    def changed(rows: DataFrame, split_minutes: int | None) -> DataFrame:
        lagged = lag_prev_hash(
            change_projection(rows, model, src_system),
            model.delta_key,
            order_columns(model),
            split_minutes,
            stored=stored,
            latest_order=model.latest_order,
            hot_rows=0,
        )
        return changed_rows_filter(lagged).select(f"{RAW}.*")

    hot = [] if settings.split_minutes is None else _hot_hashes(stage.select(hashed.alias(_PK)), settings.hot_rows)
    if not hot:
        return changed(stage.repartition(hashed), None)
    is_hot = F.pmod(F.xxhash64(hashed), F.lit(_HASHES)).cast("int").isin(hot)
    return changed(stage.where(~is_hot).repartition(hashed), None).unionByName(changed(stage.where(is_hot), settings.split_minutes))
