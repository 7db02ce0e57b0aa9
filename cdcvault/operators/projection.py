"""Load windows and the hash-stage projection.

The window filter is written as two plain comparisons against
``timestamp_ntz`` literals so that Catalyst pushes it into the feed's scan
(Parquet row-group statistics or a JDBC ``WHERE``).  The projection turns a
staged feed row into vault form in one ``select`` of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.functions.hashing import (
    check_textable,
    composite_hash_key,
    exact_values_hash,
    hub_hash_key,
    link_hash_key,
    row_hashdiff,
    separated_hash_key,
    text,
)
from cdcvault.functions.time import ntz_literal
from cdcvault.spec import COPY, HUB_KEY, LINK_KEY, ROW_HASH, SYSTEM, TEXT, TYPE_KEY, FeedModel

ORDER_PREFIX = "_ord_"


def load_window_filter(df: DataFrame, stamp: str, begin: str | datetime, end: str | datetime) -> DataFrame:
    """Rows with ``begin < stamp <= end``; a NULL stamp never qualifies.

    Windows that share a bound select each row of their union exactly once.
    """
    s = F.col(stamp)
    return df.where((s > ntz_literal(begin)) & (s <= ntz_literal(end)))


def row_hash_expr(model: FeedModel) -> Column:
    if model.row_hash_kind == "exact":
        return exact_values_hash(*[c for c, _ in model.hashdiff])
    return row_hashdiff(model.hashdiff)


def _derive(model: FeedModel, kind: str, sources: tuple[str, ...], src_system: str) -> Column:
    if kind == COPY:
        return F.col(sources[0])
    if kind == TEXT:
        return text(sources[0])
    if kind == HUB_KEY:
        return hub_hash_key(sources[0])
    if kind == LINK_KEY:
        return link_hash_key(*sources)
    if kind == TYPE_KEY:
        if model.settings.type_key == "separated":
            return separated_hash_key(*sources)
        return composite_hash_key(*sources)
    if kind == ROW_HASH:
        return row_hash_expr(model)
    if kind == SYSTEM:
        return F.lit(src_system)
    raise ValueError(f"unknown derivation {kind!r}")


def hashed_columns(model: FeedModel) -> list[str]:
    cols = [name for c, _ in model.hashdiff for name in (c if isinstance(c, tuple) else (c,))]
    for d in model.delta:
        if d.kind in (TEXT, HUB_KEY, LINK_KEY, TYPE_KEY):
            cols.extend(d.sources)
    return sorted(set(cols))


def order_columns(model: FeedModel) -> list[str]:
    """Delta-side names of the per-key order columns after the change time."""
    return [ORDER_PREFIX + tok[5:] if tok.startswith("feed:") else tok for tok in model.order]


RAW = "_raw"


def delta_column(model: FeedModel, src_system: str, name: str) -> Column:
    """The delta column ``name`` of a staged feed row."""
    derived = next(d for d in model.delta if d.name == name)
    return _derive(model, derived.kind, derived.sources, src_system)


def change_projection(stage: DataFrame, model: FeedModel, src_system: str, also: Sequence[str] = ()) -> DataFrame:
    """What finding real changes needs: key, change time, fingerprint and order, with the feed row in ``_raw``.

    The other hash keys are derived later, for the rows that remain; ``also`` names delta columns to derive now.
    """
    check_textable(stage.schema, hashed_columns(model))
    ordering = order_columns(model)
    needed = {model.delta_key, "src_change_dtm", "row_hash", *ordering, *also}
    exprs = [_derive(model, d.kind, d.sources, src_system).alias(d.name) for d in model.delta if d.name in needed]
    exprs += [F.col(name[len(ORDER_PREFIX) :]).alias(name) for name in ordering if name.startswith(ORDER_PREFIX)]
    return stage.select(*exprs, F.struct(*stage.columns).alias(RAW))


def hash_stage_projection(
    stage: DataFrame, model: FeedModel, src_system: str, keep_order_columns: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Staged feed rows in vault form: keys, hash keys and fingerprint.

    With ``keep_order_columns`` the raw feed columns that only order a key's
    changes (for example ``client_id`` as a number) ride along under a
    ``_ord_`` prefix; change detection drops them again.  ``also`` names
    further columns of ``stage`` to keep.
    """
    check_textable(stage.schema, hashed_columns(model))
    exprs = [_derive(model, d.kind, d.sources, src_system).alias(d.name) for d in model.delta]
    if keep_order_columns:
        for tok in model.order:
            if tok.startswith("feed:"):
                exprs.append(F.col(tok[5:]).alias(ORDER_PREFIX + tok[5:]))
    return stage.select(*exprs, *also)
