"""Rows to append to hubs, links, reference tables and satellites.

Each loader is a pure function of the stored delta and the target's current
contents, returning only the rows to append; writing is left to
:mod:`cdcvault.sources.vault_store`.  Targets are insert-only, so a loader
never returns a row that changes or removes a stored one.

Hubs and reference tables aggregate before they anti-join: the partial
aggregate collapses every key map-side, so a key carried by a large share of
the delta costs one row per map task, and the anti-join then sees one row per
key.  Links without grouping anti-join the delta rows themselves; a skewed
link key there is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcvault.functions.hashing import packed, unpacked
from cdcvault.spec import HUB, LINK, REF, SAT, FeedModel, Settings, Target


def anti_join_new_keys(
    df: DataFrame, target: DataFrame | Sequence[DataFrame], key: str, target_key: str | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among the target's keys.

    A target stored in several pieces is joined piece by piece, so that each keeps its own layout.

    Equality never holds for NULL, so a row with a NULL key always passes,
    even when the target already stores a NULL key.

    The target grows with every load while a batch touches few keys, so the
    target's key column is first reduced to the batch's keys with a semi
    join; adaptive execution broadcasts the batch's distinct keys when their
    measured size allows, so the history is scanned but not shuffled.
    """
    if not isinstance(target, DataFrame):
        for piece in target:
            df = anti_join_new_keys(df, piece, key, target_key)
        return df
    tk = target_key or key
    batch_keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    present = target.select(F.col(tk).alias(key)).join(batch_keys, on=key, how="left_semi")
    return df.join(present, on=key, how="left_anti")


def group_min_per_key(df: DataFrame, key: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``key`` with ``min`` of each column taken on its own.

    ``columns`` maps output names to input columns.  The values of one output
    row need not come from one input row.  Strings compare by UTF-8 bytes and
    NULLs are ignored (NULL only when all are NULL).
    """
    return df.groupBy(key).agg(*[F.min(src).alias(out) for out, src in columns])


def _key_out(target: Target) -> str:
    for out, src in target.columns:
        if src == target.key:
            return out
    raise ValueError(f"target {target.table} does not store its key {target.key}")


def _grouped_new(delta: DataFrame, existing: DataFrame | Sequence[DataFrame], target: Target, settings: Settings) -> DataFrame:
    key_out = _key_out(target)
    src = delta
    if settings.null_keys == "skip":
        src = src.where(F.col(target.key).isNotNull())
    values = [(out, s) for out, s in target.columns if s != target.key]
    grouped = group_min_per_key(src, target.key, values).withColumnRenamed(target.key, key_out)
    new = anti_join_new_keys(grouped, existing, key_out)
    return new.select(*[out for out, _ in target.columns])


def hub_rows(delta: DataFrame, existing: DataFrame | Sequence[DataFrame], target: Target, settings: Settings) -> DataFrame:
    """New hub keys with the minimum business key and first change time."""
    return _grouped_new(delta, existing, target, settings)


def ref_rows(delta: DataFrame, existing: DataFrame | Sequence[DataFrame], target: Target, settings: Settings) -> DataFrame:
    """New reference keys; each value column is its own minimum over the key's rows."""
    return _grouped_new(delta, existing, target, settings)


def link_rows(delta: DataFrame, existing: DataFrame | Sequence[DataFrame], target: Target, settings: Settings) -> DataFrame:
    """Delta rows carrying a link key the link does not hold yet.

    Without grouping a new pair seen in ``n`` delta rows gives ``n`` link rows,
    so link contents depend on where loads are cut.  ``dedupe_links`` gives one
    row per new pair with its earliest change time instead.
    """
    if settings.dedupe_links:
        return _grouped_new(delta, existing, target, settings)
    key_out = _key_out(target)
    rows = delta.select(*[F.col(src).alias(out) for out, src in target.columns])
    return anti_join_new_keys(rows, existing, key_out).select(*[out for out, _ in target.columns])


def sat_rows(delta: DataFrame, target: Target) -> DataFrame:
    """Every delta row as a new version of the satellite."""
    return delta.select(*[F.col(src).alias(out) for out, src in target.columns])


def target_rows(delta: DataFrame, existing: DataFrame | Sequence[DataFrame] | None, target: Target, settings: Settings) -> DataFrame:
    """Rows that one load appends to ``target``."""
    if target.kind == SAT:
        return sat_rows(delta, target)
    assert existing is not None
    if target.kind == HUB:
        return hub_rows(delta, existing, target, settings)
    if target.kind == REF:
        return ref_rows(delta, existing, target, settings)
    if target.kind == LINK:
        return link_rows(delta, existing, target, settings)
    raise ValueError(f"unknown target kind {target.kind!r}")


def with_packed_keys(
    find: Callable[[DataFrame, Sequence[DataFrame]], DataFrame],
    delta: DataFrame,
    existing: Sequence[DataFrame],
    target: Target,
    model: FeedModel,
) -> DataFrame:
    """``find(delta, existing)``, the rows new to ``target``, with hash keys grouped, joined and moved in half their size.

    A table clustered by its hash key is joined by the key's text, since only that is read without a shuffle.
    """
    if len(existing) > 1:
        return find(delta, existing)
    hashes = {out: src for out, src in target.columns if src in model.hashes}
    return unpacked(find(packed(delta, hashes.values()), [packed(existing[0], hashes)]), hashes)
