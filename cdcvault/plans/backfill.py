"""Many consecutive load windows in one pass.

A backfill that catches a vault up with hundreds of daily windows would, run
as one load per window, start hundreds of times a dozen small Spark jobs.
:func:`run_backfill` gives the same vault in one set of writes: every staged
row gets the number of its window, and each target applies its per-load rule
per window.

Why one pass gives the same result as consecutive loads:

* Satellites.  Windows split the change-time axis, so a key's changes keep
  their order across windows, and the latest stored version after a window is
  always that window's last change of the key (a dropped first change has the
  same fingerprint as the stored version it repeats).  Comparing each change
  with the previous change over all windows is therefore the same as
  comparing within a window and the first one with the stored version.
* Hubs and reference tables append a key once, from the first window whose
  delta holds it, with minimums over that window's rows: the group of the
  smallest window per key.  A NULL key matches nothing, so its group is
  appended for every window that has one.
* Links without grouping append the delta rows of the first window that
  holds the pair.
* The log gets one row per window, so the next load starts where the last
  window ended.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcvault.functions.time import EPOCH, ntz_literal
from cdcvault.operators.change_detection import detect_changes
from cdcvault.operators.loaders import anti_join_new_keys, sat_rows, with_packed_keys
from cdcvault.operators.projection import hash_stage_projection, load_window_filter
from cdcvault.plans.load import WindowError, watermark
from cdcvault.plans.state import stored_state, write_state
from cdcvault.session import drops_shuffles
from cdcvault.sources.vault_store import LOG_SCHEMA, Vault, counted_write
from cdcvault.spec import HUB, LINK, REF, SAT, FeedModel, Target

WINDOW = "load_window"


@dataclass
class BackfillResult:
    load_id: int
    begin: datetime
    end: datetime
    windows: int
    counts: list[tuple[str, int]]

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.counts, "table_name string, rows bigint")


def window_number(stamp: str, begin: datetime, step: timedelta) -> F.Column:
    """1 for ``(begin, begin+step]``, 2 for the next step, and so on."""
    step_us = step // timedelta(microseconds=1)
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(begin), F.col(stamp))
    return F.ceil(micros / F.lit(step_us)).cast("long")


def _first_window_groups(delta: DataFrame, existing: Sequence[DataFrame], target: Target, model: FeedModel) -> DataFrame:
    key = target.key
    key_out = next(out for out, src in target.columns if src == key)
    values = [(out, src) for out, src in target.columns if src != key]
    src = delta
    if model.settings.null_keys == "skip":
        src = src.where(F.col(key).isNotNull())
    per_window = src.groupBy(key, WINDOW).agg(*[F.min(s).alias(out) for out, s in values])
    # Non-NULL keys: the group of the key's first window; NULL keys: every window.
    group = F.struct(*[F.col(out) for out, _ in values])
    firsts = (
        per_window.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(group, F.col(WINDOW)).alias("_g"))
        .select(key, *[F.col(f"_g.{out}").alias(out) for out, _ in values])
    )
    nulls = per_window.where(F.col(key).isNull()).select(key, *[out for out, _ in values])
    grouped = firsts.unionByName(nulls).withColumnRenamed(key, key_out)
    return anti_join_new_keys(grouped, existing, key_out).select(*[out for out, _ in target.columns])


def _first_window_rows(delta: DataFrame, existing: Sequence[DataFrame], target: Target) -> DataFrame:
    key = target.key
    key_out = next(out for out, src in target.columns if src == key)
    first = delta.groupBy(key).agg(F.min(WINDOW).alias("_first"))
    rows = delta.join(first, key).where(F.col(WINDOW) == F.col("_first"))
    rows = rows.select(*[F.col(src).alias(out) for out, src in target.columns])
    return anti_join_new_keys(rows, existing, key_out).select(*[out for out, _ in target.columns])


def backfill_target_rows(delta: DataFrame, existing: Sequence[DataFrame], target: Target, model: FeedModel) -> DataFrame:
    if target.kind == SAT:
        return sat_rows(delta, target)
    if target.kind in (HUB, REF) or (target.kind == LINK and model.settings.dedupe_links):
        return with_packed_keys(partial(_first_window_groups, target=target, model=model), delta, existing, target, model)
    if target.kind == LINK:
        return with_packed_keys(partial(_first_window_rows, target=target), delta, existing, target, model)
    raise ValueError(target.kind)


@drops_shuffles
def run_backfill(
    spark: SparkSession,
    vault: Vault,
    model: FeedModel,
    feed: DataFrame,
    *,
    end: datetime,
    step: timedelta = timedelta(days=1),
    src_system: str = "PG",
) -> BackfillResult:
    """Load every window ``(b, b + step]`` from the watermark up to ``end``.

    The last window is cut at ``end``.  The result equals that many
    consecutive :func:`~cdcvault.plans.load.run_load` calls, each ending one
    step after the previous, with one log row per window.
    """
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    vault.ensure_tables(model.table_schemas())
    upto = vault.committed_load_id()
    load_id = upto + 1
    mark = watermark(vault, model.log_table, src_system, upto)
    begin = mark if mark is not None else EPOCH
    if end < begin:
        raise WindowError(f"backfill end {end} is before its begin {begin}")
    windows = max(1, math.ceil((end - begin) / step))

    counts = []
    staged = vault.write_stage(model.feed, load_window_filter(feed, model.stamp, begin, end))
    counts.append((model.feed, staged))
    stage = vault.read_stage(model.feed, model.schema)
    state = stored_state(vault, model, upto)
    delta_rows = vault.write_stage(model.delta_table, detect_changes(stage, state.rows, model, src_system))
    counts.append((model.delta_table, delta_rows))
    delta = hash_stage_projection(vault.read_stage(model.delta_table, model.schema), model, src_system)
    delta = delta.withColumn(WINDOW, window_number("src_change_dtm", begin, step))

    vault.clear_attempt(load_id, {t.table for t in model.targets})
    for target in model.targets:
        rows = backfill_target_rows(delta, vault.pieces(target.table, upto), target, model)
        counts.append((target.table, vault.write(target.table, rows, load_id)))
    state = write_state(vault, model, state, delta, delta_rows, load_id)

    step_us = step // timedelta(microseconds=1)
    i = F.col("id")
    log_rows = spark.range(1, windows + 1).select(
        F.lit(model.log_table).alias("table_name"),
        F.lit(src_system).alias("src_system"),
        F.timestamp_add("MICROSECOND", (i - 1) * F.lit(step_us), ntz_literal(begin)).alias("begin_dtm"),
        F.least(F.timestamp_add("MICROSECOND", i * F.lit(step_us), ntz_literal(begin)), ntz_literal(end)).alias(
            "end_dtm"
        ),
        *[F.lit(v).alias(name) for name, v in zip(("state_table", "state_start", "state_copied", "state_added"), state.logged(model))],
    )
    log_rows = log_rows.select(
        *[
            (F.col(f.name) if f.name in log_rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LOG_SCHEMA.fields
        ]
    )
    # One row per window in a single file, so that the load becomes visible as a whole.
    counted_write(log_rows.coalesce(1), vault.partition_path("t_loads", load_id))
    return BackfillResult(load_id, begin, end, windows, counts)
