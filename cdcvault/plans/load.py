"""One incremental load: window, stage, delta, targets, log.

:func:`run_load` is the whole load as a series of DataFrame writes:

1. fix the window ``(begin, end]`` from the load log (:func:`window_bounds`);
2. replace the raw stage with the window's feed rows, so the source is read
   once per load;
3. compute the delta from the stage against the newest stored version of each
   key (:mod:`cdcvault.plans.state`) and store it,
   so every target reads the same stable rows (a target appended earlier in
   the load would otherwise change what a lazily re-evaluated delta returns).
   It is stored as feed rows, a third as large as their hash keys; each target
   derives the keys it needs when it reads them;
4. optionally validate the delta against the stage contract;
5. append each chosen target's rows under the load's id, and bring the newest
   versions up to date with the satellite, and tables derived from it likewise;
6. append the log row last, which commits the load.

Only the window bounds, row counts and at most one contract-breaking row come
back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdcvault.functions.time import EPOCH, ntz_literal
from cdcvault.operators.change_detection import detect_changes
from cdcvault.operators.contract import ContractViolation, enforce_contract
from cdcvault.operators.loaders import sat_rows, target_rows, with_packed_keys
from cdcvault.operators.projection import hash_stage_projection, load_window_filter
from cdcvault.plans.derived import DerivedTable, check_followed
from cdcvault.plans.state import State, stored_state, write_state
from cdcvault.session import drops_shuffles
from cdcvault.sources.feed import SOURCE_FILE, check_files
from cdcvault.sources.vault_store import LOG_TABLE, Vault
from cdcvault.spec import SAT, FeedModel

REPORT_SCHEMA = "table_name string, rows bigint"


class WindowError(ValueError):
    """The load window is empty in the wrong direction (``end < begin``)."""


def watermark_lookup(log: DataFrame, table_name: str, src_system: str) -> DataFrame:
    """One row, ``watermark``: the latest logged end for exactly this table and system.

    Names compare exactly, so case and trailing spaces matter.  NULL when the
    log has no such row.
    """
    return log.where((F.col("table_name") == F.lit(table_name)) & (F.col("src_system") == F.lit(src_system))).agg(
        F.max("end_dtm").alias("watermark")
    )


def watermark(vault: Vault, table_name: str, src_system: str, upto: int | None = None) -> datetime | None:
    return watermark_lookup(vault.log(upto), table_name, src_system).collect()[0]["watermark"]


def run_start_time(spark: SparkSession) -> datetime:
    """Local time at the run's start, read once."""
    return spark.range(1).select(F.localtimestamp().alias("t")).collect()[0]["t"]


def window_bounds(
    vault: Vault,
    table_name: str,
    src_system: str,
    end: datetime | None = None,
    upto: int | None = None,
) -> tuple[datetime, datetime]:
    """``(begin, end)``: begin at the watermark or 1900-01-01, end as given or now."""
    mark = watermark(vault, table_name, src_system, upto)
    begin = mark if mark is not None else EPOCH
    if end is None:
        end = run_start_time(vault.spark)
    return begin, end


@dataclass
class LoadResult:
    """What one load did: its id, window and rows appended per table."""

    load_id: int
    begin: datetime
    end: datetime
    counts: list[tuple[str, int]] = field(default_factory=list)
    skipped: bool = False
    batch_id: int | None = None
    stats: dict | None = None

    def count(self, table: str) -> int:
        return dict(self.counts)[table]

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.counts, REPORT_SCHEMA)


def _chosen_targets(model: FeedModel, groups: Iterable[str] | None):
    if groups is None:
        return list(model.targets)
    chosen = list(groups)
    if not chosen:
        raise ValueError("choose at least one target group")
    unknown = set(chosen) - set(model.groups)
    if unknown:
        raise ValueError(f"unknown target groups {sorted(unknown)}; known: {list(model.groups)}")
    return [t for t in model.targets if t.group in chosen]


def compute_delta(stage: DataFrame, stored: DataFrame, model: FeedModel, src_system: str) -> DataFrame:
    """The delta of a staged window against stored versions: a satellite, or its newest versions."""
    return hash_stage_projection(detect_changes(stage, stored, model, src_system), model, src_system)


@drops_shuffles
def run_load(
    spark: SparkSession,
    vault: Vault,
    model: FeedModel,
    feed: DataFrame,
    *,
    end: datetime | None = None,
    begin: datetime | None = None,
    src_system: str = "PG",
    groups: Sequence[str] | None = None,
    validate: bool = False,
    extra_stages: Sequence[tuple[str, DataFrame, str]] = (),
    stream_id: str | None = None,
    batch_id: int | None = None,
    end_from_batch: bool = False,
    on_write: Callable[[str], None] | None = None,
    parallel: int = 4,
    derived: Sequence[DerivedTable] = (),
) -> LoadResult:
    """Run one load of ``feed`` into ``vault``; see the module docstring.

    ``begin`` defaults to the watermark of ``(model.log_table, src_system)``;
    ``end`` to the run's start.  ``end < begin`` is rejected.  With
    ``end_from_batch`` (streaming), ``end`` is the greater of ``begin`` and the
    batch's largest stamp, and rows at or before ``begin`` count as late.
    ``extra_stages`` are further ``(name, feed, stamp column)`` feeds staged
    for the same window.  ``on_write`` is called with each table name after
    its write.  ``parallel`` targets are written at a time; they all read
    the same stored delta, so their order does not matter.  ``derived`` tables
    are extended before the log row, so they show the load when the vault does.
    """
    vault.ensure_tables(model.table_schemas() | {d.table: d.schema for d in derived})
    upto, mark = vault.log_state(model.log_table, src_system)
    load_id = upto + 1
    if begin is None:
        begin = mark if mark is not None else EPOCH
    counts: list[tuple[str, int]] = []
    notify = on_write or (lambda _table: None)
    stats = None

    if end_from_batch:
        stamp = F.col(model.stamp)
        obs = Observation()
        observed = feed.observe(
            obs,
            F.count(F.lit(1)).alias("arrived"),
            F.count(F.when(stamp.isNull(), 1)).alias("unstamped"),
            F.count(F.when(stamp <= ntz_literal(begin), 1)).alias("late"),
            F.max(stamp).alias("max_stamp"),
            (F.collect_set(SOURCE_FILE) if SOURCE_FILE in feed.columns else F.lit(None)).alias("files"),
        )
        staged_rows = vault.write_stage(model.feed, observed.where(stamp > ntz_literal(begin)).drop(SOURCE_FILE))
        got = obs.get
        check_files(spark, got.get("files") or [], model.schema)
        max_stamp = got.get("max_stamp")
        end = max(begin, max_stamp) if max_stamp is not None else begin
        stats = {
            "arrived": int(got.get("arrived", 0)),
            "late": int(got.get("late", 0)),
            "unstamped": int(got.get("unstamped", 0)),
            "staged": staged_rows,
        }
        for name, extra, extra_stamp in extra_stages:
            counts.append((name, vault.write_stage(name, load_window_filter(extra, extra_stamp, begin, end))))
        counts.append((model.feed, staged_rows))
    else:
        if end is None:
            end = run_start_time(spark)
        if end < begin:
            raise WindowError(f"load end {end} is before its begin {begin}")
        for name, extra, extra_stamp in extra_stages:
            counts.append((name, vault.write_stage(name, load_window_filter(extra, extra_stamp, begin, end))))
        staged_rows = vault.write_stage(model.feed, load_window_filter(feed, model.stamp, begin, end))
        counts.append((model.feed, staged_rows))
    notify(model.feed)

    stage = vault.read_stage(model.feed, model.schema)
    before = state = stored_state(vault, model, upto)
    check_followed(vault, model, before, derived)
    delta_rows = vault.write_stage(model.delta_table, detect_changes(stage, state.rows, model, src_system))
    counts.append((model.delta_table, delta_rows))
    delta = hash_stage_projection(vault.read_stage(model.delta_table, model.schema), model, src_system)
    notify(model.delta_table)

    if validate:
        try:
            enforce_contract(delta, model.not_null, model.one_char)
        except ContractViolation as broken:
            # A broken load leaves nothing behind, its stages included.
            broken.counts = [(t, 0) for t in [*(name for name, _ in counts), *(t.table for t in _chosen_targets(model, groups))]]
            for name, _ in counts:
                vault.write_stage(name, spark.createDataFrame([], spark.read.parquet(vault.stage_path(name)).schema))
            raise

    chosen = _chosen_targets(model, groups)
    vault.clear_attempt(load_id, {t.table for t in chosen})
    written, state = write_targets(vault, model, delta, delta_rows, state, chosen, upto, load_id, notify, parallel)
    counts.extend(written)
    for table in derived:
        counts.append((table.table, vault.write(table.table, table.rows(delta, before.rows, begin, end), load_id)))
        notify(table.table)

    log_row = (
        model.log_table,
        src_system,
        begin,
        end,
        stream_id,
        batch_id,
        None if stats is None else stats["arrived"],
        None if stats is None else stats["late"],
        None if stats is None else stats["unstamped"],
        None if stats is None else stats["staged"],
        *state.logged(model),
    )
    vault.append_log(load_id, [log_row])
    notify(LOG_TABLE)
    return LoadResult(load_id, begin, end, counts, batch_id=batch_id, stats=stats)


def write_targets(
    vault: Vault,
    model: FeedModel,
    delta: DataFrame,
    delta_rows: int,
    state: State,
    targets: Sequence,
    upto: int,
    load_id: int,
    notify: Callable[[str], None],
    parallel: int = 4,
) -> tuple[list[tuple[str, int]], State]:
    """Append each target's rows under ``load_id``; counts in target order, and the new state.

    Each write is its own Spark job.  Jobs submitted from several driver
    threads run concurrently, which keeps the cluster busy while small
    targets finish; any failure propagates before the log row is written.
    """

    states = [state]

    def one(target) -> int:
        if target.kind == SAT:
            rows = sat_rows(delta, target)
        else:
            find = partial(target_rows, target=target, settings=model.settings)
            rows = with_packed_keys(find, delta, vault.pieces(target.table, upto), target, model)
        n = vault.write(target.table, rows, load_id)
        if target.table == model.sat_table:
            states.append(write_state(vault, model, state, delta, delta_rows, load_id))
        notify(target.table)
        return n

    if parallel <= 1 or len(targets) <= 1:
        return [(t.table, one(t)) for t in targets], states[-1]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(one, t) for t in targets]
        return [(t.table, f.result()) for t, f in zip(targets, futures)], states[-1]
