"""The newest version of each satellite key, kept in a table of its own.

Change detection compares a batch with the newest stored versions.  The table ``<satellite>_latest``
holds them, so a load doesn't read the satellite's history.  A load appends the versions it changed;
once these outnumber the table's last whole copy, the load writes a whole copy instead.  Readers
start at the last whole copy.  They therefore see at most about two rows per key, and all copies
together take no more room than twice the appended rows.

Rows are written under the load's id, so they become visible with its log row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcvault.functions.hashing import packed, unpacked
from cdcvault.operators.change_detection import latest_per_key
from cdcvault.sources.vault_store import LOAD_ID, Vault, path_exists
from cdcvault.spec import WHOLE, FeedModel


@dataclass(frozen=True)
class State:
    """``rows`` hold each key's newest version, some keys with older ones beside it."""

    rows: DataFrame
    start: int | None = None  # load that wrote the last whole copy; None if the vault has none
    copied: int | None = None  # the copy's rows
    added: int = 0  # rows appended since
    last: int | None = None  # latest load that extended the state

    def logged(self, model: FeedModel) -> tuple:
        """The columns that describe the state in a load's log row."""
        return (None,) * 4 if self.start is None else (model.state_table, self.start, self.copied, self.added)


def stored_state(vault: Vault, model: FeedModel, upto: int | None = None) -> State:
    """The state after load ``upto``; a vault without a state table gives its whole satellite.

    Where the last whole copy lies, and how many rows came since, stands in the log, so nothing is counted.
    """
    names = [f.name for f in model.state_schema().fields if f.name != WHOLE]
    if upto is None:
        upto = vault.committed_load_id()
    known = vault.log_with_ids().where((F.col("state_table") == model.state_table) & (F.col(LOAD_ID) <= upto))
    last = known.agg(F.max(F.struct(LOAD_ID, "state_start", "state_copied", "state_added")).alias("s")).first()["s"]
    if last is None or not path_exists(vault.spark, vault.partition_path(model.state_table, last.state_start)):
        satellite = vault.read(model.sat_table, upto)
        types = model.state_schema()
        return State(satellite.select(*[F.col(n) if n in satellite.columns else F.lit(None).cast(types[n].dataType).alias(n) for n in names]))
    table = vault.read(model.state_table, upto, with_load_id=True)
    rows = table.where(F.col(LOAD_ID) >= last.state_start).select(names)
    return State(rows, last.state_start, last.state_copied, last.state_added, last[LOAD_ID])


def latest_versions(vault: Vault, model: FeedModel, upto: int | None = None) -> DataFrame:
    """One row per satellite key with its newest version, whatever its operation or source system."""
    return latest_per_key(stored_state(vault, model, upto).rows, model.delta_key, model.latest_order)


def write_state(vault: Vault, model: FeedModel, state: State, delta: DataFrame, delta_rows: int, load_id: int) -> State:
    """Bring the state up to date with the versions that load ``load_id`` appends."""
    columns = {name: name for name in model.carried} | dict(model.target(model.sat_table).columns)
    appended = delta.select(*[F.col(src).alias(out) for out, src in columns.items()])
    whole = state.copied is None or state.added + delta_rows > state.copied
    versions = appended.select(state.rows.columns)
    if whole:
        versions = versions.unionByName(state.rows)
    hashes = [out for out in versions.columns if columns[out] in model.hashes]
    order = tuple(dict.fromkeys(model.latest_order + model.carried))
    newest = unpacked(latest_per_key(packed(versions, hashes), model.delta_key, order), hashes)
    rows = vault.write(model.state_table, newest.withColumn(WHOLE, F.lit(whole)), load_id)
    return State(state.rows, load_id, rows) if whole else replace(state, added=state.added + rows)
