"""Declarative description of one change feed and the vault tables it fills.

A :class:`FeedModel` says which columns of a change feed are its business key,
change time, operation and tracked attributes, how each column of the stored
delta is derived, and which hubs, links, reference tables and satellites are
loaded from that delta.  The loaders in :mod:`cdcvault.operators` and the
load plans in :mod:`cdcvault.plans` read nothing else, so a new feed needs a
new model, not new code.  :mod:`cdcvault.presets` holds the models shipped
with the library.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Kinds of delta column derivations.
COPY = "copy"  # the feed column unchanged
TEXT = "text"  # text form of one feed column (a business key)
HUB_KEY = "hub_key"  # md5 of the text of one feed column
LINK_KEY = "link_key"  # md5 of the joined hub keys of several feed columns
TYPE_KEY = "type_key"  # md5 of raw parts joined (or separated, by setting)
ROW_HASH = "row_hash"  # the change fingerprint
SYSTEM = "system"  # the load's source system tag

HUB = "hub"
LINK = "link"
REF = "ref"
SAT = "sat"

WHOLE = "whole_copy"  # marks the rows of a whole copy of the state table


@dataclass(frozen=True)
class Derive:
    """One column of the delta and how it is computed from the feed."""

    name: str
    kind: str
    sources: tuple[str, ...] = ()


@dataclass(frozen=True)
class Target:
    """A vault table loaded from the delta.

    ``columns`` maps target columns to delta columns, in the target's column
    order.  For hubs and reference tables every non-key column is the minimum
    of its delta column over the key's rows; links and satellites copy rows.
    """

    table: str
    kind: str
    key: str | None
    columns: tuple[tuple[str, str], ...]
    group: str = ""
    # A hub or reference key that may be NULL (the business value is missing).
    nullable_key: bool = True


@dataclass(frozen=True)
class Settings:
    """Behaviour switches.  The defaults keep the standard loader behaviour.

    * ``dedupe_links``: one link row per new pair with its earliest change time,
      instead of one row per delta row carrying a new pair.
    * ``null_keys``: ``"keep"`` appends a NULL-key row to a hub or reference
      table on every load that has rows without the value; ``"skip"`` leaves
      such rows out.
    * ``type_key``: ``"raw"`` joins the type parts without separator, so
      ``('ab', 'a')`` and ``('a', 'ba')`` share a key; ``"separated"`` keeps
      every distinct pair apart (and changes the key values).
    * ``split_minutes``: the changes of keys with more than ``hot_rows`` of them
      are split into time slices of this width, so that a key holding a large
      share of the feed is spread over many tasks; ``None`` keeps each key in
      one window partition.
    """

    dedupe_links: bool = False
    null_keys: str = "keep"
    type_key: str = "raw"
    split_minutes: int | None = 60
    hot_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if self.null_keys not in ("keep", "skip"):
            raise ValueError("null_keys must be 'keep' or 'skip'")
        if self.type_key not in ("raw", "separated"):
            raise ValueError("type_key must be 'raw' or 'separated'")
        if self.split_minutes is not None and self.split_minutes <= 0:
            raise ValueError("split_minutes must be positive")


@dataclass(frozen=True)
class FeedModel:
    """A change feed, its delta and its vault targets."""

    feed: str  # name of the feed and of its raw stage
    schema: T.StructType  # declared feed columns and types
    key: str  # feed column holding the business key
    stamp: str  # feed column holding the change time
    operation: str | None  # feed column holding the change kind, if any
    hashdiff: tuple[tuple[str | tuple[str, ...], bool], ...]  # (feed column or columns, hashed) parts
    delta_table: str  # stage name of the stored delta
    delta: tuple[Derive, ...]  # delta columns in order
    delta_key: str  # delta column of the satellite's hash key
    sat_table: str  # satellite holding the stored history
    log_table: str  # table name recorded in the load log
    targets: tuple[Target, ...]
    # Per-key order after the change time: delta columns, or ``feed:<col>``
    # for a raw feed column carried along only for ordering.  All ascending,
    # NULLs last.
    order: tuple[str, ...] = ("row_hash",)
    # Satellite columns that order stored versions after ``src_change_dtm``
    # to find the latest one; must match the leading part of ``order``.
    latest_order: tuple[str, ...] = ("row_hash",)
    # Delta columns that the table of newest versions keeps too, for derived tables that
    # each load extends (see :mod:`cdcvault.plans.derived`).
    carried: tuple[str, ...] = ()
    # ``hashdiff`` or ``exact`` (NULL-aware, equal exactly when values are).
    row_hash_kind: str = "hashdiff"
    # Declared NOT NULL delta columns and one-character columns, checked by
    # the stage contract before a load may write.
    not_null: tuple[str, ...] = ()
    one_char: tuple[str, ...] = ()
    settings: Settings = field(default_factory=Settings)

    def with_settings(self, **changes) -> FeedModel:
        return replace(self, settings=replace(self.settings, **changes))

    def target(self, table: str) -> Target:
        for t in self.targets:
            if t.table == table:
                return t
        raise KeyError(table)

    @property
    def feed_types(self) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in self.schema.fields}

    @property
    def hashes(self) -> set[str]:
        """Delta columns that hold an MD5."""
        return {d.name for d in self.delta if d.kind in (HUB_KEY, LINK_KEY, TYPE_KEY, ROW_HASH)}

    def delta_schema(self) -> T.StructType:
        """Types of the stored delta columns."""
        types = self.feed_types
        fields = []
        for d in self.delta:
            if d.kind == COPY:
                dtype = types[d.sources[0]]
            else:
                dtype = T.StringType()
            fields.append(T.StructField(d.name, dtype, True))
        return T.StructType(fields)

    def target_schema(self, table: str) -> T.StructType:
        delta_types = {f.name: f.dataType for f in self.delta_schema().fields}
        t = self.target(table)
        return T.StructType([T.StructField(out, delta_types[src], True) for out, src in t.columns])

    def table_schemas(self) -> dict[str, T.StructType]:
        return {t.table: self.target_schema(t.table) for t in self.targets} | {self.state_table: self.state_schema()}

    @property
    def state_table(self) -> str:
        """The table of the satellite's newest version per key."""
        return f"{self.sat_table}_latest"

    def state_schema(self) -> T.StructType:
        sat = self.target_schema(self.sat_table)
        names = dict.fromkeys((self.delta_key, "src_change_dtm", *self.latest_order))
        delta = self.delta_schema()
        carried = [delta[n] for n in self.carried if n not in names]
        return T.StructType([sat[n] for n in names] + carried + [T.StructField(WHOLE, T.BooleanType())])

    @property
    def groups(self) -> tuple[str, ...]:
        seen: list[str] = []
        for t in self.targets:
            if t.group and t.group not in seen:
                seen.append(t.group)
        return tuple(seen)
