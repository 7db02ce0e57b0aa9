"""Scalar column builders: text forms, hash keys and fingerprints."""

from cdcvault.functions.hashing import (
    check_textable,
    composite_hash_key,
    concat_skip_nulls,
    exact_values_hash,
    hub_hash_key,
    link_hash_key,
    row_hashdiff,
    separated_hash_key,
    text,
)
from cdcvault.functions.time import ntz_literal, parse_ntz

__all__ = [
    "check_textable",
    "composite_hash_key",
    "concat_skip_nulls",
    "exact_values_hash",
    "hub_hash_key",
    "link_hash_key",
    "ntz_literal",
    "parse_ntz",
    "row_hashdiff",
    "separated_hash_key",
    "text",
]
