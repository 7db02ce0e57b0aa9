"""Column builders for business keys, hash keys and change fingerprints.

Every hash in the vault is an MD5 over a text form of its inputs, so the text
form is part of the contract:

* integers print in plain decimal, with a leading ``-`` when negative;
* ``timestamp_ntz`` prints as ``YYYY-MM-DD HH:MM:SS``, followed by ``.`` and the
  microseconds with trailing zeros removed when they are not zero;
* strings are hashed exactly as stored (case, spaces and Unicode form matter).

Joined keys concatenate their parts without a separator and skip missing parts,
so an all-missing join is ``''`` and never NULL.  All builders return JVM-side
expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose Spark text form is stable and equal to the vault's text form.
TEXTABLE_TYPES = (
    T.StringType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DecimalType,
    T.TimestampNTZType,
    T.DateType,
    T.BooleanType,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_textable(schema: T.StructType, columns: Iterable[str]) -> None:
    """Reject columns whose text form would not be stable across engines.

    Floating point values print differently between engines (``1.0E7`` versus
    ``10000000.0``), so a float that enters a hash must first be cast to a
    decimal by the caller.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    for name in columns:
        if name not in fields:
            raise ValueError(f"column {name!r} is not in the input")
        if not isinstance(fields[name], TEXTABLE_TYPES):
            raise TypeError(
                f"column {name!r} of type {fields[name].simpleString()} cannot be hashed; "
                "cast it to decimal or string first"
            )


def text(c: str | Column) -> Column:
    """The text form of a value, NULL for NULL."""
    return _col(c).cast("string")


def concat_skip_nulls(*parts: str | Column) -> Column:
    """Join the text forms of ``parts`` with no separator, leaving NULLs out.

    ``concat`` would return NULL as soon as one part is NULL; ``concat_ws`` with
    an empty separator skips them, and gives ``''`` when all are NULL.
    """
    return F.concat_ws("", *[text(p) for p in parts])


def hub_hash_key(c: str | Column) -> Column:
    """``md5(text(c))`` as 32 lower-case hex digits; NULL stays NULL."""
    return F.md5(text(c))


def link_hash_key(*keys: str | Column) -> Column:
    """MD5 over the joined hub hash keys of ``keys``, in the given order.

    A NULL key contributes nothing, so the link key is never NULL.
    """
    return F.md5(F.concat_ws("", *[hub_hash_key(k) for k in keys]))


def composite_hash_key(*parts: str | Column) -> Column:
    """MD5 over the raw parts joined without separator; never NULL.

    Distinct tuples can share a key when their joined texts are equal, for
    example ``('credit', 'card')`` and ``('creditcard', NULL)``.
    """
    return F.md5(concat_skip_nulls(*parts))


def separated_hash_key(*parts: str | Column) -> Column:
    """MD5 over an unambiguous encoding of the parts; never NULL.

    Each part is written as ``S<length>:<text>`` or ``N`` for NULL, so distinct
    tuples always give distinct texts (and, barring MD5 collisions, keys).
    """
    encoded = [
        F.when(_col(p).isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("S"), F.length(text(p)).cast("string"), F.lit(":"), text(p))
        )
        for p in parts
    ]
    return F.md5(F.concat(*encoded))


def row_hashdiff(parts: Iterable[tuple[str | tuple[str, ...], bool]]) -> Column:
    """Fingerprint of a change over its tracked attributes; never NULL.

    ``parts`` lists ``(column, hashed)`` in order.  A hashed part enters as the
    MD5 of its text, a plain part as its text; NULL parts are skipped.  Several
    columns in place of one enter as their :func:`composite_hash_key`.
    """
    pieces = [composite_hash_key(*c) if isinstance(c, tuple) else hub_hash_key(c) if hashed else text(c) for c, hashed in parts]
    return F.md5(F.concat_ws("", *pieces))


def packed(df: DataFrame, hashes: Iterable[str]) -> DataFrame:
    """``df`` with the named MD5 columns as 16 bytes, which order like the 32 hex digits; for rows about to be shuffled."""
    return df.withColumns({name: F.unhex(name) for name in hashes})


def unpacked(df: DataFrame, hashes: Iterable[str]) -> DataFrame:
    """The reverse of :func:`packed`."""
    return df.withColumns({name: F.lower(F.hex(name)) for name in hashes})


def exact_values_hash(*parts: str | Column) -> Column:
    """Fingerprint that is equal exactly when all ``parts`` are equal.

    NULL equals NULL here, unlike in :func:`row_hashdiff`, where a NULL part
    and an empty text give the same fingerprint.
    """
    return separated_hash_key(*parts)
