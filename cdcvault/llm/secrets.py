"""Secrets in documents: fixed patterns, and literals judged by the names they are assigned to.

Texts are read the way source code and configuration files are written: ``name = "literal"``,
``name: literal``, ``"name" => 'literal'``.  A literal that was given to one name and passed on to
another (``a = "..."``, then ``password = a``) counts under both names.  A literal is reported if
its names say that it is secret and it doesn't look like a placeholder.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")
"""Kinds of spans in the order in which spans of equal begin are listed."""

_OPERATOR = re.compile(r"=>|:=|[:=]")
_VALUE = re.compile(r"""\s*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;(){}\[\]<>]+))""")
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-.$")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_REFERENCE = re.compile(r"[A-Za-z_$][\w.$-]*\Z")

# How strongly a part of a name says that the value is secret.
WEIGHTS = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 2.5, "secret": 3.0, "token": 2.0, "credential": 2.5,
    "credentials": 2.5, "apikey": 3.0, "private": 1.5, "access": 1.0, "auth": 1.5, "key": 1.0, "api": 1.0,
    "signing": 1.5, "encryption": 1.5, "salt": 1.0, "bearer": 2.0, "public": -2.0, "name": -1.5, "id": -1.0,
    "file": -1.5, "path": -1.5, "url": -1.5, "length": -2.0, "type": -2.0, "count": -2.0, "field": -2.0,
}
_PLACEHOLDER = re.compile(
    r"(?i)example|changeme|change_me|placeholder|redacted|dummy|sample|your[_-]|\$\{|\{\{|%\("
)
_EMPTY = re.compile(r"(?i)x+|\*+|\.+|none|null|true|false|todo")
THRESHOLD = 4.5


def fixed_patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as ``(begin, kind number, end)``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def assignments(text: str) -> Iterator[tuple[str, int, int, bool, bool]]:
    """``(name, begin, end, quoted, plain)`` of each value that is assigned to a name.

    An unquoted value reaches to the end of its unbroken run of characters, further assignments in it
    included; ``plain`` is false if it has such.  Each run is read once.
    """
    done = run_end = 0
    signs = [(m.start(), m.end()) for m in _OPERATOR.finditer(text)]
    for i, (sign, after) in enumerate(signs):
        end = sign
        while end > done and text[end - 1] in " \t\"'":
            end -= 1
        begin = end
        while begin > done and text[begin - 1] in _NAME:
            begin -= 1
        done = after
        if begin == end:
            continue
        value = after, run_end
        quoted = False
        if after >= run_end:
            found = _VALUE.match(text, after)
            if not found:
                continue
            value = found.span(found.lastindex)
            quoted = found.lastindex < 3
            if not quoted:
                run_end = value[1]
        yield text[begin:end], *value, quoted, i + 1 == len(signs) or signs[i + 1][0] >= value[1]


def _name_score(name: str) -> float:
    return sum(WEIGHTS.get(part.lower(), 0.0) for part in _PARTS.findall(name))


def _kind(char: str) -> int:
    return 0 if "a" <= char <= "z" else 1 if "A" <= char <= "Z" else 2 if "0" <= char <= "9" else 3


def _literal_scores(text: str, begins: list[int], end: int) -> Iterator[tuple[int, float]]:
    """For literals that share their end: at most three points for each that is long and varied, less for others.

    Goes from the shortest to the longest, so that shared characters are counted once.
    """
    counts: Counter[str] = Counter()
    kinds: set[int] = set()
    letters, read = True, end
    first = min(begins)
    marks = [m.start() for m in _PLACEHOLDER.finditer(text, first, end)]
    for begin in sorted(begins, reverse=True):
        part = text[begin:read]
        counts.update(part)
        kinds.update(map(_kind, set(part)))
        letters = letters and (part.isalpha() or not part)
        read = begin
        n = end - begin
        if n < 6 or " " in counts or (marks and marks[-1] >= begin) or _EMPTY.fullmatch(text, begin, end):
            yield begin, -10.0
            continue
        bits = -math.fsum(c / n * math.log2(c / n) for c in counts.values())
        yield begin, min(bits, 4.0) / 2 + (len(kinds) - 1) / 2 - (1.5 if letters else 0)


def secret_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose own or inherited names say that they are secret."""
    constants: dict[str, tuple[int, int]] = {}
    names: dict[tuple[int, int], float] = {}
    for name, begin, end, quoted, plain in assignments(text):
        span = None
        if not quoted and plain and _REFERENCE.match(text, begin, end):
            span = constants.get(text[begin:end])
        if span is None and (quoted or not plain or not text[begin:end].isalpha()):
            span = begin, end
        if span:
            constants[name] = span
            names[span] = max(names.get(span, 0.0), _name_score(name))
    by_end: dict[int, list[int]] = {}
    for (begin, end), score in names.items():
        if score > 0:
            by_end.setdefault(end, []).append(begin)
    return [
        (begin, end)
        for end, begins in by_end.items()
        for begin, score in _literal_scores(text, begins, end)
        if names[begin, end] + score >= THRESHOLD
    ]


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans, sorted. A literal that a fixed pattern already covers in part is not repeated."""
    spans = fixed_patterns(text)
    if "=" in text or ":" in text:
        begins = sorted(b for b, _, _ in spans)
        reached = [0, *accumulate((e for _, _, e in sorted(spans)), max)]  # greatest end of the first spans
        spans += [(b, 3, e) for b, e in secret_literals(text) if reached[bisect_left(begins, e)] <= b]
    return sorted(spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [
            [{"kind": KINDS[k], "begin": b, "end": e} for b, k, e in secret_spans(text)] if text else []
            for text in (x.as_py() for x in batch.column(1))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column`` and ``secrets``, an array of ``kind, begin, end``.

    Kinds are ``assign``, ``access`` and ``hex`` for the fixed patterns and ``literal`` for values
    found by their names; positions count characters, ``end`` being exclusive.  A null or empty
    text has none.  Rows are judged one by one, so repeated ids stay repeated.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {id_type}, secrets array<struct<kind:string,begin:int,end:int>>"
    return rows.mapInArrow(_find, schema).withColumnRenamed("id", id_column)
