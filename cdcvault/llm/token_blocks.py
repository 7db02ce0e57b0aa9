"""Token ids of documents in compressed files, in ascending order of the documents' ids.

A file is a Parquet part whose rows are segments: byte strings of whole documents, about a million
token ids each, that can be read alone.  Inside a segment the ids form blocks of 256, coded by
patched frame of reference: the block's minimum is subtracted, the rest is packed in as many bits
as nine tenths of the block need, and the high bits of larger values go to a list of exceptions.
An index of block starts gives access to any position without unpacking what lies before it.

Segment layout, little endian: ``HEADER`` (magic, documents, how many of them have no id, ids,
exceptions), document ids (int64), document lengths (int64), then per block its start in the packed words (uint32), first
exception (uint32), minimum (uint32) and width (uint8), then the exceptions' places (uint8) and
high bits (uint32), then the packed words (uint64).
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 256
PACKED_SHARE = 0.9
"""Share of a block's values that must fit its width; the rest become exceptions."""
SEGMENT_IDS = 1 << 20
HEADER = struct.Struct("<4sIIQQ")
MAGIC = b"TPF2"
SEGMENT_SCHEMA = "part int, position long, n_ids long, segment binary"

# Byte-level BPE never joins characters across the end of a run of letters, nor across the point
# before the last white space character in front of a word, so texts may be cut there.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_PIECE = re.compile(rf"[{_SPACE}]?[{_LATIN}]++(?!\w)|[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])")
_CACHED_PIECES = 1_000_000
_CACHED_CHARACTERS = 12_000_000
"""Limits the cache where pieces are long: a text that names an added token is one piece."""


class _Pieces(dict):
    """Numbers pieces in the order in which they first appear."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text only once."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.pieces, self.characters = _Pieces(), 0
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by ``end_id``, and the number of ids of each text."""
        if len(self.pieces) > _CACHED_PIECES or self.characters > _CACHED_CHARACTERS:
            self.forget()
        known, found, counts = len(self.pieces), [], []
        for text in texts:
            # The tokenizer cuts a text at its added tokens first, so such a text stays whole.
            pieces = [text] if any(token in text for token in self.added) else _PIECE.findall(text)
            counts.append(len(pieces) + 1)
            found.extend(map(self.pieces.__getitem__, pieces))
            found.append(-1)
        if len(self.pieces) > known:
            fresh = [*islice(reversed(self.pieces), len(self.pieces) - known)][::-1]
            self.characters += sum(map(len, fresh))
            new = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), np.uint32))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in new])])
        ids, ends = np.append(self.ids, np.uint32(end_id)), np.append(self.ends, len(self.ids) + 1)
        at = np.array(found, np.int64)
        at[at < 0] = len(ends) - 2
        lengths = ends[at + 1] - ends[at]
        filled = np.cumsum(lengths)
        out = ids[np.repeat(ends[at] - (filled - lengths), lengths) + np.arange(filled[-1] if len(filled) else 0)]
        closed = filled[np.cumsum(counts) - 1] if counts else np.zeros(0, np.int64)
        return out, np.diff(closed, prepend=0)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that pieces stay known."""
    return Encoder(tokenizer_json)


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray, unnamed: int = 0) -> bytes:
    """One segment of whole documents, of which the first ``unnamed`` have no id."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.pad(ids.astype(np.uint32), (0, n_blocks * BLOCK - len(ids)), mode="edge" if len(ids) else "constant")
    values = values.reshape(n_blocks, BLOCK)
    least = values.min(1) if n_blocks else np.zeros(0, np.uint32)
    rest = values - least[:, None]
    limit = np.partition(rest, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
    widths = np.frexp(limit.astype(np.float64))[1].astype(np.uint8)
    high = rest >> widths[:, None].astype(np.uint32)
    high[widths == 32] = 0
    blocks, places = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 64))]).astype(np.uint32)
    packed = np.zeros(int(starts[-1]), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        lanes = rest[mine].astype(np.uint64) & np.uint64((1 << width) - 1)
        lanes = np.ascontiguousarray(lanes.reshape(-1, 64).T)
        words = np.zeros((width, lanes.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[word] |= lanes[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        spots = starts[mine].astype(np.int64)[:, None] + np.arange(width * BLOCK // 64)
        packed[spots] = words.T.reshape(len(mine), -1)
    first = np.searchsorted(blocks, np.arange(n_blocks)).astype(np.uint32)
    parts = [
        HEADER.pack(MAGIC, len(doc_ids), unnamed, len(ids), len(blocks)), doc_ids.astype("<i8"), lengths.astype("<i8"),
        starts[:-1], first, least.astype("<u4"), widths, places.astype(np.uint8), high[blocks, places].astype("<u4"), packed,
    ]
    return b"".join(x if isinstance(x, bytes) else x.tobytes() for x in parts)


def unpack(segment: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document ids (masked where a document has none) and document lengths of a segment."""
    magic, n_docs, unnamed, n_ids, n_high = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    at, n_blocks = HEADER.size, -(-n_ids // BLOCK)

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(segment, kind, count, at)
        at += found.nbytes
        return found

    doc_ids, lengths = take("<i8", n_docs), take("<i8", n_docs)
    starts, first, least, widths = take("<u4", n_blocks), take("<u4", n_blocks), take("<u4", n_blocks), take("u1", n_blocks)
    places, high = take("u1", n_high), take("<u4", n_high)
    packed = np.frombuffer(segment, "<u8", offset=at)
    values = np.zeros((n_blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        spots = starts[mine].astype(np.int64)[:, None] + np.arange(width * BLOCK // 64)
        words = np.ascontiguousarray(packed[spots].reshape(-1, width).T)
        lanes = np.empty((64, words.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            lanes[i] = words[word] >> np.uint64(shift)
            if shift + width > 64:
                lanes[i] |= words[word + 1] << np.uint64(64 - shift)
        values[mine] = (lanes & np.uint64((1 << width) - 1)).T.reshape(len(mine), BLOCK).astype(np.uint32)
    blocks = np.repeat(np.arange(n_blocks), np.diff(np.append(first, n_high)))
    values[blocks, places] |= high << widths[blocks].astype(np.uint32)
    return (values + least[:, None]).reshape(-1)[:n_ids], np.ma.array(doc_ids, mask=np.arange(n_docs) < unnamed), lengths


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, position, unnamed = encoder_for(tokenizer_json), TaskContext.get().partitionId(), 0, 0
    ids, docs, lengths = [], [], []

    def segment() -> pa.RecordBatch:
        nonlocal position, unnamed
        joined = np.concatenate(ids)
        row = [part], [position], [len(joined)], [pack(joined, np.concatenate(docs), np.concatenate(lengths), unnamed)]
        position, unnamed = position + len(joined), 0
        for x in (ids, docs, lengths):
            x.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            ["part", "position", "n_ids", "segment"],
        )

    for batch in batches:
        for first in range(0, batch.num_rows, 128):
            rows = batch.slice(first, 128)
            encoded, counts = encoder.encode([t or "" for t in rows.column(1).to_pylist()], end_id)
            ids.append(encoded)
            unnamed += rows.column(0).null_count
            docs.append(rows.column(0).fill_null(0).to_numpy())
            lengths.append(counts)
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield segment()
    if ids:
        yield segment()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encodes every text, appends ``end_id`` and writes the ids to new files under ``path``.

    A null text counts as empty.  Rows that repeat an id are all written, ordered by their text.
    Rows without an id come first.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    packed = rows.mapInArrow(partial(_segments, tokenizer_json=tokenizer_json, end_id=end_id), SEGMENT_SCHEMA)
    packed.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, position, segment in zip(*(batch.column(i).to_pylist() for i in range(3))):
            ids, docs, lengths = unpack(segment)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(docs), part, np.int32)), pa.array(docs.data, mask=docs.mask), pa.array(position + ends - lengths),
                    pa.array(lengths), pa.array(sums, pa.int64()),
                ],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of the
    document's ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per file: the ids in the files before it.
    files = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    read = segments.select("part", "position", "segment").mapInArrow(
        _documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return read.join(files, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
