"""Exact de-duplication of whole texts by Grace hashing."""

from __future__ import annotations

import hashlib
import io
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# (hash, content, characters of the longest original, its key, rows)
Entry = tuple[int, bytes, int, object, int]


def _better(chars: int, key: object, than: Entry) -> bool:
    """More characters win, then the smaller key; a null key comes last."""
    if chars != than[2]:
        return chars > than[2]
    return key is not None and (than[3] is None or key < than[3])


class ContentTable:
    """An open-addressing table of distinct contents within a memory limit."""

    def __init__(self, memory: int):
        self.memory, self.entries = memory, []
        self.slots = [-1] * 1024

    def add(self, entry: Entry) -> bool:
        """Merges an equal content or takes in a new one; false if there is no room for it."""
        code, content, chars, key, rows = entry
        mask = len(self.slots) - 1
        slot = code & mask
        while (at := self.slots[slot]) >= 0:
            held = self.entries[at]
            if held[0] == code and held[1] == content:
                best = (chars, key) if _better(chars, key, held) else held[2:4]
                self.entries[at] = (code, held[1], *best, held[4] + rows)
                return True
            slot = (slot + 1) & mask
        size = len(content) + 250
        if self.entries and self.memory < size:
            return False
        self.memory -= size
        self.slots[slot] = len(self.entries)
        self.entries.append(entry)
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return True

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for at, entry in enumerate(self.entries):
            slot = entry[0] & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = at


def combined(entries: Iterable[Entry], memory: int) -> Iterator[Entry]:
    """Merges equal contents that come near each other; a full table is passed on and begun anew."""
    table = ContentTable(memory)
    for entry in entries:
        if not table.add(entry):
            yield from table.entries
            table = ContentTable(memory)
            table.add(entry)
    yield from table.entries


def distinct(entries: Iterable[Entry], memory: int, fanout: int = 16, level: int = 0) -> Iterator[Entry]:
    """Every distinct content once.

    Contents that find no room in the table go to spill files by the next bits of
    their hash, and each file is treated the same way. Copies of a content in the
    table never spill, so a large group of copies takes the room of one.
    """
    table = ContentTable(memory)
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        paths = [os.path.join(folder, str(i)) for i in range(fanout)]
        files: dict[int, io.BufferedIOBase] = {}
        for entry in entries:
            if not table.add(entry):
                bucket = (entry[0] >> 12 + 4 * level) % fanout if level < 12 else 0
                if bucket not in files:
                    files[bucket] = zstandard.open(paths[bucket], "wb")
                pickle.dump(entry, files[bucket], pickle.HIGHEST_PROTOCOL)
        for f in files.values():
            f.close()
        yield from table.entries
        del table
        for bucket in files:
            yield from distinct(_spilled(paths[bucket]), memory, fanout, level + 1)
            os.remove(paths[bucket])


def _spilled(path: str) -> Iterator[Entry]:
    with io.BufferedReader(zstandard.open(path, "rb"), 1 << 20) as f:
        while f.peek(1):
            yield pickle.load(f)


def content_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    digest = F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", ""), 256)
    return F.coalesce(digest, F.lit(""))  # known not to be null, so a join adds no filter that computes it again


def distinct_contents(docs: DataFrame, id: str = "doc_id", text: str = "text", memory: int = 64 << 20) -> DataFrame:
    """The distinct texts, compared in full but for ASCII white space.

    Returns `text_sha256`, `keep_id` (the key of the row with the most
    characters, then the least key; null only if no row has one) and
    `group_size`. Copies are merged before the shuffle, which spreads contents by
    their hash; each task holds `memory` bytes of content and spills the rest.
    """
    key_type = docs.select(F.col(id).alias("key")).schema[0].dataType.simpleString()

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
        for batch in batches:
            chars = pc.fill_null(pc.utf8_length(batch.column(1)), 0)
            for key, text, n in zip(batch.column(0), batch.column(1), chars):
                content = (text.as_py() or "").encode("utf-8", "replace").translate(None, WHITE_SPACE)
                yield xxh3_64_intdigest(content) >> 1, content, n.as_py(), key.as_py(), 1

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _first_type(batches, 0)
        types = [pa.int64(), pa.binary(), pa.int64(), kind, pa.int64()]
        part, size = [], 0
        for entry in combined(contents(batches), memory):
            part.append(entry)
            size += len(entry[1])
            if size > 8 << 20 or len(part) == 5000:
                yield _batch(part, types, ["code", "content", "chars", "key", "rows"])
                part, size = [], 0
        yield _batch(part, types, ["code", "content", "chars", "key", "rows"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _first_type(batches, 3)
        types = [pa.string(), kind, pa.int64()]
        entries = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        part = []
        for _, content, _, key, rows in distinct(entries, memory):
            part.append((hashlib.sha256(content).hexdigest(), key, rows))
            if len(part) == 10_000:
                yield _batch(part, types, ["text_sha256", "keep_id", "group_size"])
                part = []
        yield _batch(part, types, ["text_sha256", "keep_id", "group_size"])

    merged = docs.select(F.col(id).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        combine, f"code long, content binary, chars long, key {key_type}, rows long")
    return merged.repartition("code").mapInArrow(reduce, f"text_sha256 string, keep_id {key_type}, group_size long")


def _first_type(batches: Iterator[pa.RecordBatch], column: int) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The Arrow type of a column, read from the first batch, and all batches."""
    first = next(batches, None)
    return (first.column(column).type, chain([first], batches)) if first is not None else (pa.null(), batches)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Rows that repeat the key that stays are all marked as kept.
    """
    digests = docs.select(F.col(id).alias(id), content_digest(F.col(text)).alias("text_sha256"))
    return digests.join(distinct_contents(docs, id, text), "text_sha256").select(
        id, "keep_id", "group_size", F.col(id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, one for each distinct text, with the columns of `docs`.

    Of rows that repeat both text and key, any one stays.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    digest, name = f"{text} digest", f"{id} key"
    kept = distinct_contents(docs, id, text).select(F.col("text_sha256").alias(digest), key(F.col("keep_id")).alias(name))
    marked = docs.withColumns({digest: content_digest(F.col(text)), name: key(F.col(id))})
    return marked.join(kept, [digest, name]).dropDuplicates([digest, name]).select(docs.columns)
