"""Packing of tokenised documents into sequences of bounded length, best fit first."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from countvault.llm.worker_state import kept, new_key

# Texts of printable ASCII and Latin-1 letters are split here the way the
# tokenizer splits; any other word goes through the tokenizer itself.
_PLAIN = re.compile(r"[ \t-\r!-~À-ÖØ-öø-ÿ]*+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_CONTROL_SPACE = re.compile(r"[\x1c-\x1f]")


class WordEncoder(dict):
    """Token IDs, as little-endian unsigned 32-bit numbers, of words met before.

    The vocabulary never joins text across white space, so a text's IDs are its
    words' IDs in a row, and a repeated word is encoded once. At `most` words
    the memory is cleared and filled anew.
    """

    def __init__(self, definition: str, most: int = 1_200_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model = self.tokenizer.model
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self.spelling = {b: chr(b) if b in visible else chr(next(hidden)) for b in range(256)}

    def encode(self, text: str) -> bytes:
        if "<|" in text or _CONTROL_SPACE.search(text):
            return self._whole(text)
        if _PLAIN.fullmatch(text):
            return b"".join(map(self.__getitem__, _PIECES.findall(text.lower())))
        return b"".join([self.encode(w) if _PLAIN.fullmatch(w) else self._whole(w) for w in text.split()])

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else "".join(map(self.spelling.__getitem__, piece.encode()))
        ids = np.fromiter([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        if len(piece) <= 100:
            self[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class OpenWindows:
    """Windows with room left, found by a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.width = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.width)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room that still holds `length`, and that room."""
        node = length + self.width
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece (longest placed first), and the number of windows."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = room.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        windows[i], offsets[i] = found[0], capacity - found[1]
        room.put(found[0], found[1] - length)
    return windows, offsets, used


def pack_documents(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", end_token: int = 1,
                   length: int = 2048, buffer_tokens: int = 16_000_000) -> DataFrame:
    """Cuts documents into pieces and packs these into sequences of at most `length` tokens.

    A document is its text's tokens and one end token; a null text is empty and
    so leaves the end token alone. Documents longer than a sequence first fill
    whole sequences; their rests and the shorter documents are packed by best fit
    decreasing. Each task packs its own rows, `buffer_tokens` tokens at a time,
    so memory is bounded and nothing is shuffled.

    One row per piece: the document's key, `start` (tokens before the piece),
    `length`, `ids` (little-endian unsigned 32-bit numbers), `doc_tokens`,
    `sequence_id` and the piece's `offset` in that sequence. Repeated rows are
    packed as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    key = new_key()
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept("word encoder", key, lambda: WordEncoder(definition.value))
        sequence = TaskContext.get().partitionId() << 36
        keys, tokens, size = [], [], 0
        for batch in batches:
            rows = batch.column(1)
            for i in range(len(rows)):
                ids = encoder.encode(rows[i].as_py() or "") + end
                keys.append(batch.column(0).slice(i, 1))
                tokens.append(ids)
                size += len(ids) // 4
                if size >= buffer_tokens:
                    sequence = yield from _packed(keys, tokens, length, sequence)
                    keys, tokens, size = [], [], 0
        if keys:
            yield from _packed(keys, tokens, length, sequence)

    key_type = docs.select(F.col(id).alias("key")).schema[0].dataType.simpleString()
    return docs.select(F.col(id).alias(id), F.col(text).cast("string").alias("text")).mapInArrow(
        pack, f"`{id}` {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _packed(keys: list[pa.Array], tokens: list[bytes], capacity: int, sequence: int) -> Iterator[pa.RecordBatch]:
    """Yields the pieces; returns the next free sequence number."""
    totals = np.array([len(t) // 4 for t in tokens])
    full = totals // capacity
    rests = totals - full * capacity
    short = np.flatnonzero(rests)
    window, offset, used = best_fit(rests[short], capacity)
    document = np.concatenate([np.repeat(np.arange(len(totals)), full), short])
    within = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
    start = np.concatenate([within * capacity, full[short] * capacity])
    size = np.concatenate([np.full(full.sum(), capacity), rests[short]])
    number = sequence + np.concatenate([used + np.arange(full.sum()), window])
    place = np.concatenate([np.zeros(full.sum(), np.int64), offset])
    every = pa.concat_arrays(keys)
    for i in range(0, len(document), 4096):
        cut = slice(i, i + 4096)
        pieces = [tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(document[cut].tolist(), start[cut].tolist(), size[cut].tolist())]
        yield pa.RecordBatch.from_arrays(
            [every.take(pa.array(document[cut])), *(pa.array(x, pa.int64()) for x in (start[cut], size[cut])), pa.array(pieces, pa.binary()),
             *(pa.array(x, pa.int64()) for x in (totals[document[cut]], number[cut], place[cut]))],
            names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return sequence + used + int(full.sum())
