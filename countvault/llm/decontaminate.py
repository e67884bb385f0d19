"""Finds passages of benchmark items in documents with an Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, functions as F

from countvault.llm.worker_state import kept, new_key
from countvault.session import new_job_folder

# Digits, lower-case letters and every byte of a non-ASCII character stay, upper
# case is lowered and all else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

HIT_TYPE = "struct<n_words: long, n_hit: long, items: array<string>, hits: array<struct<start: long, end: long, first_word: long, last_word: long>>>"
_ARROW_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("hits", pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())])))])


def words_of(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's bytes with separators blanked (same length), and its words."""
    plain = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)
    return plain, plain.split()


def item_windows(text: str | None, window: int) -> set[str]:
    """Each run of `window` words; a shorter text is one window, one without words has none."""
    words = words_of(text)[1]
    return {" ".join(w.decode("latin-1") for w in words[i:i + window]) for i in range(max(1, len(words) - window + 1))} - {""}


def build_automaton(items: Iterable[tuple[str, str | None]], window: int) -> ahocorasick.Automaton:
    """Finds every window of the items; each stands for its number of words and the items that hold it."""
    holders = defaultdict(set)
    for item, text in items:
        for w in item_windows(text, window):
            holders[w].add(item)
    automaton = ahocorasick.Automaton()
    for w, names in holders.items():
        automaton.add_word(f" {w} ", (w.count(" ") + 1, tuple(names)))
    if holders:
        automaton.make_automaton()
    return automaton


class Scanned:
    """A text, the places of windows found in it so far, and the items that these belong to."""

    def __init__(self, text: str | None):
        self.text = text or ""
        words = words_of(text)[1]
        self.n_words = len(words)
        self.joined = " " + b" ".join(words).decode("latin-1") + " "
        self.places: set[tuple[int, int]] = set()
        self.items: set[str] = set()

    def scan(self, automaton: ahocorasick.Automaton) -> None:
        """One pass over the words."""
        found = list(automaton.iter(self.joined)) if self.n_words and len(automaton) else []
        if found:
            blanks = np.flatnonzero(np.frombuffer(self.joined.encode("latin-1"), np.uint8) == 32)
            last = np.searchsorted(blanks, [at for at, _ in found]) - 1
            self.places.update(zip((last - [size for _, (size, _) in found] + 1).tolist(), last.tolist()))
            for names in {names for _, (_, names) in found}:
                self.items.update(names)

    def result(self) -> dict:
        """Places in the original are counted in code points."""
        places, n_hit, reached = sorted(self.places), 0, -1
        for first, last in places:
            n_hit += max(0, last - max(first - 1, reached))
            reached = max(reached, last)
        hits = []
        if places:
            letter = np.frombuffer(words_of(self.text)[0], np.uint8) != 32
            starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
            ends = np.flatnonzero(letter & ~np.concatenate([letter[1:], [False]])) + 1
            points = np.concatenate([[0], np.cumsum((np.frombuffer(self.text.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)])
            hits = [{"start": int(points[starts[a]]), "end": int(points[ends[b]]), "first_word": a, "last_word": b} for a, b in places]
        return {"n_words": self.n_words, "n_hit": n_hit, "items": sorted(self.items), "hits": hits}


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                   window: int = 10, block_chars: int = 150_000, keep: bool = False) -> DataFrame:
    """Where windows of benchmark items occur in documents, however they overlap.

    Texts are compared by their words: runs of digits, letters (A-Z as a-z) and
    non-ASCII characters. An item's windows are its runs of `window` words, or all
    its words if it has fewer; an item without words has none.

    The documents are read once and not shuffled. The benchmark is stored in the
    cluster's shared folder in parts of about `block_chars` characters. A task holds
    the automaton of one part at a time: a small benchmark's only one from start to
    end, those of a larger one in turn for each batch of documents. Memory is thus
    bounded whatever the benchmark's size.

    Returns the document's key, `n_words`, `n_hit` (words inside any occurrence),
    `items` (sorted distinct item IDs as strings) and `hits` (the distinct places of
    occurrences in the original, in code points and in words). With `keep`, all
    columns of `docs` come first and the results are in one last column. A null text
    has no words; an item with a null ID counts as the item "null".
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.col(item_text).alias("text"))
    n_parts = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars
    folder = f"{new_job_folder(docs.sparkSession, 'benchmark')}/items"
    items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))).repartition("part").write.partitionBy("part").parquet(folder)
    key = new_key()

    def automaton(part: int) -> ahocorasick.Automaton:
        fs, path = pa.fs.FileSystem.from_uri(folder)
        files = fs.get_file_info(pa.fs.FileSelector(f"{path}/part={part}", allow_not_found=True))
        tables = [pa.parquet.ParquetFile(fs.open_input_file(f.path)).read().to_pydict() for f in files if f.path.endswith(".parquet")]
        return build_automaton([pair for t in tables for pair in zip(t["item"], t["text"])], window)

    @F.arrow_udf(HIT_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [Scanned(t.as_py()) for t in batch]
            for part in range(n_parts):
                held = kept("automaton", f"{key}-{part}", lambda: automaton(part))
                for t in texts:
                    t.scan(held)
            yield pa.array([t.result() for t in texts], _ARROW_HITS)

    scan = scan.asNondeterministic()
    if keep:
        return docs.withColumn(f"{id} result", scan(F.col(text)))
    return docs.select(F.col(id).alias(id), scan(F.col(text)).alias(f"{id} result")).select(F.col(id), F.col(f"`{id} result`.*"))
