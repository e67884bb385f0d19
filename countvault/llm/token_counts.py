"""Token counts by greedy longest match, in one pass over each word and without building the tokens."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from countvault.llm.worker_state import kept, new_key


class PieceCounter(dict):
    """Number of pieces of each word seen, by an automaton over the vocabulary.

    Its states are the vocabulary's prefixes. Where no longer prefix fits, the
    failure link leads to the prefix that is left after the pieces settled so
    far, and their number was worked out with the link. A word costs time in
    proportion to its length. Words are remembered until there are `most`.
    """

    def __init__(self, pieces: Iterable[bytes], marker: bytes = b" ", most: int = 500_000):
        super().__init__()
        self.marker, self.most = marker, most
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            state = 0
            for b in piece:
                if b not in self.next[state]:
                    self.next[state][b] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                state = self.next[state][b]
            whole[state] = True
        whole[0] = False
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for b, child in self.next[state].items():
                queue.append(child)
                if whole[child]:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                rest, settled = self.fail[state], self.popped[state]
                while rest >= 0 and b not in self.next[rest]:
                    settled += self.popped[rest]
                    rest = self.fail[rest]
                if rest >= 0:
                    self.fail[child], self.popped[child] = self.next[rest][b], settled

    def __missing__(self, word: bytes) -> int:
        state, pieces = 0, 0
        for b in self.marker + word:
            while b not in self.next[state]:
                pieces += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return self._remember(word, 1)
            state = self.next[state][b]
        while state > 0:
            pieces += self.popped[state]
            state = self.fail[state]
        return self._remember(word, 1 if state < 0 else pieces)

    def _remember(self, word: bytes, pieces: int) -> int:
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 100:
            self[word] = pieces
        return pieces


def vocabulary_pieces(definition: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary, its special tokens left out."""
    loaded = json.loads(definition)
    special = {t["content"] for t in loaded.get("added_tokens", [])}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    value = {chr(b) if b in visible else chr(next(hidden)): b for b in range(256)}
    return [bytes(map(value.__getitem__, piece)) for piece in loaded["model"]["vocab"] if piece not in special]


def count_tokens(docs: DataFrame, vocabulary_file: str, text: Column | str = "text") -> Column:
    """A struct (n_words long, n_tokens long) for each text.

    Words are separated by ASCII white space and carry the vocabulary's mark of
    a word start. Each is cut greedily into the longest pieces; a word that
    cannot be cut counts as one unknown token. A null or empty text has none.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        pieces = docs.sparkSession.sparkContext.broadcast(vocabulary_pieces(f.read()))
    key = new_key()

    @F.arrow_udf("struct<n_words: long, n_tokens: long>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept("piece counter", key, lambda: PieceCounter(pieces.value))
        for batch in batches:
            words = [(t.as_py() or "").encode("utf-8", "replace").split() for t in batch]
            yield pa.StructArray.from_arrays([pa.array([len(w) for w in words], pa.int64()),
                                              pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64())], ["n_words", "n_tokens"])

    return counts.asNondeterministic()(text)
