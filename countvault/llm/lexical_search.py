"""Ranked word search with MaxScore, its bounds tightened by term pairs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from countvault.llm.decontaminate import words_of
from countvault.llm.lineage import saved


def term_weight(documents: int, holding: int) -> int:
    """In thousandths, how much a term says about a document, by how many documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, count: np.ndarray, length: np.ndarray, documents: int, total_length: int) -> np.ndarray:
    """What a term adds to a document's score, by its count there and the document's length, in whole numbers."""
    damping = 10 + 90 * length * documents // total_length
    return weight * (1_000_000_000 * count // (1000 * count + 8 * damping))


class Shard:
    """Posting lists of some documents, numbered in the order in which equal scores rank.

    `pairs` are pairs of terms. For each, the documents that hold both are looked
    up once, and the greatest sum of impacts is kept: it bounds what both terms
    can add together more tightly than their two maxima do.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, n_docs: int, pairs: set[tuple[int, int]]):
        order = np.lexsort((docs, terms))
        terms, docs, impact = terms[order], docs[order], impact[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        ends = np.append(starts[1:], len(terms))
        self.lists = {t: (docs[a:b], impact[a:b]) for t, a, b in zip(terms[starts].tolist(), starts.tolist(), ends.tolist())}
        self.most = {t: int(values.max()) for t, (_, values) in self.lists.items()}
        self.joint = {pair: self._joint(*pair) for pair in pairs if pair[0] in self.lists and pair[1] in self.lists}
        self.n_docs = n_docs

    def _joint(self, a: int, b: int) -> int:
        (few, low), (many, high) = sorted((self.lists[a], self.lists[b]), key=lambda x: len(x[0]))
        at, found = _places(many, few)
        both = low[found] + high[at[found]]
        return max(self.most[a], self.most[b], int(both.max()) if len(both) else 0)

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that the terms from each place on can add, by the best split into pairs and single terms."""
        rest = [0] * (len(terms) + 2)
        for i in reversed(range(len(terms))):
            rest[i] = self.most[terms[i]] + rest[i + 1]
            if i + 1 < len(terms) and (terms[i], terms[i + 1]) in self.joint:
                rest[i] = min(rest[i], self.joint[terms[i], terms[i + 1]] + rest[i + 2])
        return rest

    def best(self, terms: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The `top` documents with the highest scores above 0, and these scores.

        Terms are read one by one. Once all further terms together can't lift a
        document that holds none so far among the best, only documents already
        met are looked up, and fewer with each term.
        """
        terms = [t for t in terms if t in self.lists]
        rest = self.bounds(terms)
        scores, least, docs = np.zeros(self.n_docs, np.int64), 1, None
        for i, t in enumerate(terms):
            ids, values = self.lists[t]
            if docs is None and rest[i] < least:
                docs = np.flatnonzero(scores)
            if docs is None:
                scores[ids] += values
                met = scores[ids]
            else:
                docs = docs[scores[docs] + rest[i] >= least]
                at, found = _places(ids, docs)
                scores[docs[found]] += values[at[found]]
                met = scores[docs]
            if len(met) >= top:
                least = max(least, int(np.partition(met, -top)[-top]))
        docs = np.flatnonzero(scores >= least) if docs is None else docs[scores[docs] >= least]
        docs = docs[np.lexsort((docs, -scores[docs]))][:top]
        return docs, scores[docs]


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is or would be in a sorted list, and whether it is there."""
    at = np.searchsorted(ids, wanted)
    at[at == len(ids)] = 0
    return at, ids[at] == wanted


def best_documents(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text",
                   top: int = 10, block_chars: int = 8_000_000, shard_postings: int = 4_000_000) -> DataFrame:
    """The `top` documents with the highest score above 0 for each query, over all documents.

    Terms are words as in `words_of`; a query's terms count once each, and texts
    of one query key make one query. Queries are taken in blocks of about
    `block_chars` characters, so what is sent to the tasks is bounded. For each
    block one pass over the documents stores how often each holds the queries'
    terms. These rows become shards of `shard_postings` entries, each searched
    for every query of the block; the best of all shards are ranked by Spark.

    Returns the query's key, `rank` (from 1; equal scores by the document's key,
    nulls last), the document's key and `score`. Null texts have no terms, and
    documents without terms do not count in any statistic. Repeated rows of
    documents are ranked one by one. Null is a query key like any other.
    """
    key_type = lambda df, name: df.select(F.col(name).alias("key")).schema[0].dataType.simpleString()
    asked = queries.select(F.col(query).alias("query"), F.col(query_text).alias("text"))
    size = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_chars
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    types = f"query {key_type(queries, query)}, id {key_type(docs, id)}, score long"
    found = None
    for block in range(n_blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).toArrow()
        best = saved(_search(rows, part, types, top, shard_postings))
        found = best if found is None else found.unionAll(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query), "rank", F.col("id").alias(id), "score")


def _search(docs: DataFrame, queries: pa.Table, types: str, top: int, shard_postings: int) -> DataFrame:
    """The best documents of every shard for the given queries."""
    context = docs.sparkSession.sparkContext
    terms_of: dict = {}
    for key, text in zip(queries["query"].to_pylist(), queries["text"].to_pylist()):
        terms_of.setdefault(key, set()).update(words_of(text)[1])
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms_of.values())))}
    index = saved(_term_counts(docs, context.broadcast(vocabulary)))
    documents, total = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = term_weight(documents, holding)
    rare_first = lambda terms: sorted((vocabulary[t] for t in terms), key=lambda t: (-weights[t], t))
    asked = [rare_first(terms) for terms in terms_of.values()]
    pairs = {pair for terms in asked for pair in zip(terms, terms[1:])}
    keys = pa.array(list(terms_of), queries.schema.field("query").type)
    shared = context.broadcast((weights, asked, pairs, keys))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= shard_postings:
                yield _best_of_shard(pa.Table.from_batches(held), *shared.value, documents, total, top)
                held, postings = [], 0
        if held:
            yield _best_of_shard(pa.Table.from_batches(held), *shared.value, documents, total, top)

    return index.mapInArrow(search, types)


def _term_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document with words: how many, which terms of the vocabulary, and how often it holds each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            rows, lengths, terms, counts = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())[1]
                if words:
                    held = {known[w]: n for w, n in Counter(words).items() if w in known}
                    rows.append(i)
                    lengths.append(len(words))
                    terms.append(list(held))
                    counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "length", "terms", "counts"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, length long, terms array<int>, counts array<long>")


def _best_of_shard(rows: pa.Table, weights: np.ndarray, asked: list[list[int]], pairs: set, keys: pa.Array, documents: int, total: int, top: int) -> pa.RecordBatch:
    rows = rows.take(pc.sort_indices(rows["id"], null_placement="at_end")).combine_chunks()
    held = pc.list_value_length(rows["terms"]).to_numpy()
    docs = np.repeat(np.arange(len(rows)), held)
    terms, counts = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "counts"))
    impact = impacts(weights[terms], counts, rows["length"].to_numpy()[docs], documents, total)
    shard = Shard(terms, docs, impact, len(rows), pairs)
    found = [shard.best(t, top) for t in asked]
    which = np.repeat(np.arange(len(asked)), [len(d) for d, _ in found])
    best = np.concatenate([np.zeros(0, np.int64), *(d for d, _ in found)])
    scores = np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)])
    ids = rows["id"].take(pa.array(best)).combine_chunks()
    return pa.RecordBatch.from_arrays([keys.take(pa.array(which)), ids, pa.array(scores)], names=["query", "id", "score"])
