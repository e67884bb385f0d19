"""Ranked search against scores computed for every document."""

import math
import random
import re

import numpy as np

from countvault.llm.lexical_search import Shard, best_documents
from countvault.llm.queries import benchmark_searches


def expected(docs, queries, top=10):
    """docs and queries are (key, text) pairs."""
    terms = lambda text: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(key, words) for key, text in docs if (words := terms(text))]
    n, total = len(held), sum(len(words) for _, words in held)
    result = []
    for query in {q for q, _ in queries}:
        asked = {t for q, text in queries if q == query for t in terms(text)}
        scores = {i: 0 for i in range(n)}
        for t in asked:
            counts = {i: words.count(t) for i, (_, words) in enumerate(held) if t in words}
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(counts) + 1)))
            for i, tf in counts.items():
                scores[i] += weight * (10 ** 9 * tf // (1000 * tf + 8 * (10 + 90 * len(held[i][1]) * n // total)))
        best = sorted((-s, held[i][0] is None, held[i][0] or 0) for i, s in scores.items() if s > 0)[:top]
        result += [(query, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(best, 1)]
    return sorted(result, key=str)


def rows(found):
    return sorted(map(tuple, found.collect()), key=str)


def test_all_items_against_all_documents(spark, odd_dir):
    pairs = lambda name: [(r[0], r.text) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select("item_id" if name == "benchmark" else "doc_id", "text").collect()]
    assert rows(benchmark_searches(spark, odd_dir)) == expected(pairs("documents"), pairs("benchmark"))


def test_ties_small_shards_and_blocks(spark, make_docs):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choices(["a", "B", "ñ", "the", "of", "x1", "rare"], [5, 3, 2, 20, 20, 2, 1], k=rng.choice([1, 2, 40])))
    docs = [(i, text()) for i in range(400)] + [(1000 + i, "rare of B") for i in range(60)] + [(None, "rare of B"), (5, None), (7, "")]
    rng.shuffle(docs)
    queries = [(i, text()) for i in range(25)] + [(3, "rare x1"), (None, "of rare"), (40, None), (41, "absent")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = best_documents(make_docs(docs).repartition(3), asked, block_chars=500, shard_postings=100)
    assert rows(found) == expected(docs, queries)


def test_nothing_to_search_or_to_ask(spark, make_docs):
    none, one = spark.createDataFrame([], "item_id string, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert best_documents(make_docs([]), one).count() == best_documents(make_docs(["a"]), none).count() == 0
    assert rows(best_documents(make_docs(["a", "b c"]), one))[0][:3] == ("q", 1, 0)


def test_pair_bounds_hold_and_are_tighter():
    rng = np.random.default_rng(1)
    terms, docs = np.divmod(rng.choice(4 * 50, 90, replace=False), 50)
    shard = Shard(terms, docs, rng.integers(1, 100, 90), 50, {(0, 1), (1, 2), (2, 3)})
    scores = np.zeros(50, int)
    for ids, values in shard.lists.values():
        scores[ids] += values
    assert scores.max() <= shard.bounds([0, 1, 2, 3])[0] < sum(shard.most.values())
