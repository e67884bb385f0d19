"""How text filters overlap: what each removes in every order, from sorted lists of failing documents."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from countvault.llm.lineage import saved

STEP_TYPE = "array<struct<filter_order: string, step: int, own: int, before: int, after: int, others: int>>"


def gallop(ids: list[int], limit: int, at: int) -> int:
    """The first place from `at` on whose number is not below `limit`, looked for in doubling strides."""
    stride = 1
    while at + stride < len(ids) and ids[at + stride] < limit:
        at += stride
        stride *= 2
    return bisect_left(ids, limit, at, min(len(ids), at + stride))


def union_size(lists: list[list[int]]) -> int:
    """How many numbers occur in at least one of several sorted lists of distinct numbers.

    A merge of all lists at once, which counts a run that only one list has in one step.
    """
    heads = [(ids[0], which, 0) for which, ids in enumerate(lists) if ids]
    heapify(heads)
    size = 0
    while len(heads) > 1:
        head, which, at = heads[0]
        ids, next_head = lists[which], min(heads[1:3])[0]
        if head == next_head:  # counted when the last list with this number is reached
            at += 1
        else:
            end = gallop(ids, next_head, at)
            size, at = size + end - at, end
        if at < len(ids):
            heapreplace(heads, (ids[at], which, at))
        else:
            heappop(heads)
    return size + sum(len(lists[which]) - at for _, which, at in heads)


def _union_sizes(failing: np.ndarray) -> list[int]:
    """For every set of filters (bit i: filter i), how many rows fail at least one; `failing` is filters x rows."""
    postings = [np.flatnonzero(fails).tolist() for fails in failing]
    return [union_size([ids for i, ids in enumerate(postings) if chosen >> i & 1]) for chosen in range(1 << len(postings))]


def _steps(filters: list[str]) -> str:
    """Every order of the filters, step by step, with the sets of filters to compare."""
    every, steps = (1 << len(filters)) - 1, []
    for order in permutations(range(len(filters))):
        before, name = 0, "".join(filters[i] for i in order)
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": name, "step": step, "own": 1 << i, "before": before, "after": before | 1 << i, "others": every - (1 << i)})
            before |= 1 << i
    return json.dumps(steps)


def filter_interactions(rows: DataFrame, filters: list[str], part: str = "part", id: str = "id", losses: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes per part of the rows, in every order of the filters.

    `filters` and `losses` name boolean columns: whether a row fails the filter,
    and whether its removal counts as a loss of that kind. A null there is false,
    and a null part is the empty string.

    Rows are sorted by part and key within their partitions. Each range of keys
    becomes one sorted list of failing rows per part and filter; merges of these
    lists give the size of the union for every set of filters. Sizes of disjoint
    ranges add up, so a part of any size is spread over all tasks, and what a
    filter removes is the difference of two unions. Rows count as often as they
    occur, with or without a key.

    One row per part, `filter_order` and `step`: `kept` rows after the step,
    `removed` by it, `redundant` (they fail it, but went before), `unique_fails`
    (they fail no other filter), `<loss>_lost` among the removed, and `shapley`,
    what this filter removes summed over all orders. The number of orders grows
    with the factorial of the number of filters.
    """
    kinds = ("rows", *losses)
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    narrow = rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(id).alias("key"), *map(flag, [*filters, *losses]))
    sets = pa.array(range(1 << len(filters)), pa.int32())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]], bool)
            failing, lost = flags[:len(filters)], flags[len(filters):]
            runs = pc.run_end_encode(batch.column(0))
            start = 0
            for name, end in zip(runs.values, runs.run_ends.to_pylist()):
                here = failing[:, start:end]
                sizes = [_union_sizes(here)] + [_union_sizes(here & kind[start:end]) for kind in lost]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(sets), pa.string()), sets, pa.array([end - start] * len(sets), pa.int64()), *(pa.array(s, pa.int64()) for s in sizes)],
                    names=["part", "filters", "n", *kinds])
                start = end

    counted = narrow.sortWithinPartitions("part", "key").mapInArrow(
        count, ", ".join(["part string, filters int, n long", *(f"`{k}` long" for k in kinds)]))
    summed = counted.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("n", *kinds)])
    parts = summed.groupBy("part").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("filters", *kinds))).alias("unions"))
    steps = parts.select("part", "n", "unions", F.explode(F.from_json(F.lit(_steps(filters)), STEP_TYPE)).alias("s"))
    failing = lambda chosen, kind="rows": F.col("unions")[chosen][kind]
    before, after = F.col("s.before"), F.col("s.after")
    removed = lambda kind="rows": failing(after, kind) - failing(before, kind)
    result = steps.select(
        "part", "s.filter_order", "s.step", "s.own", (F.col("n") - failing(after)).alias("kept"), removed().alias("removed"),
        (failing(F.col("s.own")) - removed()).alias("redundant"),
        (failing(F.lit((1 << len(filters)) - 1)) - failing(F.col("s.others"))).alias("unique_fails"),
        *[removed(kind).alias(f"{kind}_lost") for kind in losses])
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")



def judged_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Whether each document fails five usual filters, and whether it is labelled as good or toxic.

    Filters: A under 200 words; B fewer distinct words than half of them; C over
    2 % capital letters A-Z; D any of # $ % & * |; E the text of a document with a
    smaller key. Words are separated by white space; a null text is empty. Equal
    texts are found by digest, and a row without a key never counts as a repeat.
    Among rows with one key and text none is a repeat of the other.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "")
    n_words, capitals = F.size(words), F.char_length(content) - F.char_length(F.translate(content, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rows = saved(docs.select(
        F.col(id).alias("id"), F.col(part).alias("part"), F.sha2(content, 256).alias("digest"),
        (n_words < 200).alias("A"), (100 * F.size(F.array_distinct(words)) < 50 * n_words).alias("B"),
        (100 * capitals > 2 * F.char_length(content)).alias("C"), content.rlike(r"[#$%&*|]").alias("D")))
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(first, ["id", "digest"], "left").join(marks, "id", "left")
            .withColumn("E", F.col("id").isNotNull() & F.col("first").isNull()).drop("digest", "first"))
