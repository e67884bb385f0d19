"""Filter overlaps against a plain simulation of every order."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from countvault.llm.filter_audit import filter_interactions, union_size
from countvault.llm.queries import filter_overlaps


def simulated(rows, filters, losses):
    """rows: (part, failed filters, losses)."""
    result = {}
    for part in {r[0] for r in rows}:
        here = [r for r in rows if r[0] == part]
        total = dict.fromkeys(filters, 0)
        for order in map("".join, permutations(filters)):
            left = here
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), sum(f in r[1] for r in here) - len(gone), sum(r[1] == {f} for r in here), *(sum(k in r[2] for r in gone) for k in losses)]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(total[order[step - 1]])
    return result


def as_dict(found):
    return {tuple(r)[:3]: list(r)[3:] for r in found.collect()}


def test_union_sizes():
    rng = random.Random(4)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.choice([0, 1, 3, 30]))) for _ in range(rng.randint(0, 5))]
        assert union_size(lists) == len(set().union(*lists))


def test_every_document_in_every_order(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    marks = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    first, rows = {}, []
    for r in docs:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < r.doc_id}
        mark = marks.get(r.doc_id)
        rows.append((r.source or "", {k for k, v in fails.items() if v}, {k for k, v in {"good": mark and mark.quality == 1, "toxic": mark and mark.toxic == 1}.items() if v}))
    assert as_dict(filter_overlaps(spark, odd_dir)) == simulated(rows, "ABCDE", ("good", "toxic"))


@pytest.mark.parametrize("n", [0, 1, 400])
def test_rows_without_keys_flags_or_parts(spark, n):
    rng = random.Random(n)
    data = [(rng.choice(["a", "b", None]), rng.choice([None, 1, i]), *(rng.choice([True, False, None]) for _ in range(4))) for i in range(n)]
    rows = spark.createDataFrame(data, "part string, id long, x boolean, y boolean, z boolean, dear boolean").withColumn("kept", F.lit("?")).repartition(3)
    plain = [(p or "", {k for k, v in zip("xyz", flags) if v}, {"dear"} if flags[3] else set()) for p, _, *flags in data]
    assert as_dict(filter_interactions(rows, ["x", "y", "z"], losses=("dear",))) == simulated(plain, "xyz", ("dear",))
