"""Exact and near duplicates against plain loops over all rows."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from countvault.llm.components import connected_components
from countvault.llm.exact_dedup import distinct, drop_exact_duplicates, duplicate_groups
from countvault.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicates


def expected_groups(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(r.doc_id, keep, len(members), r.doc_id == keep, digest) for r in members]
    return sorted(out)


def test_exact_groups_of_all_documents(documents):
    assert sorted(map(tuple, duplicate_groups(documents).collect())) == expected_groups(documents.collect())


def test_exact_groups_of_odd_texts(make_docs):
    docs = make_docs(["a b", "ab", "a\tb ", None, "", " \n", "a b", "A b", "é" * 300_000, "é" * 300_000 + " "])
    assert sorted(map(tuple, duplicate_groups(docs).collect())) == expected_groups(docs.collect())


def test_exact_groups_without_rows_or_keys(make_docs):
    assert duplicate_groups(make_docs([])).count() == 0
    rows = duplicate_groups(make_docs([(None, "a"), (None, "a"), (3, " a"), (None, "b")])).collect()
    assert sorted((r.keep_id or -1, r.group_size) for r in rows) == [(-1, 1), (3, 3), (3, 3), (3, 3)]


def test_one_row_stays_of_repeated_rows(make_docs):
    docs = make_docs([(1, "x y"), (1, "x y"), (2, "xy"), (1, "z"), (None, "n"), (None, "n")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "n"), (1, "x y"), (1, "z")]


def test_spilled_contents_are_compared_in_full():
    rng = random.Random(2)
    entries = [(rng.choice([7, 7 + (1 << 40), rng.getrandbits(60)]), bytes(rng.choices(b"ab", k=rng.randint(0, 6))), 1, i, 1) for i in range(4000)]
    entries = [(len(c) << 50 | code % 3, c, n, k, r) for code, c, n, k, r in entries]  # most hashes collide
    counts = defaultdict(int)
    for code, content, *_ in entries:
        counts[code, content] += 1
    found = {(code, content): rows for code, content, _, _, rows in distinct(iter(entries), memory=2000)}
    assert found == counts


def simple_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints, distance=2):
    keys, least = sorted(prints), {k: k for k in prints}
    changed = True
    near = {k: [o for o in keys if (prints[k] ^ prints[o]).bit_count() <= distance] for k in keys}
    while changed:
        changed = False
        for k in keys:
            m = min(least[o] for o in near[k])
            changed, least[k] = changed or m < least[k], m
    return least


def test_near_duplicates_of_all_documents(documents):
    rows = near_duplicates(documents).collect()
    prints = {r.doc_id: simple_fingerprint(r.text) for r in documents.collect()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected_components(prints)


def test_links_of_crowded_keys_join_the_same_components(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(63) for _ in range(20)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for c in centres for _ in range(25)})
    expected = expected_components(dict(zip(prints, prints)))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for dense in (1, 1000):
        found = {r.node: r.component for r in connected_components(close_fingerprints(frame, dense=dense)).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_at_any_distance(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, distance + 2))) for c in centres for _ in range(8)})
    expected = expected_components(dict(zip(prints, prints)), distance)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for dense in (1, 1000):
        found = {r.node: r.component for r in connected_components(close_fingerprints(frame, distance, dense=dense)).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_one_near_duplicate_stays(make_docs):
    words = " ".join(f"word{i}" for i in range(400))
    docs = make_docs([(4, words), (2, words.upper()), (2, words.upper()), (9, "something else"), (None, None), (7, "")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
    assert near_duplicates(make_docs([])).count() == 0
