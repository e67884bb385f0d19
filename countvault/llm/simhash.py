"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from countvault.llm.components import connected_components
from countvault.llm.lineage import saved

FINGERPRINT_BITS = 64


def simhash(text: str | None, shingle: int = 3) -> int:
    """The bits set in over half of the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(s, 42) for s in map(b" ".join, runs)], np.uint64)
    set_bits = np.zeros(FINGERPRINT_BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(t.as_py(), shingle) for t in batch], np.uint64).astype(np.int64))

    return fingerprints.asNondeterministic()(text)


def _ring_mask(first: int, count: int, width: int) -> int:
    """Bits of `count` consecutive segments of a ring, from segment `first` on."""
    segments = FINGERPRINT_BITS // width
    mask = sum(((1 << width) - 1) << width * ((first + i) % segments) for i in range(count))
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, distance: int = 2, segments: int = 16, dense: int = 256) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column `print`) that differ in at most `distance` bits.

    A fingerprint is a ring of segments. Two close ones have a segment from which
    on the first 1, 2, 3, ... segments differ in no more than their proportional
    share of `distance` in total. While that share is below one bit the segments
    are equal, and so serve as the join key; the rest of the chain is checked in
    the join, before the whole distance.

    A key with over `dense` fingerprints would yield too many pairs. There, two
    fingerprints are linked through the fingerprints halfway between them, which
    takes rows in proportion to their number and finds the same components: the
    links returned then lead to a common neighbour's least member.
    """
    width = FINGERPRINT_BITS // segments
    equal = (segments - 1) // distance if distance else segments
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("print").bitwiseAND(F.lit(_ring_mask(i, equal, width))).alias("key")) for i in range(segments)])).alias("k")).select("k.*", "print")
    sizes = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(keyed.join(sizes, ["start", "key"]))
    few = shared.where(F.col("n") <= dense)
    apart = F.col("a.print").bitwiseXOR(F.col("b.print"))
    chains = []
    for i in range(segments):
        budgets = {}
        for count in range(equal + 1, segments):
            budgets[count * distance // segments] = count
        within = reduce(lambda x, y: x & y, [F.bit_count(apart.bitwiseAND(F.lit(_ring_mask(i, count, width)))) <= most for most, count in budgets.items()], F.lit(True))
        chains.append(F.when(F.col("a.start") == i, within))
    pairs = few.alias("a").join(few.alias("b"), (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
                                & (F.col("a.print") < F.col("b.print")) & F.coalesce(*chains) & (F.bit_count(apart) <= distance))
    links = pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
    crowded = shared.where(F.col("n") > dense).select("print").distinct()
    return links.unionAll(_through_neighbours(crowded, distance)).distinct()


def _through_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints at most `distance` bits apart, by the fingerprints between them."""
    if distance > 2:
        return _through_midpoints(prints, distance)
    flips = [0] + ([1 << i if i < 63 else -(1 << 63) for i in range(FINGERPRINT_BITS)] if distance else [])
    near = prints.select("print", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    near = near.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("between"), (F.col("flip") != 0).alias("moved"))
    if distance == 1:
        kept = near.where("NOT moved").select(F.col("print").alias("a"), "between")
        return kept.join(near.where("moved").select(F.col("print").alias("b"), "between"), "between").select("a", "b")
    least = near.groupBy("between").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(least, "between").where("print <> b").select(F.col("print").alias("a"), "b")


def _through_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """The same for any distance: two close fingerprints have one halfway between them.

    All that are at most half the distance from a midpoint are close to each
    other, so each is linked to the least of them. An odd distance adds those one
    bit further out, which are close to the inner ones only. A fingerprint has
    2,081 midpoints for a distance of 3 or 4, and 43,745 for 5 or 6.
    """
    # Each step flips one more bit above those flipped so far, or stops (bit 64).
    near = prints.select("print", F.col("print").alias("between"), F.lit(0).alias("next"))
    for _ in range((distance + 1) // 2):
        near = near.select("print", "between", F.explode(F.sequence("next", F.lit(64))).alias("bit")).select(
            "print", F.expr("between ^ IF(bit < 64, shiftleft(1L, bit), 0L)").alias("between"), F.least(F.col("bit") + 1, F.lit(64)).alias("next"))
    inner = F.bit_count(F.col("print").bitwiseXOR(F.col("between"))) <= distance // 2
    least = near.groupBy("between").agg(F.min(F.when(inner, F.col("print"))).alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(least, "between").where("print <> b").select(F.col("print").alias("a"), "b")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The fingerprint and near-duplicate group of each document.

    Documents belong together when a chain of fingerprints, each at most
    `distance` bits from the next, leads from one to the other. Returns the key,
    `fingerprint` (16 hexadecimal digits) and `component_id`, the least key of
    the group. Copies meet as one fingerprint before any comparison, so a large
    group costs no more than its rows. Texts without words, null included, have
    fingerprint zero and are linked like any other; a null key names a group only
    if the group has no other.
    """
    return _grouped(docs, id, text, shingle, distance).select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, that with the least key, with the columns of `docs`."""
    key = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    name, mark = f"{id} key", f"{text} mark"
    stays = (_grouped(docs, id, text, shingle, distance).where(F.col("id").eqNullSafe(F.col("component_id")))
             .groupBy("component").agg(F.min(F.struct(key(F.col("id")).alias("key"), "mark")).alias("row")))
    stays = stays.select(F.col("row.key").alias(name), F.col("row.mark").alias(mark)).distinct()
    marked = docs.withColumns({name: key(F.col(id)), mark: F.xxhash64(text)})
    return marked.join(stays, [name, mark]).dropDuplicates([name, mark]).select(docs.columns)


def _grouped(docs: DataFrame, id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """Each document's key, a hash of its exact text, its fingerprint, and its group with the group's least key."""
    printed = saved(docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("mark"), fingerprint(F.col(text), shingle).alias("print")))
    distinct = saved(printed.groupBy("print").agg(F.min("id").alias("least")))
    groups = connected_components(close_fingerprints(distinct.select("print"), distance))
    known = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
    known = known.select("print", "least", F.coalesce("component", "print").alias("component"))
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return printed.join(known.select("print", "component").join(names, "component"), "print")
