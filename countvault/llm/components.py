"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countvault.llm.lineage import saved


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The least node reachable from each linked node, as columns (node, component).

    `links` has columns (a, b) of one type with an order. Each round joins every
    node's larger neighbours to its least one, then its smaller ones, so long
    chains shrink by a factor rather than step by step. A round's links are
    written to the session's checkpoint folder, which a lost executor does not
    take along. Nodes without links are not returned.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(stars)
    for _ in range(max_rounds):
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        stars = saved(small.where("a <> b").distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(stars.select("b", "b").distinct().toDF("node", "component"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
