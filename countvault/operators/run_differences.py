"""What changed between two runs of a dataset: genes, samples and single counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countvault.session import kept

PAIR = ["run_no", "previous_run_no"]


def predecessors(runs: DataFrame) -> DataFrame:
    """run_no and previous_run_no of every run that follows another of its dataset, by loaded_at, then run_no."""
    order = Window.partitionBy("dataset").orderBy("loaded_at", "run_no")
    return runs.select("run_no", F.lag("run_no").over(order).alias("previous_run_no")).where("previous_run_no IS NOT NULL")


def run_differences(expression: DataFrame, pairs: DataFrame) -> DataFrame:
    """Genes and samples that differ between the two runs of each pair (run_no, previous_run_no).

    Counts are compared where both runs have the gene and the sample. Each gene's
    counts in a run are first reduced to one digest, and only genes whose digests
    differ are compared count by count; equal runs compare none.
    """
    sides = F.explode(F.array(F.struct(F.col("run_no").alias("member"), F.lit(True).alias("new")), F.struct(F.col("previous_run_no").alias("member"), F.lit(False).alias("new"))))
    members = pairs.select(*PAIR, sides.alias("side")).select(*PAIR, "side.*")
    cells = expression.select(F.col("run_no").alias("member"), "gene_id", "sample_id", "expression_value").join(members, "member").drop("member")
    held = [F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old")]

    samples = kept(cells.groupBy(*PAIR, "sample_id").agg(*held))
    shared = samples.where("in_new AND in_old").select(*PAIR, "sample_id", F.lit(True).alias("shared"))
    cells = cells.join(shared, [*PAIR, "sample_id"], "left")
    digest = lambda new: F.bit_xor(F.when(F.col("shared") & (F.col("new") == new), F.xxhash64("sample_id", "expression_value")))
    genes = kept(cells.groupBy(*PAIR, "gene_id").agg(*held, (~digest(True).eqNullSafe(digest(False))).alias("differs")))

    suspects = genes.where("in_new AND in_old AND differs").select(*PAIR, "gene_id")
    count_in = lambda new: F.max(F.when(F.col("new") == new, F.col("expression_value")))
    differing = kept(cells.where("shared").join(suspects, [*PAIR, "gene_id"], "left_semi").groupBy(*PAIR, "gene_id", "sample_id")
                     .agg((~count_in(True).eqNullSafe(count_in(False))).alias("differs")).where("differs"))

    def changes(kind: str, key: str, items: DataFrame) -> DataFrame:
        one_sided = items.where("NOT (in_new AND in_old)").select(
            *PAIR, F.lit(kind).alias("kind"), F.col(key).cast("string").alias("item"), F.when(F.col("in_new"), "added").otherwise("removed").alias("change"),
            F.lit(None).cast("long").alias("cells_changed"))
        changed = differing.groupBy(*PAIR, key).agg(F.count("*").alias("cells_changed"))
        return one_sided.unionByName(changed.select(
            *PAIR, F.lit(kind).alias("kind"), F.col(key).cast("string").alias("item"), F.lit("changed").alias("change"), "cells_changed"))

    return changes("gene", "gene_id", genes).unionByName(changes("sample", "sample_id", samples))


# Each stored run against the one before it, in plain SQL (DuckDB dialect), used in tests.
RUN_DIFFERENCES_SQL = """
WITH pairs AS (
  SELECT * FROM (SELECT run_no, lag(run_no) OVER (PARTITION BY dataset ORDER BY loaded_at, run_no) AS previous_run_no FROM stored_runs)
  WHERE previous_run_no IS NOT NULL
), items AS (
  SELECT DISTINCT run_no, 'gene' AS kind, CAST(gene_id AS VARCHAR) AS item FROM stored_expression
  UNION ALL SELECT DISTINCT run_no, 'sample', sample_id FROM stored_expression
), sides AS (
  SELECT p.run_no, p.previous_run_no, i.kind, i.item, bool_or(i.run_no = p.run_no) AS in_new, bool_or(i.run_no = p.previous_run_no) AS in_old
  FROM pairs p JOIN items i ON i.run_no IN (p.run_no, p.previous_run_no) GROUP BY ALL
), cells AS (
  SELECT p.run_no, e.gene_id, e.sample_id, max(e.expression_value) FILTER (e.run_no = p.run_no) AS a, max(e.expression_value) FILTER (e.run_no = p.previous_run_no) AS b
  FROM pairs p JOIN stored_expression e ON e.run_no IN (p.run_no, p.previous_run_no)
  JOIN sides g ON g.run_no = p.run_no AND g.kind = 'gene' AND g.item = CAST(e.gene_id AS VARCHAR) AND g.in_new AND g.in_old
  JOIN sides s ON s.run_no = p.run_no AND s.kind = 'sample' AND s.item = e.sample_id AND s.in_new AND s.in_old GROUP BY ALL
), changed AS (
  SELECT run_no, 'gene' AS kind, CAST(gene_id AS VARCHAR) AS item, count(*) AS n FROM cells WHERE a IS DISTINCT FROM b GROUP BY ALL
  UNION ALL SELECT run_no, 'sample', sample_id, count(*) FROM cells WHERE a IS DISTINCT FROM b GROUP BY ALL
)
SELECT s.run_no, s.previous_run_no, s.kind, s.item, CASE WHEN NOT s.in_old THEN 'added' WHEN NOT s.in_new THEN 'removed' ELSE 'changed' END AS change,
       c.n AS cells_changed
FROM sides s LEFT JOIN changed c USING (run_no, kind, item) WHERE NOT (s.in_new AND s.in_old) OR c.n IS NOT NULL
"""
