"""Analyses that start from a stored warehouse (runs, genes, samples, expression), without its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_gene_coverage(runs: DataFrame, genes: DataFrame) -> DataFrame:
    """Per dataset, how many genes all of its runs hold and how many only some, and its run with the fewest.

    A run without genes counts as a run with none; genes of unknown runs do not count.
    """
    held = genes.select("run_no", "gene_id").distinct().join(runs.select("run_no", "dataset"), "run_no")
    spread = held.groupBy("dataset", "gene_id").agg(F.count("*").alias("in_runs"))
    sizes = runs.select("run_no", "dataset").join(held.groupBy("run_no").agg(F.count("*").alias("genes")), "run_no", "left")
    datasets = sizes.groupBy("dataset").agg(
        F.count("*").alias("runs"),
        F.min(F.struct(F.coalesce("genes", F.lit(0)).alias("genes"), "run_no")).alias("fewest"),
    )
    counts = spread.join(datasets.select("dataset", "runs"), "dataset").groupBy("dataset").agg(
        F.count("*").alias("genes_any"), F.count_if(F.col("in_runs") == F.col("runs")).alias("genes_every"),
    )
    any_run, every_run = F.coalesce("genes_any", F.lit(0)), F.coalesce("genes_every", F.lit(0))
    return datasets.join(counts, "dataset", "left").select(
        "dataset", "runs", any_run.alias("genes_any"), every_run.alias("genes_every"), (any_run - every_run).alias("genes_some"),
        F.col("fewest.genes").alias("fewest_genes"), F.col("fewest.run_no").alias("fewest_run_no"),
    )


def normalize_expression(expression: DataFrame, genes: DataFrame) -> DataFrame:
    """Counts per million and transcripts per million of every expression row."""
    return normalized_counts(expression, genes).drop("expression_value")


def normalized_counts(expression: DataFrame, genes: DataFrame) -> DataFrame:
    """Every count with its counts per million and, by gene length, transcripts per million.

    Totals are exact decimals, so counts near 2^63 are safe. A gene without a
    positive length has no transcripts per million and takes no part in their sum.
    """
    lengths = genes.where("gene_length > 0").select("run_no", "gene_id", "gene_length")
    rows = expression.select("run_no", "gene_id", "sample_id", "expression_value").join(lengths, ["run_no", "gene_id"], "left")
    rows = rows.withColumn("rate", F.col("expression_value") / F.col("gene_length"))
    sums = rows.groupBy("run_no", "sample_id").agg(
        F.sum(F.col("expression_value").cast("decimal(38,0)")).cast("double").alias("total"), F.sum("rate").alias("rates"))
    share = lambda part, whole: F.when(F.col(whole) != 0, 1e6 * F.col(part) / F.col(whole))
    return rows.join(sums, ["run_no", "sample_id"]).select(
        "run_no", "gene_id", "sample_id", "expression_value", share("expression_value", "total").alias("cpm"), share("rate", "rates").alias("tpm"))


# dataset_gene_coverage in plain SQL over the stored tables (DuckDB dialect), used in tests.
DATASET_GENE_COVERAGE_SQL = """
WITH held AS (SELECT DISTINCT r.dataset, g.run_no, g.gene_id FROM stored_genes g JOIN stored_runs r USING (run_no)),
sizes AS (SELECT r.dataset, r.run_no, count(h.gene_id) AS n FROM stored_runs r LEFT JOIN held h USING (run_no) GROUP BY ALL),
per AS (SELECT dataset, count(*) AS runs, min(n) AS fewest_genes, first(run_no ORDER BY n, run_no) AS fewest_run_no FROM sizes GROUP BY dataset),
spread AS (SELECT dataset, gene_id, count(*) AS k FROM held GROUP BY ALL)
SELECT p.dataset, p.runs, count(s.k) AS genes_any, count(*) FILTER (s.k = p.runs) AS genes_every,
       count(*) FILTER (s.k < p.runs) AS genes_some, p.fewest_genes, p.fewest_run_no
FROM per p LEFT JOIN spread s USING (dataset) GROUP BY ALL
"""

# normalize_expression in plain SQL over the stored tables (DuckDB dialect), used in tests.
NORMALIZE_EXPRESSION_SQL = """
WITH r AS (
  SELECT e.run_no, e.gene_id, e.sample_id, e.expression_value AS v, e.expression_value / CAST(nullif(greatest(g.gene_length, 0), 0) AS DOUBLE) AS rate
  FROM stored_expression e LEFT JOIN stored_genes g USING (run_no, gene_id)
)
SELECT run_no, gene_id, sample_id, 1e6 * v / nullif(CAST(sum(CAST(v AS HUGEINT)) OVER w AS DOUBLE), 0) AS cpm,
       1e6 * rate / nullif(sum(rate) OVER w, 0) AS tpm
FROM r WINDOW w AS (PARTITION BY run_no, sample_id)
"""
