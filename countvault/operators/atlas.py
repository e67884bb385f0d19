"""How strongly each cell type expresses each gene, over the current runs of all datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.operators.stored_warehouse import normalized_counts

PART_SCHEMA = "run_no long, gene_id long, cell_type string, samples long, detected_samples long, tpm double"


def current_runs(runs: DataFrame) -> DataFrame:
    """dataset and run_no of the latest run of every dataset; of runs loaded at once, the least number counts."""
    latest = F.max(F.struct("loaded_at", (-F.col("run_no")).alias("order"))).alias("latest")
    return runs.groupBy("dataset").agg(latest).select("dataset", (-F.col("latest.order")).alias("run_no"))


def run_parts(runs: DataFrame, genes: DataFrame, samples: DataFrame, expression: DataFrame) -> DataFrame:
    """What each run adds to the atlas, per gene and cell type: samples, those with counts, and the sum of transcripts per million."""
    of_runs = lambda df: df.join(runs.select("run_no"), "run_no", "left_semi")
    counts = normalized_counts(of_runs(expression), of_runs(genes)).where("tpm IS NOT NULL")
    return counts.join(of_runs(samples).select("run_no", "sample_id", "cell_type"), ["run_no", "sample_id"]).groupBy("run_no", "gene_id", "cell_type").agg(
        F.count("*").alias("samples"), F.count_if(F.col("expression_value") > 0).alias("detected_samples"), F.sum("tpm").alias("tpm"))


@dataclass
class ExpressionAtlas:
    """The atlas, kept as one part per run under `path`.

    A run's part is computed once. When a dataset gets a new run, that run's part
    is added and takes the place of the old one, so an update reads the counts of
    new runs only.
    """

    path: str

    def parts(self, like: DataFrame) -> DataFrame:
        spark = like.sparkSession
        try:
            return spark.read.schema(PART_SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing computed yet
            return spark.createDataFrame([], PART_SCHEMA)

    def update(self, runs: DataFrame, genes: DataFrame, samples: DataFrame, expression: DataFrame) -> DataFrame:
        """Takes in new current runs; returns one row per gene and cell type."""
        current = current_runs(runs)
        new = current.join(self.parts(runs).select("run_no").distinct(), "run_no", "left_anti")
        run_parts(new, genes, samples, expression).write.mode("append").parquet(self.path)
        return self.parts(runs).join(current, "run_no", "left_semi").groupBy("gene_id", "cell_type").agg(
            F.count("*").alias("datasets"), F.sum("samples").alias("samples"), F.sum("detected_samples").alias("detected_samples"),
            (F.sum("tpm") / F.sum("samples")).alias("mean_tpm"))


# The atlas of the stored runs in plain SQL (DuckDB dialect), used in tests.
EXPRESSION_ATLAS_SQL = """
WITH current AS (SELECT dataset, first(run_no ORDER BY loaded_at DESC, run_no) AS run_no FROM stored_runs GROUP BY dataset),
r AS (
  SELECT c.dataset, e.run_no, e.gene_id, e.sample_id, e.expression_value AS v, e.expression_value / CAST(nullif(greatest(g.gene_length, 0), 0) AS DOUBLE) AS rate
  FROM current c JOIN stored_expression e USING (run_no) LEFT JOIN stored_genes g USING (run_no, gene_id)
), t AS (SELECT *, 1e6 * rate / nullif(sum(rate) OVER (PARTITION BY run_no, sample_id), 0) AS tpm FROM r)
SELECT t.gene_id, s.cell_type, count(DISTINCT t.dataset) AS datasets, count(*) AS samples, count(*) FILTER (t.v > 0) AS detected_samples, avg(t.tpm) AS mean_tpm
FROM t JOIN stored_samples s USING (run_no, sample_id) WHERE t.tpm IS NOT NULL GROUP BY ALL
"""
