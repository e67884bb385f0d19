"""Reshaping a validated wide count matrix and sample sheet into curated tables.

`curated` holds one row per curated submission with its counts and samples
file IDs (and, where needed, its run ID). The matrix is unpivoted with a
generator over the header's libraries (`inline`), which stays in the
same stage as the scan: no shuffle, and no column-per-library schema, so
matrices of any width use the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.functions import numbers as num
from countvault.functions import text as tx
from countvault.sources.text_files import TextFiles


def _counts_of(curated: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return curated.select(*keys, F.col("counts_file_id").alias("file_id"))


def gene_table(curated: DataFrame, matrix: TextFiles, keys: tuple[str, ...] = ("submission_id",)) -> DataFrame:
    """keys..., gene_id, gene_length: one row per distinct data line, rows kept as delivered."""
    files = _counts_of(curated, keys)
    return matrix.gene_rows(files).join(files, "file_id").select(*keys, "gene_id", "gene_length")


def unpivot_matrix(files: DataFrame, matrix: TextFiles, keys: tuple[str, ...] = ("submission_id",)) -> DataFrame:
    """keys..., line_no, gene_field, library_name, value: one row per data line and library
    column, zeros and blanks kept, fields past the header dropped."""
    return matrix.library_cells(_counts_of(files, keys), keys).select(
        *keys, "line_no", "gene_field", "library_name", "value"
    )


def expression_table(curated: DataFrame, matrix: TextFiles, keys: tuple[str, ...] = ("submission_id",)) -> DataFrame:
    """keys..., gene_id, sample_id, library_name, expression_value (64-bit integers)."""
    return matrix.library_cells(_counts_of(curated, keys), keys).select(
        *keys,
        "gene_id",
        "sample_id",
        "library_name",
        num.whole_value(F.col("value")).alias("expression_value"),
    )


def normalize_samples(curated: DataFrame, sheet: TextFiles, keys: tuple[str, ...] = ("submission_id",),
                      missing_label: str = "nan") -> DataFrame:
    """keys..., file_name, sample_id, cell_type, status, group_name from the sheet rows.

    Identifiers are stripped; cell type and status are stripped and lower-cased; a
    missing label is written as `missing_label`; group_name is cell_type.status.
    """
    samples = curated.select(*keys, F.col("samples_file_id").alias("file_id"))

    def label(c: str):
        return F.coalesce(F.lower(tx.strip(F.col(c))), F.lit(missing_label))

    cell_type, status = label("CellType"), label("Status")
    return sheet.sheet_rows.join(samples, "file_id").select(
        *keys,
        F.col("FileName").alias("file_name"),
        F.coalesce(tx.strip(F.col("SampleName")), F.lit(missing_label)).alias("sample_id"),
        cell_type.alias("cell_type"),
        status.alias("status"),
        sample_group_label(cell_type, status).alias("group_name"),
    )


def sample_group_label(cell_type, status):
    """cell_type, '.', status; null when either part is null."""
    return F.concat(cell_type, F.lit("."), status)


def transform_summary(runs: DataFrame, genes: DataFrame, samples: DataFrame, expression: DataFrame,
                      key: str = "submission_id") -> DataFrame:
    """Row counts of the three curated datasets per run; PASS when expression = genes x samples."""
    g = genes.groupBy(key).agg(F.count("*").alias("gene_rows"))
    s = samples.groupBy(key).agg(F.count("*").alias("sample_rows"))
    e = expression.groupBy(key).agg(F.count("*").alias("expression_rows"))
    gene_rows = F.coalesce("gene_rows", F.lit(0))
    sample_rows = F.coalesce("sample_rows", F.lit(0))
    expression_rows = F.coalesce("expression_rows", F.lit(0))
    return runs.select(key).join(g, key, "left").join(s, key, "left").join(e, key, "left").select(
        key,
        gene_rows.cast("long").alias("gene_rows"),
        sample_rows.cast("long").alias("sample_rows"),
        expression_rows.cast("long").alias("expression_rows"),
        F.when(expression_rows == gene_rows * sample_rows, "PASS").otherwise("FAIL").alias("status"),
    )
