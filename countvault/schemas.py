"""Declared schemas of the landing tables and of the warehouse.

Landing tables are always read with these schemas, so a file with an
unexpected layout fails fast instead of being misread.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDING = {
    "submissions": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("counts_file_id", T.LongType()),
        T.StructField("samples_file_id", T.LongType()),
        T.StructField("max_metadata_null_fraction", T.DoubleType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "source_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("submission_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source_format", T.StringType()),
        T.StructField("expected_md5", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "count_lines": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sheet_lines": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "run_manifests": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "published_runs": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("counts_sha256", T.StringType()),
        T.StructField("samples_sha256", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "check_queries": T.StructType([
        T.StructField("check_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sql_text", T.StringType()),
    ]),
}

# Warehouse tables. Every table carries run_id, the directory key of a run.
PIPELINE_RUN = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("pipeline_version", T.StringType()),
    T.StructField("counts_sha256", T.StringType()),
    T.StructField("samples_sha256", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
DIM_GENE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("gene_id", T.LongType()),
    T.StructField("gene_length", T.LongType()),
])
DIM_SAMPLE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("group_name", T.StringType()),
])
FACT_EXPRESSION = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("gene_id", T.LongType()),
    T.StructField("sample_id", T.StringType()),
    T.StructField("library_name", T.StringType()),
    T.StructField("expression_value", T.LongType()),
])
WAREHOUSE = {
    "pipeline_run": PIPELINE_RUN,
    "dim_gene": DIM_GENE,
    "dim_sample": DIM_SAMPLE,
    "fact_expression": FACT_EXPRESSION,
}

# The published-runs log: one row per run made readable, appended last.
PUBLISHED_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("submission_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("pipeline_version", T.StringType()),
    T.StructField("counts_sha256", T.StringType()),
    T.StructField("samples_sha256", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
])

CHECK_RESULT = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("records_checked", T.LongType()),
    T.StructField("records_failed", T.LongType()),
    T.StructField("status", T.StringType()),
])
