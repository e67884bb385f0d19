"""Run manifests and run records as JSON.

A manifest is the provenance record of a run: its identity, the retrieval
time and the size and digests of both source files. Earlier runs left their
manifests as JSON text; `scan_manifests` reads them with `try_parse_json`, so a
cut-off record yields a row flagged unreadable instead of failing the job.
Stage records are written with keys in sorted order and null fields kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countvault.session import spread


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def scan_manifests(run_manifests: DataFrame) -> DataFrame:
    """One row per run_id: readable flag and the identity and digests it records."""
    v = F.try_parse_json(F.col("body"))
    readable = v.isNotNull() & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fields = {
        "dataset": _get(F.col("v"), "$.dataset", "string"),
        "pipeline_version": _get(F.col("v"), "$.pipeline_version", "string"),
        "retrieved_at": _get(F.col("v"), "$.retrieved_at", "string").try_cast("timestamp"),
        "counts_sha256": _get(F.col("v"), "$.sources.counts.sha256", "string"),
        "counts_md5": _get(F.col("v"), "$.sources.counts.md5", "string"),
        "counts_bytes": _get(F.col("v"), "$.sources.counts.output_bytes", "bigint"),
        "samples_sha256": _get(F.col("v"), "$.sources.samples.sha256", "string"),
        "samples_md5": _get(F.col("v"), "$.sources.samples.md5", "string"),
        "samples_bytes": _get(F.col("v"), "$.sources.samples.bytes", "bigint"),
    }
    return (
        run_manifests.dropDuplicates(["run_id"])
        .select("run_id", v.alias("v"), readable.alias("readable"))
        .select(
            "run_id",
            "readable",
            *[F.when(F.col("readable"), c).alias(name) for name, c in fields.items()],
        )
    )


def manifest_record(ingest: DataFrame, files: DataFrame) -> DataFrame:
    """submission_id, run_id and the nested manifest of each ingested run.

    `ingest` holds one row per submission with digests; `files` maps each file ID
    to its name, origin URL and serving format, and to the size and digest of its
    compressed bytes where these were read (they are null for landed lines).
    """
    for name, kind in (("compressed_bytes", "long"), ("compressed_sha256", "string")):
        if name not in files.columns:
            files = files.withColumn(name, F.lit(None).cast(kind))
    f = files.select("file_id", "file_name", "url", "source_format", "compressed_bytes", "compressed_sha256")
    counts = f.select(*[F.col(c).alias(f"c_{c}") for c in f.columns])
    samples = f.select(*[F.col(c).alias(f"s_{c}") for c in f.columns])
    t = ingest.join(counts, F.col("counts_file_id") == F.col("c_file_id"), "left").join(
        samples, F.col("samples_file_id") == F.col("s_file_id"), "left"
    )
    # Keys in sorted order at every level.
    counts_src = F.struct(
        F.col("c_compressed_bytes").alias("compressed_bytes"),
        F.col("c_compressed_sha256").alias("compressed_sha256"),
        F.col("counts_md5").alias("md5"),
        F.col("counts_bytes").alias("output_bytes"),
        F.col("c_file_name").alias("output_filename"),
        F.col("counts_sha256").alias("sha256"),
        F.col("c_source_format").alias("source_format"),
        F.col("c_url").alias("url"),
    )
    samples_src = F.struct(
        F.col("samples_bytes").alias("bytes"),
        F.col("s_file_name").alias("filename"),
        F.col("samples_md5").alias("md5"),
        F.col("samples_sha256").alias("sha256"),
        F.col("s_url").alias("url"),
    )
    return t.select(
        "submission_id",
        "run_id",
        F.struct(
            F.col("dataset"),
            F.col("pipeline_version"),
            F.date_format("retrieved_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("retrieved_at"),
            F.col("run_id"),
            F.struct(counts_src.alias("counts"), samples_src.alias("samples")).alias("sources"),
        ).alias("manifest"),
    )


def sorted_columns(df: DataFrame) -> DataFrame:
    """The same rows with struct fields, at every level, in sorted key order."""

    def order(c: Column, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.StructType):
            return F.struct(*[
                order(c[f.name], f.dataType).alias(f.name)
                for f in sorted(dtype.fields, key=lambda f: f.name)
            ])
        return c

    return df.select(*[
        order(F.col(f.name), f.dataType).alias(f.name) for f in sorted(df.schema.fields, key=lambda f: f.name)
    ])


def write_records(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write run records as JSON lines: keys sorted, null fields written as null.

    With `partition_by`, each of its values gets a folder; all tasks share in making them.
    """
    rows = spread(df, partition_by) if partition_by else df
    writer = sorted_columns(rows).write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


# scan_manifest in plain SQL over run_manifests (DuckDB dialect), used in tests.
SCAN_MANIFEST_SQL = """
WITH m AS (SELECT DISTINCT run_id, body FROM run_manifests),
r AS (
  SELECT run_id, body,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM m
)
SELECT run_id, readable,
       CASE WHEN readable THEN json_extract_string(body, '$.dataset') END AS dataset,
       CASE WHEN readable THEN json_extract_string(body, '$.pipeline_version') END AS pipeline_version,
       CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.retrieved_at') AS TIMESTAMPTZ) END AS retrieved_at,
       CASE WHEN readable THEN json_extract_string(body, '$.sources.counts.sha256') END AS counts_sha256,
       CASE WHEN readable THEN json_extract_string(body, '$.sources.counts.md5') END AS counts_md5,
       CASE WHEN readable THEN TRY_CAST(json_extract(body, '$.sources.counts.output_bytes') AS BIGINT) END AS counts_bytes,
       CASE WHEN readable THEN json_extract_string(body, '$.sources.samples.sha256') END AS samples_sha256,
       CASE WHEN readable THEN json_extract_string(body, '$.sources.samples.md5') END AS samples_md5,
       CASE WHEN readable THEN TRY_CAST(json_extract(body, '$.sources.samples.bytes') AS BIGINT) END AS samples_bytes
FROM r
"""
