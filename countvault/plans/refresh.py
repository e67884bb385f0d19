"""Incremental refresh: process only submissions whose sources changed.

A submission is pending unless the published history already holds a run of
the same dataset, pipeline version and both source digests. Pending
submissions that share those four values are processed once (the earliest by
received_at, then submission_id); the rest are skipped. The chosen ones go
through `SubmissionRunner`, and the runs it publishes are appended to the
published history, so running the refresh again publishes nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countvault.operators.analytics import changed_sources
from countvault.plans.runs import SubmissionRunner
from countvault.plans.stages import Stages
from countvault.schemas import LANDING
from countvault.sources.landing import Landing

KEYS = ["dataset", "pipeline_version", "counts_sha256", "samples_sha256"]


def published_history(spark: SparkSession, landing: Landing, state_dir: str) -> DataFrame:
    """Published runs given as input plus the runs earlier refreshes appended."""
    schema = LANDING["published_runs"]
    try:
        appended = spark.read.schema(schema).parquet(f"{state_dir}/published_runs")
    except AnalysisException:
        appended = spark.createDataFrame([], schema)
    return landing.published_runs.unionByName(appended)


def refresh(spark: SparkSession, landing: Landing, state_dir: str) -> DataFrame:
    """submission_id, action ('published', 'failed' or 'skipped') for every submission."""
    state_dir = state_dir.rstrip("/")
    history = published_history(spark, landing, state_dir)
    subs = landing.submissions
    runner = SubmissionRunner(spark, landing, f"{state_dir}/runs")
    digests = runner.digest_log.update(subs)  # hashes only files that are new or were not intact
    stages = Stages(landing, workdir=f"{state_dir}/work/{uuid.uuid4().hex}", digests=digests)
    sources = stages.ingest.select("submission_id", *KEYS)
    pending = changed_sources(sources, history)

    # One submission per identical delivery: earliest received_at, then smallest ID.
    timed = pending.join(subs.select("submission_id", "received_at"), "submission_id")
    complete = F.col("counts_sha256").isNotNull() & F.col("samples_sha256").isNotNull()
    first = (
        timed.where(complete).groupBy(*KEYS)
        .agg(F.min(F.struct("received_at", "submission_id")).alias("f"))
        .select(F.col("f.submission_id").alias("submission_id"))
    )
    chosen = first.unionByName(timed.where(~complete).select("submission_id"))
    chosen = stages.keep(chosen, "refresh_chosen")

    runner.run(subs.join(chosen, "submission_id", "left_semi"), digests)
    log = runner.warehouse.published()
    new_runs = log.join(chosen, "submission_id", "left_semi").select(
        "run_id", *KEYS, "loaded_at"
    ).join(history.select("run_id"), "run_id", "left_anti")
    new_runs.write.mode("append").parquet(f"{state_dir}/published_runs")

    published = log.select("submission_id").distinct()
    return subs.select("submission_id").join(
        chosen.withColumn("chosen", F.lit(True)), "submission_id", "left"
    ).join(published.withColumn("published", F.lit(True)), "submission_id", "left").select(
        "submission_id",
        F.when(F.col("chosen").isNull(), "skipped")
        .when(F.col("published"), "published")
        .otherwise("failed").alias("action"),
    )
