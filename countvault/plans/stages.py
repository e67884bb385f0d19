"""The stages of a submission over the landing tables.

ingest -> validate -> transform (curate) -> load checks -> gates. Each property
is built once per `Stages` object and reused. Stage records (one row per file or
submission) and the curated datasets are written once as Parquet under the
job's folder inside the shared checkpoint folder and read back, which cuts the
lineage: later stages plan against small scans, and a lost executor never
sends them back to the line tables. Publishing to the warehouse is in
`countvault.plans.publish`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.functions import ids
from countvault.session import new_job_folder
from countvault.operators import reshape, warehouse
from countvault.operators.gates import Gates, sure_key_results
from countvault.operators.validation import SubmissionValidation
from countvault.sources import fingerprints as fp
from countvault.sources.landing import Landing
from countvault.sources.text_files import TextFiles


def concurrently(*thunks) -> list:
    """Run thunks that each submit Spark jobs on their own threads; return their results."""
    with ThreadPoolExecutor(max_workers=len(thunks)) as pool:
        futures = [pool.submit(t) for t in thunks]
        return [f.result() for f in futures]


class Stages:
    """Every stage of every submission in `landing`.

    `run_namespace` seeds run IDs (a new one per job unless given) and
    `loaded_at` is the single load instant stamped on the runs of this job.
    `digests` and `validated` are results of those steps that the caller already
    has; they are then not computed again. `per_submission` writes the curated
    datasets in one folder per submission, for readers of single submissions; without
    it they are plain tables in few files, which later stages read much faster.
    """

    def __init__(self, landing: Landing, *, run_namespace: str | None = None,
                 loaded_at: dt.datetime | None = None, missing_label: str = "nan",
                 submissions: DataFrame | None = None, workdir: str | None = None,
                 run_ids: DataFrame | None = None, digests: DataFrame | None = None,
                 validated: DataFrame | None = None, per_submission: bool = False):
        self.landing = landing
        self._workdir = workdir
        self._run_ids = run_ids
        self.run_namespace = run_namespace or ids.new_namespace()
        self.loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
        self.missing_label = missing_label
        self._submissions = submissions
        self._digests = digests
        self._validated = validated
        self._curated_by = "submission_id" if per_submission else None

    @property
    def spark(self):
        return self.landing.count_lines.sparkSession

    @cached_property
    def workdir(self) -> str:
        return self._workdir or new_job_folder(self.spark, "stages")

    def keep(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write a result once as Parquet under the job folder and read it back.

        Used for per-file and per-submission records and for the curated datasets,
        so later plans start from a scan instead of the line tables.
        """
        path = f"{self.workdir}/{name}"
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def warm(self, through: str = "curated") -> "Stages":
        """Materialize the stages up to `through` ('validated', 'curated' or 'loaded').

        Independent stages run as concurrent Spark jobs (file digests alongside the
        validation rules; the three curated datasets together), so small stages do not
        leave the cluster idle while they wait for each other.
        """
        _ = self.submissions, self.matrix, self.sheet, self.validation
        concurrently(lambda: self.digests, lambda: self.validation.rule_table)
        _ = self.ingest, self.validated
        if through in ("curated", "loaded"):
            _ = self.curated
            concurrently(lambda: self.genes, lambda: self.samples, lambda: self.expression)
        if through == "loaded":
            _ = self.load_status
        return self

    # -- sources ---------------------------------------------------------------------------

    @cached_property
    def submissions(self) -> DataFrame:
        subs = self._submissions if self._submissions is not None else self.landing.submissions
        return subs

    def _lines(self, table: DataFrame, file_key: str) -> DataFrame:
        """A line table, restricted to the files of the chosen submissions when given."""
        if self._submissions is None:
            return table
        wanted = self._submissions.select(F.col(file_key).alias("file_id"))
        return table.join(wanted, "file_id", "left_semi")

    @cached_property
    def count_lines(self) -> DataFrame:
        return self._lines(self.landing.count_lines, "counts_file_id")

    @cached_property
    def sheet_lines(self) -> DataFrame:
        return self._lines(self.landing.sheet_lines, "samples_file_id")

    @cached_property
    def matrix(self) -> TextFiles:
        return TextFiles(self.count_lines, keep=lambda df: self.keep(df, "matrix_headers"))

    @cached_property
    def sheet(self) -> TextFiles:
        return TextFiles(self.sheet_lines, sheet=True)

    @cached_property
    def digests(self) -> DataFrame:
        if self._digests is not None:
            return self._digests
        return self.keep(fp.file_digests(fp.landed_lines(self.count_lines, self.sheet_lines)), "file_digests")

    @cached_property
    def fingerprints(self) -> DataFrame:
        return fp.file_fingerprints(self.landing.source_files, self.digests)

    # -- ingest ----------------------------------------------------------------------------

    @cached_property
    def ingest(self) -> DataFrame:
        """One row per submission: both files' digests, PASS/FAIL and a run ID on PASS."""
        files = self.landing.source_files.select("file_id", "expected_md5")
        dig = self.digests.select("file_id", "role", "bytes", "md5", "sha256")

        def side(role: str, key: str) -> DataFrame:
            d = dig.where(F.col("role") == role).drop("role")
            return (
                self.submissions.select("submission_id", F.col(key).alias("file_id"))
                .join(d, "file_id", "left")
                .join(files, "file_id", "left")
                .select(
                    "submission_id",
                    F.col("bytes").alias(f"{role}_bytes"),
                    F.col("md5").alias(f"{role}_md5"),
                    F.col("sha256").alias(f"{role}_sha256"),
                    F.coalesce(F.col("md5") == F.lower("expected_md5"), F.lit(False)).alias(f"{role}_ok"),
                )
            )

        t = self.submissions.join(side("counts", "counts_file_id"), "submission_id").join(
            side("samples", "samples_file_id"), "submission_id"
        )
        ok = F.col("counts_ok") & F.col("samples_ok")
        return self.keep(t.select(
            "submission_id",
            F.when(ok, ids.run_id(self.run_namespace, F.col("submission_id"))).alias("run_id"),
            "dataset",
            "pipeline_version",
            "retrieved_at",
            "counts_bytes", "counts_md5", "counts_sha256",
            "samples_bytes", "samples_md5", "samples_sha256",
            F.when(ok, "PASS").otherwise("FAIL").alias("status"),
            F.when(~F.col("counts_ok"), "counts").when(~F.col("samples_ok"), "samples").alias("failed_file"),
        ), "ingest")

    # -- validate --------------------------------------------------------------------------

    @cached_property
    def validation(self) -> SubmissionValidation:
        return SubmissionValidation(self.submissions, self.matrix, self.sheet, self.keep)

    @cached_property
    def validated(self) -> DataFrame:
        if self._validated is not None:
            return self._validated
        return self.keep(self.validation.outcome(self.fingerprints), "validation")

    # -- transform -------------------------------------------------------------------------

    @cached_property
    def run_ids(self) -> DataFrame:
        """submission_id, run_id of submissions that passed ingest."""
        if self._run_ids is not None:
            return self._run_ids.select("submission_id", "run_id")
        return self.ingest.where(F.col("status") == "PASS").select("submission_id", "run_id")

    @cached_property
    def curated(self) -> DataFrame:
        """Submissions passing ingest and validation, with their run identity."""
        passed = self.validated.where(F.col("status") == "PASS").select(
            "submission_id", "counts_sha256", "samples_sha256"
        )
        subs = self.submissions.select(
            "submission_id", "dataset", "pipeline_version", "counts_file_id", "samples_file_id"
        )
        return self.keep(
            self.run_ids.join(passed, "submission_id").join(subs, "submission_id").select(
                "submission_id", "run_id", "dataset", "pipeline_version",
                "counts_sha256", "samples_sha256", "counts_file_id", "samples_file_id",
            ),
            "curated_runs",
        )

    def gene_rows(self) -> DataFrame:
        return reshape.gene_table(self.curated, self.matrix)

    def sample_rows(self) -> DataFrame:
        return reshape.normalize_samples(self.curated, self.sheet, missing_label=self.missing_label)

    def expression_rows(self) -> DataFrame:
        return reshape.expression_table(self.curated, self.matrix)

    @cached_property
    def genes(self) -> DataFrame:
        return self.keep(self.gene_rows(), "curated/genes", self._curated_by)

    @cached_property
    def samples(self) -> DataFrame:
        return self.keep(self.sample_rows(), "curated/samples", self._curated_by)

    @cached_property
    def expression(self) -> DataFrame:
        return self.keep(self.expression_rows(), "curated/expression", self._curated_by)

    @cached_property
    def transform_summary(self) -> DataFrame:
        return reshape.transform_summary(self.curated.select("submission_id"), self.genes, self.samples,
                                         self.expression)

    # -- load (checks only; publishing writes) --------------------------------------------

    @cached_property
    def run_records(self) -> DataFrame:
        return warehouse.run_record(self.curated, self.loaded_at)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The four warehouse tables of every curated run, keyed by submission_id."""
        return {
            "pipeline_run": self.run_records,
            "dim_gene": self.genes,
            "dim_sample": warehouse.dim_sample(self.samples),
            "fact_expression": warehouse.fact_rows(self.expression, self.curated),
        }

    @cached_property
    def null_counts(self) -> DataFrame:
        return warehouse.null_counts(self.tables, self.curated)

    @cached_property
    def doubtful_runs(self) -> DataFrame:
        """Runs that may break a constraint, stored."""
        return self.keep(warehouse.doubtful_runs(self.tables), "doubtful_runs")

    @cached_property
    def doubtful_tables(self) -> dict[str, DataFrame]:
        tables = warehouse.tables_of(self.tables, self.doubtful_runs)
        return tables | {"fact_expression": self.keep(tables["fact_expression"], "doubtful_facts")}  # read by many checks

    @cached_property
    def fact_keys(self) -> DataFrame:
        """Keys and copies of the facts of every run that may repeat one."""
        fact = self.doubtful_tables["fact_expression"]
        return warehouse.fact_key_counts(warehouse.facts_of(fact, warehouse.irregular_runs(fact)))

    @cached_property
    def duplicate_keys(self) -> DataFrame:
        return warehouse.duplicate_keys(self.doubtful_tables, fact_keys=self.fact_keys)

    @cached_property
    def orphan_facts(self) -> DataFrame:
        return warehouse.orphan_facts(self.doubtful_tables)

    @cached_property
    def load_status(self) -> DataFrame:
        return self.keep(
            warehouse.load_status(self.curated, warehouse.null_counts(self.doubtful_tables, self.doubtful_runs),
                                  self.duplicate_keys, self.orphan_facts),
            "load_status",
        )

    @cached_property
    def loaded(self) -> DataFrame:
        """Curated runs that meet every constraint, as they would be published."""
        ok = self.load_status.where(F.col("status") == "PASS").select("submission_id")
        return self.curated.join(ok, "submission_id", "left_semi")

    def loaded_table(self, name: str) -> DataFrame:
        return self.tables[name].join(self.loaded.select("submission_id"), "submission_id", "left_semi")

    @cached_property
    def gates(self) -> Gates:
        """The gates of the loaded runs; fact keys are compared in doubtful runs only."""
        genes, samples, facts = [self.loaded_table(name) for name in ("dim_gene", "dim_sample", "fact_expression")]
        searched = self.loaded.join(self.doubtful_runs, "submission_id", "left_semi")
        of_searched = [self.doubtful_tables[name].join(searched.select("submission_id"), "submission_id", "left_semi")
                       for name in ("dim_gene", "dim_sample", "fact_expression")]
        sure = facts.groupBy("submission_id").agg(F.count("*").alias("n")).join(self.doubtful_runs, "submission_id", "left_anti")
        known = Gates(searched, *of_searched).key_results().unionByName(sure_key_results(sure))
        return Gates(self.loaded, genes, samples, facts, key_results=known)
