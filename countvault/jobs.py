"""Ready-to-run jobs: each takes a Spark session and the folder holding the
landing tables (`<folder>/<table>.parquet`) and returns a DataFrame.

Jobs that write (manifests, curated datasets, the warehouse, verdicts,
reports) put their output in a new folder under the session's shared
checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countvault.functions import text as tx
from countvault.operators import analytics, export, expression_studies, provenance, reports, reshape, stored_warehouse
from countvault.operators import gates as gate_ops
from countvault.operators import run_differences as differences
from countvault.operators.atlas import ExpressionAtlas
from countvault.operators.custom_checks import run_custom_checks
from countvault.operators.validation import failure_counts
from countvault.plans import cleaning
from countvault.plans.publish import Warehouse
from countvault.plans.runs import SubmissionRunner
from countvault.plans.stages import Stages
from countvault.session import kept, new_job_folder, spread
from countvault.sources import fingerprints as fp
from countvault.sources import manifests
from countvault.sources.delivered_files import DeliveredFiles, KnownDigests
from countvault.sources.landing import Landing
from countvault.sources.text_files import TextFiles, distinct_lines


def _landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.read(spark, folder)


def _stages(spark: SparkSession, folder: str, through: str | None = None, **kw) -> Stages:
    """All stages over the landing tables in `folder`, materialized up to `through`."""
    st = Stages(_landing(spark, folder), **kw)
    return st.warm(through) if through else st


def _files_of_role(landing: Landing, role: str) -> DataFrame:
    return landing.source_files.where(F.col("role") == role).select("file_id")


# -- sources ---------------------------------------------------------------------------------


def scan_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every count-matrix data line, named by its header column."""
    landing = _landing(spark, folder)
    cells = TextFiles(landing.count_lines).cells()
    return cells.join(_files_of_role(landing, "counts"), "file_id", "left_semi")


def scan_sample_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The four required columns of every sample-sheet row, taken by header name."""
    landing = _landing(spark, folder)
    rows = TextFiles(landing.sheet_lines, sheet=True).sheet_rows
    return rows.join(_files_of_role(landing, "samples"), "file_id", "left_semi")


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Byte size, MD5 and SHA-256 of every delivered file."""
    st = _stages(spark, folder)
    return st.fingerprints


def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against published MD5 of every delivered file."""
    st = _stages(spark, folder)
    return fp.verify_checksums(st.landing.source_files, st.fingerprints)


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Identity and source digests recorded in earlier runs' JSON manifests."""
    return manifests.scan_manifests(_landing(spark, folder).run_manifests)


def ingest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Verify both files of every submission and write a JSON manifest per passing one."""
    st = _stages(spark, folder)
    out = new_job_folder(spark, "ingest")
    record = manifests.manifest_record(
        st.ingest.where(F.col("status") == "PASS").join(
            st.submissions.select("submission_id", "counts_file_id", "samples_file_id"), "submission_id"
        ),
        st.landing.source_files,
    )
    manifests.write_records(record.select("submission_id", "manifest"), f"{out}/manifests", "submission_id")
    return st.ingest


def _delivered(spark: SparkSession, folder: str) -> DeliveredFiles:
    deliveries = spark.read.parquet(f"{folder}/deliveries.parquet")
    return DeliveredFiles.read(deliveries, f"{new_job_folder(spark, 'deliveries')}/files")


def ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Verify both files of every delivery as served and write a JSON manifest per passing one."""
    return ingest_delivered_files(spark, _delivered(spark, folder))


def ingest_delivered_files(spark: SparkSession, delivered: DeliveredFiles) -> DataFrame:
    """The same for files that were read from anywhere, such as from paths."""
    st = Stages(delivered.landing, digests=delivered.digests)
    files = st.submissions.select("submission_id", "counts_file_id", "samples_file_id")
    ingest = st.ingest.join(files, "submission_id")
    record = manifests.manifest_record(ingest.where(F.col("status") == "PASS"), st.landing.source_files)
    manifests.write_records(record.select("submission_id", "manifest"), f"{new_job_folder(spark, 'ingest')}/manifests", "submission_id")
    compressed = delivered.files.select(F.col("file_id").alias("counts_file_id"), "compressed_bytes", "compressed_sha256")
    return ingest.join(compressed, "counts_file_id", "left").select(
        F.col("submission_id").alias("delivery_id"), "run_id", "dataset", "pipeline_version", "retrieved_at", "compressed_bytes", "compressed_sha256",
        "counts_bytes", "counts_md5", "counts_sha256", "samples_bytes", "samples_md5", "samples_sha256", "status", "failed_file")


def scan_gzip_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every count matrix that was delivered compressed and arrived whole."""
    deliveries = spark.read.parquet(f"{folder}/deliveries.parquet").where("counts_format = 'gzip'")
    delivered = DeliveredFiles.read(deliveries, f"{new_job_folder(spark, 'deliveries')}/files")
    whole = delivered.files.where("md5 IS NOT NULL").select("file_id")
    return distinct_lines(delivered.lines("counts").join(whole, "file_id", "left_semi"))


def write_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the record of every stage, ingest to quality, as sorted-key JSON; return them as text."""
    st, _, report, _, verdicts = _published_gates(spark, folder)
    out = new_job_folder(spark, "records")
    manifests.write_records(st.ingest, f"{out}/ingest")
    manifests.write_records(st.validated, f"{out}/validation")
    manifests.write_records(st.transform_summary, f"{out}/transform")
    manifests.write_records(report, f"{out}/load")
    manifests.write_records(verdicts, f"{out}/quality")
    parts = [
        spark.read.text(f"{out}/{stage}").select(F.lit(stage).alias("stage"), F.col("value").alias("record"))
        for stage in ("ingest", "validation", "transform", "load", "quality")
    ]
    records = reduce(DataFrame.unionByName, parts)
    return records.select(
        "stage", F.get_json_object("record", "$.submission_id").cast("long").alias("submission_id"), "record"
    )


def changed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions whose sources match no published run."""
    st = _stages(spark, folder)
    ing = st.ingest.select("submission_id", "dataset", "pipeline_version", "counts_sha256", "samples_sha256")
    return analytics.changed_sources(ing, st.landing.published_runs)


# -- validation ------------------------------------------------------------------------------


def _validation(spark: SparkSession, folder: str):
    return _stages(spark, folder).validation


def check_leading_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).leading_columns()


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).required_columns()


def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).non_empty()


def check_id_present(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).id_present()


def check_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).id_unique()


def check_length_present(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).length_present()


def check_length_positive(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).length_positive()


def check_has_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).has_libraries()


def check_library_ids_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).library_ids_unique()


def check_sheet_ids_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).sheet_ids_unique()


def reconcile_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).reconcile_samples()


def check_counts_present(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).counts_check("counts_present")


def check_counts_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).counts_check("counts_non_negative")


def check_counts_integral(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).counts_check("counts_integral")


def metadata_null_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).metadata_null_fraction()


def validation_findings(spark: SparkSession, folder: str) -> DataFrame:
    return _validation(spark, folder).findings()


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """One validation record per submission, also written as sorted-key JSON."""
    st = _stages(spark, folder, "validated")
    manifests.write_records(st.validated, f"{new_job_folder(spark, 'validation')}/records")
    return st.validated


def validation_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return failure_counts(_stages(spark, folder, "validated").validated)


# -- transform -------------------------------------------------------------------------------


def gene_table(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").genes


def unpivot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of every matrix with at least one library column."""
    landing = _landing(spark, folder)
    matrix = TextFiles(landing.count_lines)
    return reshape.unpivot_matrix(landing.submissions, matrix)


def library_to_sample_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct library name of every counts file, with its sample ID."""
    landing = _landing(spark, folder)
    libs = TextFiles(landing.count_lines).library_columns.join(
        _files_of_role(landing, "counts"), "file_id", "left_semi"
    )
    return libs.select("library_name").distinct().select(
        "library_name", tx.library_to_sample_id(F.col("library_name")).alias("sample_id")
    )


def normalize_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").samples


def sample_group_label(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").samples.select("submission_id", "sample_id", "group_name")


def transform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").transform_summary


def curate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated genes, samples and expression (zstd Parquet per submission), the
    manifests beside them and the transform summary; return the expression rows."""
    st = _stages(spark, folder, "curated", per_submission=True)
    manifests.write_records(
        manifests.manifest_record(
            st.ingest.join(st.curated.select("submission_id", "counts_file_id", "samples_file_id"), "submission_id"),
            st.landing.source_files,
        ).select("submission_id", "manifest"),
        f"{st.workdir}/curated/manifests",
        "submission_id",
    )
    manifests.write_records(st.transform_summary, f"{st.workdir}/curated/transform_summary")
    _ = st.genes, st.samples
    return st.expression


# -- load ------------------------------------------------------------------------------------


def load_run_record(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").run_records


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gene and sample dimensions of every curated run; return the samples."""
    st = _stages(spark, folder, "curated")
    st.keep(st.tables["dim_gene"], "dimensions/dim_gene")
    return st.keep(st.tables["dim_sample"], "dimensions/dim_sample")


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").null_counts


def enforce_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").duplicate_keys


def enforce_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, "curated").orphan_facts


def _loaded_warehouse(spark: SparkSession, folder: str) -> tuple[Stages, Warehouse, DataFrame]:
    st = _stages(spark, folder, "curated")
    wh = Warehouse(spark, f"{st.workdir}/warehouse")
    report = wh.load(st.curated, st.genes, st.samples, st.expression, st.loaded_at)
    report = st.keep(report, "load_report")
    return st, wh, report


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load every curated submission as a run, publish those meeting every constraint."""
    st, wh, report = _loaded_warehouse(spark, folder)
    manifests.write_records(report, f"{st.workdir}/records/load")
    return report.drop("run_id")


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The published-runs log after loading every curated submission."""
    _, wh, _ = _loaded_warehouse(spark, folder)
    return wh.published()


# -- gates, verdicts and reports ------------------------------------------------------------


def _gates(spark: SparkSession, folder: str) -> gate_ops.Gates:
    return _stages(spark, folder, "loaded").gates


def gene_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("gene_id_not_null")


def gene_length_positive(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("gene_length_positive")


def sample_metadata_complete(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("sample_metadata_complete")


def expression_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("expression_non_negative")


def expression_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("expression_key_unique")


def gene_relationship_valid(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("gene_relationship_valid")


def sample_relationship_valid(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("sample_relationship_valid")


def expression_matrix_complete(spark: SparkSession, folder: str) -> DataFrame:
    return _gates(spark, folder).gate("expression_matrix_complete")


def _published_gates(spark: SparkSession, folder: str):
    st, wh, report = _loaded_warehouse(spark, folder)
    checks = st.keep(wh.gates().results(), "gate_results")
    verdicts = gate_ops.verdict(checks, wh.published().select("submission_id"))
    manifests.write_records(verdicts, f"{st.workdir}/records/verdicts")
    return st, wh, report, checks, verdicts


def gate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then run the eight gates on every published run and write one verdict per run."""
    _, _, _, checks, _ = _published_gates(spark, folder)
    return checks


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Write one verdict per published run from its gate results, as sorted-key JSON; return them."""
    st = _stages(spark, folder, "loaded")
    verdicts = st.keep(gate_ops.verdict(st.gates.results(), st.loaded), "verdicts")
    manifests.write_records(verdicts, f"{st.workdir}/records/verdicts")
    return verdicts


def custom_sql_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-written SQL check against every published run."""
    st = _stages(spark, folder, "loaded")
    checks = [(r.check_id, r.sql_text) for r in st.landing.check_queries.select("check_id", "sql_text").collect()]
    loaded = st.loaded
    tables = {name: st.loaded_table(name) for name in st.tables}
    return run_custom_checks(spark, checks, loaded, tables, f"{new_job_folder(spark, 'checks')}/results")


def run_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_provenance(_landing(spark, folder).published_runs)


def sample_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_group_counts(_stages(spark, folder, "loaded").loaded_table("dim_sample"))


def warehouse_counts(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder, "loaded")
    return reports.warehouse_counts(st.loaded, st.loaded_table("dim_gene"), st.loaded_table("dim_sample"),
                                    st.loaded_table("fact_expression"))


def warehouse_sql(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Ad-hoc SQL over the published warehouse tables (registered as temp views).

    The default query joins facts to both dimensions: total counts per run, group and gene length class.
    """
    _, wh, _ = _loaded_warehouse(spark, folder)
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql or WAREHOUSE_EXAMPLE_SQL)


WAREHOUSE_EXAMPLE_SQL = """
SELECT r.dataset, f.run_id, s.group_name,
       CASE WHEN g.gene_length >= 2000 THEN 'long' ELSE 'short' END AS length_class,
       COUNT(*) AS facts, SUM(CAST(f.expression_value AS DECIMAL(38, 0))) AS total_count
FROM fact_expression f
JOIN dim_sample s ON s.run_id = f.run_id AND s.sample_id = f.sample_id
JOIN dim_gene g ON g.run_id = f.run_id AND g.gene_id = f.gene_id
JOIN pipeline_run r ON r.run_id = f.run_id
GROUP BY r.dataset, f.run_id, s.group_name, length_class
"""


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load, gate and write a Markdown report for every run whose verdict passed."""
    st, wh, _, _, verdicts = _published_gates(spark, folder)
    tables = wh.tables()
    runs = tables["pipeline_run"]
    counts = reports.warehouse_counts(runs, tables["dim_gene"], tables["dim_sample"], tables["fact_expression"])
    groups = reports.sample_group_counts(tables["dim_sample"])
    out = reports.run_reports(runs, counts, groups, verdicts)
    out = st.keep(out, "reports")
    spread(out.select("report", "submission_id"), "submission_id").write.mode("overwrite").partitionBy("submission_id").text(
        f"{st.workdir}/reports_markdown"
    )
    return out


# -- analyses --------------------------------------------------------------------------------


def library_sizes(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder, "loaded")
    return analytics.library_sizes(st.loaded_table("fact_expression"), st.loaded_table("dim_sample"))


def library_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of each published run whose library size is under half or over twice the run median."""
    st = _stages(spark, folder, "loaded")
    sizes = analytics.exact_library_sizes(st.loaded_table("fact_expression"), st.loaded_table("dim_sample"))
    return analytics.library_size_outliers(sizes)


def group_mean_expression(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder, "loaded")
    return analytics.group_mean_expression(st.loaded_table("fact_expression"), st.loaded_table("dim_sample"))


def top_genes_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_genes_per_sample(_stages(spark, folder, "loaded").loaded_table("fact_expression"))


def approx_distinct_genes_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder, "loaded")
    return analytics.approx_distinct_genes(st.loaded_table("dim_gene"), st.loaded)


def expression_quantiles_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder, "loaded")
    return analytics.expression_quantiles(st.loaded_table("fact_expression"), st.loaded)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/stored_{name}.parquet")


def dataset_gene_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Genes held by every stored run of a dataset and by only some, to spot matrices cut short."""
    return stored_warehouse.dataset_gene_coverage(_stored(spark, folder, "runs"), _stored(spark, folder, "genes"))


def normalize_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored count as counts per million and transcripts per million."""
    return stored_warehouse.normalize_expression(_stored(spark, folder, "expression"), _stored(spark, folder, "genes"))


def _study(spark: SparkSession, folder: str, study: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    return study(*[_stored(spark, folder, name) for name in ("genes", "samples", "expression")])


def differential_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Genes that differ between two states of a cell type, in every complete stored run."""
    return _study(spark, folder, expression_studies.differential_expression)


def sample_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample's place on the first two principal components of its stored run."""
    return _study(spark, folder, expression_studies.sample_components)


def mislabelled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of stored runs that resemble another biological group more than their own."""
    return _study(spark, folder, expression_studies.mislabelled_samples)


def similar_genes(spark: SparkSession, folder: str) -> DataFrame:
    """For every gene of a stored run, the ten genes whose expression follows it most closely."""
    return _study(spark, folder, expression_studies.similar_genes)


def export_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every complete stored run as a gzip count matrix and a sample sheet; return their sizes and digests."""
    lines = export.run_lines(*[_stored(spark, folder, name) for name in ("genes", "samples", "expression")])
    files = kept(export.write_run_files(lines, target or new_job_folder(spark, "export")))
    of = lambda kind, count: files.where(F.col("kind") == kind).select("run_no", F.col("lines").alias(count), F.col("bytes").alias(f"{kind}_bytes"), F.col("sha256").alias(f"{kind}_sha256"))
    return of("matrix", "genes").join(of("sheet", "samples"), "run_no").select(
        "run_no", "genes", "samples", "matrix_bytes", "matrix_sha256", "sheet_bytes", "sheet_sha256")


def run_differences(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Genes and samples that differ between each stored run and the one before it, or between the runs of given pairs."""
    return differences.run_differences(_stored(spark, folder, "expression"), pairs if pairs is not None else differences.predecessors(_stored(spark, folder, "runs")))


def expression_atlas(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Mean expression of each gene in each cell type; with a lasting state folder, only new runs are read."""
    atlas = ExpressionAtlas(f"{state_dir or new_job_folder(spark, 'atlas')}/parts")
    return atlas.update(*[_stored(spark, folder, name) for name in ("runs", "genes", "samples", "expression")])


def clean_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep only the current run of every dataset in the stored tables, as a new version of them under `root`."""
    return cleaning.clean_warehouse(cleaning.StoredWarehouse(spark, folder, root or new_job_folder(spark, "warehouse")))


def audit_provenance(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every recorded run with its manifest's state and the landed files it came from.

    With a lasting state folder, files found intact by an earlier audit are not hashed again.
    """
    landing = _landing(spark, folder)
    log = fp.DigestLog(landing, f"{state_dir or new_job_folder(spark, 'audit')}/file_digests")
    fingerprints = fp.file_fingerprints(landing.source_files, log.update_files(landing.source_files))
    return provenance.audit_provenance(landing.published_runs, manifests.scan_manifests(landing.run_manifests), fingerprints)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    st = _stages(spark, folder)
    present = st.ingest.where(F.col("counts_sha256").isNotNull() & F.col("samples_sha256").isNotNull())
    deliveries = present.join(st.submissions.select("submission_id", "received_at"), "submission_id")
    return analytics.duplicate_deliveries(deliveries)


def end_to_end_runs(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every submission from landed files to a verified, reported run."""
    runner = SubmissionRunner(spark, _landing(spark, folder), state_dir or new_job_folder(spark, "runs"))
    return runner.run()


def resume_runs(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every submission end to end, each with the first one of the same inputs, whose results serve it.

    With a lasting state folder, a second run computes nothing whose inputs are unchanged.
    """
    landing = _landing(spark, folder)
    runner = SubmissionRunner(spark, landing, state_dir or new_job_folder(spark, "runs"))
    outcomes = runner.run()
    return outcomes.join(runner.origins(landing.submissions), "submission_id", "left").select(
        "submission_id", "last_stage", "status", "failure", "origin_submission_id",
        F.coalesce(F.col("origin_submission_id") != F.col("submission_id"), F.lit(False)).alias("reused"))


def end_to_end_deliveries(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every delivery from its files as served to a run that the gates and the users' own checks judged."""
    checks = [tuple(r) for r in spark.read.parquet(f"{folder}/check_queries.parquet").select("check_id", "sql_text").collect()]
    return run_delivered_files(spark, _delivered(spark, folder), state_dir or new_job_folder(spark, "runs"), checks)


def run_delivered_files(spark: SparkSession, delivered: DeliveredFiles, state_dir: str, checks: list[tuple[int, str]]) -> DataFrame:
    """The same for files that were read from anywhere; a stopped call goes on where it was in its state folder."""
    runner = SubmissionRunner(spark, delivered.landing, state_dir, checks=checks, known_digests=KnownDigests(delivered.digests))
    outcomes = runner.run()
    judged = runner.records("quality").select("submission_id", "failed_gates", "failed_checks")
    return outcomes.join(judged, "submission_id", "left").select(
        F.col("submission_id").alias("delivery_id"), "last_stage", "status", "failure", "failed_gates", "failed_checks", "run_id")


def submission_outcomes_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    runner = SubmissionRunner(spark, landing, new_job_folder(spark, "runs"))
    return analytics.outcomes_by_dataset(runner.run(), landing.submissions)


def incremental_refresh(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Process only submissions whose sources changed since a published run."""
    from countvault.plans.refresh import refresh

    return refresh(spark, _landing(spark, folder), state_dir or new_job_folder(spark, "refresh"))


def daily_submission_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Submissions per day of retrieval from the submission log read as a stream."""
    from countvault.streaming.daily_counts import run_daily_counts

    return run_daily_counts(spark, folder, state_dir or new_job_folder(spark, "daily-counts"),
                            pattern="submissions.parquet")


def stream_submissions(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Submissions processed end to end as they arrive on the submission stream."""
    from countvault.streaming.submissions import run_submission_stream

    return run_submission_stream(spark, _landing(spark, folder), folder,
                                 state_dir or new_job_folder(spark, "submission-stream"),
                                 pattern="submissions.parquet")
