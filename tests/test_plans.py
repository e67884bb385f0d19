"""Plan shapes that matter at scale: no row-at-a-time Python, one shuffle for lines,
aggregation before joins, pushed-down scans."""

from pathlib import Path

from countvault.operators.gates import Gates
from countvault.operators.warehouse import duplicate_keys
from countvault.plans.stages import Stages
from countvault.sources import fingerprints as fp
from countvault.sources import manifests
from countvault.sources.landing import Landing
from tests.builders import make_landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_and_one_line_shuffle(spark, small_dir):
    st = Stages(Landing.read(spark, small_dir))
    plan = plan_of(st.expression_rows())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Lines are read and shuffled once, by file; headers are stored, and the unpivot adds no exchange.
    shuffles = plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition")
    assert plan.count("Exchange hashpartitioning(file_id") == shuffles == 1
    assert plan.count("count_lines.parquet") == 1


def test_curated_data_is_stored_in_few_files(spark):
    st = Stages(make_landing(spark, [{"submission_id": i} for i in (1, 2)]))
    assert st.curated.count() == 2
    assert not any("submission_id=" in name for name in st.samples.inputFiles())


def test_validation_aggregates_before_joining_headers(spark, small_dir):
    st = Stages(Landing.read(spark, small_dir))
    plan = plan_of(st.validation.matrix_checks.cell_stats)
    assert "partial_count" in plan
    assert "Generate posexplode" in plan


def test_heavy_work_on_lines_uses_all_partitions(spark, small_dir):
    st = Stages(Landing.read(spark, small_dir))
    for df in (st.expression_rows(), st.validation.matrix_checks.cell_stats, fp.file_digests(fp.landed_lines(st.count_lines, st.sheet_lines))):
        plan = plan_of(df)
        # Adaptive execution never merges partitions whose number was given.
        assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_numbers_are_read_without_lambda_functions(spark, small_dir):
    # Spark compiles no step with a lambda function together with its neighbours.
    st = Stages(Landing.read(spark, small_dir))
    assert "lambda" not in plan_of(st.validation.matrix_checks.cell_stats)


def test_validation_reads_matrix_lines_once(spark, small_dir):
    st = Stages(Landing.read(spark, small_dir))
    checks = st.validation.matrix_checks
    assert plan_of(checks.cell_stats).count("count_lines.parquet") == 1
    # The rules themselves read only what is stored of columns and headers.
    for df in (checks.files, checks.library_summary, st.validation.both_files, st.validation.reconcile_samples()):
        assert "count_lines.parquet" not in plan_of(df)


def test_only_hashing_uses_python(spark, small_dir):
    st = Stages(Landing.read(spark, small_dir))
    plan = plan_of(fp.file_digests(fp.landed_lines(st.count_lines, st.sheet_lines)))
    assert "MapInPandas" in plan or "MapInArrow" in plan


def test_scan_prunes_columns(spark, small_dir):
    landing = Landing.read(spark, small_dir)
    plan = plan_of(landing.count_lines.select("file_id", "line_no", "line"))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in plan


def made_up_tables(spark):
    return {
        "pipeline_run": spark.createDataFrame([], "submission_id long, run_id string"),
        "dim_gene": spark.createDataFrame([], "submission_id long, gene_id long, gene_length long"),
        "dim_sample": spark.createDataFrame(
            [], "submission_id long, sample_id string, file_name string, cell_type string, status string, group_name string"),
        "fact_expression": spark.createDataFrame(
            [], "submission_id long, run_id string, gene_id long, sample_id string, expression_value long"),
    }


def test_counting_gates_do_not_shuffle_fact_keys(spark):
    t = made_up_tables(spark)
    gates = Gates(t["pipeline_run"], t["dim_gene"], t["dim_sample"], t["fact_expression"])
    for name in ("expression_non_negative", "expression_matrix_complete"):
        plan = gates.gate(name)._jdf.queryExecution().optimizedPlan().toString()
        groupings = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert groupings and not any("sample_id" in line for line in groupings)


def test_fact_keys_are_shuffled_once_for_uniqueness(spark):
    plan = duplicate_keys(made_up_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate for each of the three tables.
    assert plan.count("Aggregate [") <= 3


def test_tasks_share_in_writing_a_folder_for_each_submission(spark, workdir):
    records = spark.range(40).coalesce(1).selectExpr("id AS submission_id", "'x' AS manifest")
    manifests.write_records(records, f"{workdir}/records", "submission_id")
    files = list(Path(workdir).glob("records/submission_id=*/part-*"))
    assert len(files) == 40
    assert len({f.name.split("-")[1] for f in files}) > 1  # the number of the task
