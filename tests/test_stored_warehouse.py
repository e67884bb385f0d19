"""Analyses of a stored warehouse against plain SQL, and totals that no long holds."""

from glob import glob

import duckdb
import pytest

from countvault import jobs
from countvault.operators.atlas import EXPRESSION_ATLAS_SQL, ExpressionAtlas
from countvault.operators.run_differences import RUN_DIFFERENCES_SQL
from countvault.operators.stored_warehouse import DATASET_GENE_COVERAGE_SQL, NORMALIZE_EXPRESSION_SQL
from countvault.plans.cleaning import TABLES, StoredWarehouse, clean_warehouse


@pytest.mark.parametrize("job, sql, keys", [
    (jobs.dataset_gene_coverage, DATASET_GENE_COVERAGE_SQL, 1), (jobs.normalize_expression, NORMALIZE_EXPRESSION_SQL, 3),
    (jobs.run_differences, RUN_DIFFERENCES_SQL, 5), (jobs.expression_atlas, EXPRESSION_ATLAS_SQL, 2)])
def test_job_equals_sql(spark, small_dir, job, sql, keys):
    con = duckdb.connect()
    for name in ("runs", "genes", "samples", "expression"):
        con.execute(f"CREATE VIEW stored_{name} AS SELECT * FROM '{small_dir}/stored_{name}.parquet'")
    expected = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in job(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and found
    for k, values in expected.items():
        assert [v is None for v in found[k]] == [v is None for v in values], k
        assert [v for v in found[k] if v is not None] == pytest.approx([v for v in values if v is not None], rel=1e-9), k


def test_any_two_runs_can_be_compared(spark, small_dir):
    runs = [r.run_no for r in spark.read.parquet(f"{small_dir}/stored_runs.parquet").orderBy("run_no").limit(2).collect()]
    compare = lambda a, b: {tuple(r)[2:] for r in jobs.run_differences(spark, small_dir, spark.createDataFrame([(a, b)], "run_no long, previous_run_no long")).collect()}
    there, back = compare(*runs), compare(*runs[::-1])
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and back == {(kind, item, turned[change], cells) for kind, item, change, cells in there}
    assert sum(r[3] or 0 for r in there if r[0] == "gene") == sum(r[3] or 0 for r in there if r[0] == "sample")
    assert compare(runs[0], runs[0]) == set()


def test_atlas_reads_only_new_runs(spark, small_dir, workdir):
    tables = [spark.read.parquet(f"{small_dir}/stored_{name}.parquet") for name in ("runs", "genes", "samples", "expression")]
    runs = tables[0].orderBy("loaded_at", "run_no").select("run_no").limit(tables[0].count() // 2)
    atlas = ExpressionAtlas(f"{workdir}/atlas")
    rows = lambda df: {tuple(r)[:5]: r.mean_tpm for r in df.collect()}
    early = rows(atlas.update(tables[0].join(runs, "run_no", "left_semi"), *tables[1:]))
    late = rows(atlas.update(*tables))
    fresh = rows(jobs.expression_atlas(spark, small_dir))
    assert late.keys() == fresh.keys() != early.keys() and all(late[k] == pytest.approx(fresh[k], rel=1e-9) for k in fresh)
    nothing = tables[3].limit(0)
    assert rows(atlas.update(*tables[:3], nothing)).keys() == fresh.keys()  # no count is read again


def test_cleaning_keeps_current_runs_and_replaces_all_tables(spark, small_dir, workdir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/stored_{name}.parquet'")
    current = {r[0] for r in con.execute("SELECT first(run_no ORDER BY loaded_at DESC, run_no) FROM runs GROUP BY dataset").fetchall()}
    listed = {r[0] for r in con.execute("SELECT run_no FROM runs").fetchall()}
    sizes = {r[0]: r[1:] for r in con.execute("SELECT run_no, count(*), sum(expression_value::HUGEINT)::VARCHAR FROM expression GROUP BY 1").fetchall()}
    warehouse = StoredWarehouse(spark, small_dir, workdir)
    earlier = warehouse.table("expression")
    found = {r.run_no: r for r in clean_warehouse(warehouse).collect()}
    assert {r.run_no for r in found.values() if r.action == "kept"} == current and listed <= found.keys()
    for run, r in found.items():
        assert r.action == ("kept" if run in current else "superseded" if run in listed else "leftover")
        assert (r.expression_rows, str(r.total_count)) == (sizes.get(run, (0, "0")) if run in current else (0, "0"))
    assert earlier.count() == sum(s[0] for s in sizes.values())  # a reader that began before
    first = clean_warehouse(warehouse)
    assert {r.action for r in first.collect()} == {"kept"}
    assert len(glob(f"{workdir}/*/expression")) == 2
    warehouse.remove_replaced()
    assert len(glob(f"{workdir}/*/expression")) == 1 and {r.run_no for r in warehouse.table("runs").collect()} == current
