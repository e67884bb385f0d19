"""Quality gates and load constraints on a clean small warehouse and on altered copies."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.operators import gates as gate_ops
from countvault.operators import warehouse as wh
from countvault.plans.stages import Stages
from tests.builders import make_landing

# A made-up 6-gene x 3-sample matrix and its sheet.
MATRIX = "EntrezGeneID\tLength\tA-1_x\tA-2_x\tA-3_x\n" + "".join(
    f"{g}\t{100 * g}\t{g}\t{2 * g}\t0\n" for g in range(1, 7)
)
SHEET = "FileName\tSampleName\tCellType\tStatus\n" + "".join(
    f"A-{i}_x.bam\tA.{i}\tLuminal\t{'Virgin' if i < 3 else 'Lactate'}\n" for i in range(1, 4)
)


@pytest.fixture(scope="module")
def clean(spark):
    st = Stages(make_landing(spark, [{"submission_id": 7, "matrix": MATRIX, "sheet": SHEET}]))
    tables = dict(st.tables)
    return st, tables


def gate_rows(st, tables):
    g = gate_ops.Gates(st.curated, tables["dim_gene"], tables["dim_sample"], tables["fact_expression"])
    return {r.check_name: (r.records_checked, r.records_failed, r.status) for r in g.results().collect()}


def constraint_hits(st, tables):
    nulls = [r for r in wh.null_counts(tables, st.curated).collect() if r.null_count > 0]
    dups = wh.duplicate_keys(tables).collect()
    orphans = wh.orphan_facts(tables).collect()
    return nulls, dups, orphans


def test_clean_run_passes(clean):
    st, tables = clean
    rows = gate_rows(st, tables)
    assert set(rows) == set(gate_ops.GATES)
    assert all(v[2] == "PASS" for v in rows.values())
    assert rows["expression_key_unique"][:2] == (18, 0)
    assert rows["gene_relationship_valid"][:2] == (18, 0)
    assert constraint_hits(st, tables) == ([], [], [])


def marked(c="gene_id"):
    return F.col(c) % 2 == 0


def test_null_gene_id(clean):
    st, t = clean
    t = dict(t, dim_gene=t["dim_gene"].withColumn("gene_id", F.when(marked(), None).otherwise(F.col("gene_id"))))
    rows = gate_rows(st, t)
    assert rows["gene_id_not_null"] == (6, 3, "FAIL")
    assert rows["gene_relationship_valid"] == (18, 9, "FAIL")
    nulls, _, orphans = constraint_hits(st, t)
    assert [(r.table_name, r.column_name, r.null_count) for r in nulls] == [("dim_gene", "gene_id", 3)]
    assert len([o for o in orphans if o.parent == "gene"]) == 9


def test_zero_length(clean):
    st, t = clean
    t = dict(t, dim_gene=t["dim_gene"].withColumn("gene_length", F.when(marked(), 0).otherwise(F.col("gene_length"))))
    rows = gate_rows(st, t)
    assert rows["gene_length_positive"] == (6, 3, "FAIL")
    assert sum(v[2] == "FAIL" for v in rows.values()) == 1


def test_null_status(clean):
    st, t = clean
    t = dict(t, dim_sample=t["dim_sample"].withColumn(
        "status", F.when(F.col("sample_id") == "A.2", None).otherwise(F.col("status"))))
    assert gate_rows(st, t)["sample_metadata_complete"] == (3, 1, "FAIL")
    nulls, _, _ = constraint_hits(st, t)
    assert [(r.table_name, r.column_name) for r in nulls] == [("dim_sample", "status")]


def test_negative_values(clean):
    st, t = clean
    t = dict(t, fact_expression=t["fact_expression"].withColumn(
        "expression_value", F.when(marked(), -1).otherwise(F.col("expression_value"))))
    assert gate_rows(st, t)["expression_non_negative"] == (18, 9, "FAIL")


def test_repeated_facts(clean):
    st, t = clean
    fact = t["fact_expression"]
    t = dict(t, fact_expression=fact.unionByName(fact.where(marked())))
    rows = gate_rows(st, t)
    assert rows["expression_key_unique"] == (27, 9, "FAIL")
    assert rows["expression_matrix_complete"] == (1, 1, "FAIL")
    _, dups, _ = constraint_hits(st, t)
    assert len(dups) == 9 and all(d.copies == 2 and d.table_name == "fact_expression" for d in dups)


def test_repeats_are_found_where_all_totals_agree(spark):
    # Run 1 has every gene and sample twice, but repeats two pairs and lacks two; run 2 is a complete grid.
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "a"), (2, 1, "b"), (2, 2, "a"), (2, 2, "b")]
    fact = spark.createDataFrame(rows, "submission_id long, gene_id long, sample_id string")
    assert [r.submission_id for r in wh.irregular_runs(fact).collect()] == [1]
    assert wh.facts_of(fact, wh.irregular_runs(fact)).count() == 4


def test_missing_dimension_rows(clean):
    st, t = clean
    t1 = dict(t, dim_gene=t["dim_gene"].where(~marked()))
    rows = gate_rows(st, t1)
    assert rows["gene_relationship_valid"] == (18, 9, "FAIL")
    assert rows["expression_matrix_complete"] == (1, 1, "FAIL")
    t2 = dict(t, dim_sample=t["dim_sample"].where(F.col("sample_id") != "A.3"))
    assert gate_rows(st, t2)["sample_relationship_valid"] == (18, 6, "FAIL")


def test_repeated_dimension_key_inflates_pairs(clean):
    st, t = clean
    dim = t["dim_gene"]
    t = dict(t, dim_gene=dim.unionByName(dim.where(F.col("gene_id") == 1)))
    rows = gate_rows(st, t)
    assert rows["gene_relationship_valid"] == (21, 0, "PASS")


def test_unknown_run_only_breaks_constraints(clean):
    st, t = clean
    t = dict(t, fact_expression=t["fact_expression"].withColumn(
        "run_id", F.when(marked(), F.lit("not-a-run")).otherwise(F.col("run_id"))))
    rows = gate_rows(st, t)
    assert all(v[2] == "PASS" for v in rows.values())
    _, _, orphans = constraint_hits(st, t)
    assert {o.parent for o in orphans} == {"run"} and len(orphans) == 9


def test_empty_tables(clean):
    st, t = clean
    t = {name: df.limit(0) if name != "pipeline_run" else df for name, df in t.items()}
    rows = gate_rows(st, t)
    assert all(v[2] == "PASS" for v in rows.values())


def test_verdict(clean, spark):
    st, t = clean
    checks = spark.createDataFrame(
        [(7, "b", 1, 0, "PASS"), (7, "a", 1, 1, "pass"), (8, "a", 1, 0, None), (9, "a", 2, 0, "PASS")],
        "submission_id long, check_name string, records_checked long, records_failed long, status string",
    )
    runs = spark.createDataFrame([(7,), (8,), (9,), (10,)], "submission_id long")
    v = {r.submission_id: r for r in gate_ops.verdict(checks, runs).collect()}
    assert (v[7].check_count, v[7].failed_count, v[7].status) == (2, 1, "FAIL")
    assert [c.check_name for c in v[7].checks] == ["a", "b"]
    assert v[8].status == "FAIL" and v[9].status == "PASS"
    assert (v[10].check_count, v[10].status) == (0, "PASS")


def test_only_runs_that_may_break_a_constraint_are_doubtful(clean):
    st, t = clean
    fact, gene, sample = t["fact_expression"], t["dim_gene"], t["dim_sample"]
    swapped = F.when((F.col("gene_id") == 1) & (F.col("sample_id") == "A.1"), 2).otherwise(F.col("gene_id"))
    altered = [
        {"fact_expression": fact.withColumn("gene_id", swapped)},  # one pair twice, another missing
        {"dim_gene": gene.unionByName(gene.where("gene_id = 1"))},
        {"dim_sample": sample.where("sample_id <> 'A.3'")},
        {"dim_sample": sample.withColumn("status", F.lit(None).cast("string"))},
        {"fact_expression": fact.withColumn("run_id", F.lit("not-a-run"))},
    ]
    found = [wh.doubtful_runs(t | a).withColumn("case", F.lit(i)) for i, a in enumerate([{}, *altered])]
    assert sorted(r.case for r in reduce(DataFrame.unionByName, found).collect()) == [1, 2, 3, 4, 5]


def test_gates_search_fact_keys_of_doubtful_runs_only(spark):
    st = Stages(make_landing(spark, [{"submission_id": i, "matrix": MATRIX, "sheet": SHEET} for i in (1, 2)]))
    # The second run lacks a fact: that breaks no constraint, but it is no complete grid.
    st.expression = st.keep(st.expression.where("submission_id = 1 OR gene_id <> 3 OR sample_id <> 'A.1'"), "altered_facts")
    assert [r.submission_id for r in st.doubtful_runs.collect()] == [2] and st.loaded.count() == 2
    plain = gate_ops.Gates(st.loaded, *[st.loaded_table(name) for name in ("dim_gene", "dim_sample", "fact_expression")])
    assert sorted(st.gates.results().collect()) == sorted(plain.results().select(*st.gates.results().columns).collect())
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        for name in gate_ops.KEY_GATES:
            plan = st.gates.gate(name)._jdf.queryExecution().executedPlan().toString()
            scans = [line for line in plan.splitlines() if "altered_facts" in line]
            assert scans and not any("gene_id" in line or "sample_id" in line for line in scans)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
