"""The Spark jobs against the plain-Python model, on the odd tables (nulls,
repeated rows and keys, dirty matrices and sheets) and the smallest scale."""

from collections import Counter

import pytest

from countvault import jobs
from countvault.plans.stages import Stages
from countvault.sources.landing import Landing
from tests.brute_force import Model

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/{request.param}"
    return folder, Model(folder), Stages(Landing.read(spark, folder))


def test_fingerprints(case):
    folder, model, st = case
    rows = st.fingerprints.collect()
    assert rows
    for r in rows:
        expected = model.digest(r.role, r.file_id)
        if expected is None:
            assert not r.present and r.md5 is None
        else:
            assert (r.bytes, r.md5, r.sha256) == expected


def test_ingest(case):
    _, model, st = case
    expected = model.ingest()
    rows = {r.submission_id: r for r in st.ingest.collect()}
    assert rows.keys() == expected.keys()
    for sid, e in expected.items():
        r = rows[sid]
        assert (r.status, r.failed_file) == (e["status"], e["failed_file"]), sid
        assert (r.counts_sha256, r.samples_md5) == (e["counts_sha256"], e["samples_md5"])
        assert (r.run_id is not None) == (e["status"] == "PASS")
    run_ids = [r.run_id for r in rows.values() if r.run_id]
    assert len(run_ids) == len(set(run_ids))


def test_validation(case):
    _, model, st = case
    outcome = {r.submission_id: r for r in st.validated.collect()}
    findings = {(r.submission_id, r.rule): r.status for r in st.validation.findings().collect()}
    checked = 0
    for sid in model.submissions:
        e = model.validate(sid)
        if e is None:
            assert sid not in outcome
            continue
        r = outcome[sid]
        assert (r.status, r.first_failure) == (e["status"], e["first_failure"]), sid
        assert r.gene_count == e["gene_count"] and r.sample_count == e["sample_count"]
        if e["metadata_null_fraction"] is not None:
            assert r.metadata_null_fraction == pytest.approx(e["metadata_null_fraction"])
        for rule, status in e["statuses"].items():
            assert findings[(sid, rule)] == status, (sid, rule)
        checked += 1
    assert checked > 0


def test_curated_tables(case):
    _, model, st = case
    curated = model.curated()
    assert sorted(r.submission_id for r in st.curated.collect()) == curated
    genes = Counter((r.submission_id, r.gene_id, r.gene_length) for r in st.genes.collect())
    assert genes == Counter((sid, *g) for sid in curated for g in model.genes(sid))
    samples = Counter(tuple(r) for r in st.samples.collect())
    assert samples == Counter((sid, *s) for sid in curated for s in model.samples(sid))
    expr = Counter(tuple(r) for r in st.expression.collect())
    assert expr == Counter((sid, *e) for sid in curated for e in model.expression(sid))


def test_library_sizes_and_top_genes(case, spark):
    folder, model, _ = case
    sizes = {(r.submission_id, r.sample_id): (r.group_name, r.total_count, r.genes_detected, r.zero_genes)
             for r in jobs.library_sizes(spark, folder).collect()}
    assert sizes == model.library_sizes()
    top = {(r.submission_id, r.sample_id, r.rank): (r.gene_id, r.expression_value)
           for r in jobs.top_genes_per_sample(spark, folder).collect()}
    assert top == model.top_genes()


def test_gates_pass_on_clean_runs(case, spark):
    folder, model, st = case
    rows = st.gates.results().collect()
    assert len(rows) == 8 * len(model.curated())
    assert all(r.status == "PASS" for r in rows)


def test_approximate_summaries_within_bounds(case, spark):
    folder, model, _ = case
    loaded = [sid for sid in model.curated() if all(s[0] is not None for s in model.samples(sid))]
    by_dataset = {}
    for sid in loaded:
        by_dataset.setdefault(model.submissions[sid]["dataset"], []).append(sid)
    est = {r.dataset: (r.runs, r.distinct_genes_estimate)
           for r in jobs.approx_distinct_genes_by_dataset(spark, folder).collect()}
    assert est.keys() == by_dataset.keys()
    for ds, sids in by_dataset.items():
        exact = len({g for sid in sids for g, _ in model.genes(sid)})
        assert est[ds][0] == len(sids)
        assert abs(est[ds][1] - exact) <= 0.05 * exact
    quant = {r.dataset: r for r in jobs.expression_quantiles_by_dataset(spark, folder).collect()}
    for ds, sids in by_dataset.items():
        values = sorted(v for sid in sids for *_, v in model.expression(sid))
        n = len(values)
        r = quant[ds]
        assert r.cells == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n, (ds, q)


def test_library_size_outliers(case, spark):
    import statistics

    folder, model, _ = case
    sizes = model.library_sizes()
    per_run = {}
    for (sid, sample), (_, total, _, _) in sizes.items():
        per_run.setdefault(sid, []).append(total)
    got = {(r.submission_id, r.sample_id): (r.run_median, r.outlier)
           for r in jobs.library_size_outliers(spark, folder).collect()}
    assert got.keys() == sizes.keys()
    for (sid, sample), (_, total, _, _) in sizes.items():
        med = statistics.median(per_run[sid])
        ratio = total / med if med else None
        assert got[(sid, sample)] == (pytest.approx(med), bool(ratio is not None and (ratio < 0.5 or ratio > 2)))
