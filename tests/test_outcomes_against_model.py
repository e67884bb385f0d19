"""Checksums, deliveries, manifests and end-to-end outcomes against the plain-Python model."""

import json
from collections import Counter, defaultdict

import pytest

from countvault import jobs
from tests.brute_force import Model, read
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    folder = f"{data_root()}/odd"
    return folder, Model(folder)


def test_verify_checksums(spark, odd):
    folder, model = odd
    got = {r.file_id: (r.observed_md5, r.expected_md5, r.result) for r in jobs.verify_checksums(spark, folder).collect()}
    for fid, f in model.source_files.items():
        d = model.digest(f["role"], fid)
        exp = f["expected_md5"].lower() if f["expected_md5"] else None
        result = "ABSENT" if d is None else ("MATCH" if exp == d[1] else "MISMATCH")
        assert got[fid] == (d[1] if d else None, exp, result)
    assert len(got) == len(model.source_files)


def test_duplicate_deliveries_and_changed_sources(spark, odd):
    folder, model = odd
    ing = model.ingest()
    groups = defaultdict(list)
    for sid, s in model.submissions.items():
        r = ing[sid]
        if r["counts_sha256"] and r["samples_sha256"]:
            groups[(s["dataset"], r["counts_sha256"], r["samples_sha256"])].append(s)
    expected = {
        k: (len(v), min(v, key=lambda s: (s["received_at"], s["submission_id"]))["submission_id"],
            len({s["pipeline_version"] for s in v}))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {(r.dataset, r.counts_sha256, r.samples_sha256): (r.deliveries, r.first_submission_id, r.versions)
           for r in jobs.duplicate_deliveries(spark, folder).collect()}
    assert got == expected

    published = {(p["dataset"], p["pipeline_version"], p["counts_sha256"], p["samples_sha256"])
                 for p in read(folder, "published_runs")}
    pending = {
        sid for sid, s in model.submissions.items()
        if (s["dataset"], s["pipeline_version"], ing[sid]["counts_sha256"], ing[sid]["samples_sha256"]) not in published
        or ing[sid]["counts_sha256"] is None or ing[sid]["samples_sha256"] is None
    }
    assert {r.submission_id for r in jobs.changed_sources(spark, folder).collect()} == pending


def test_scan_manifest(spark, odd):
    folder, _ = odd
    got = {r.run_id: r for r in jobs.scan_manifest(spark, folder).collect()}
    for m in read(folder, "run_manifests"):
        r = got[m["run_id"]]
        try:
            body = json.loads(m["body"])
            ok = isinstance(body, dict)
        except ValueError:
            ok = False
        assert r.readable == ok
        if ok:
            counts = (body.get("sources") or {}).get("counts") or {}
            samples = (body.get("sources") or {}).get("samples") or {}
            assert (r.dataset, r.counts_sha256, r.counts_bytes, r.samples_md5) == (
                body.get("dataset"), counts.get("sha256"), counts.get("output_bytes"), samples.get("md5"))
        else:
            assert r.dataset is None and r.counts_sha256 is None


def test_end_to_end(spark, odd, tmp_path):
    folder, model = odd
    ing = model.ingest()
    expected = {}
    for sid, s in model.submissions.items():
        if ing[sid]["status"] == "FAIL":
            expected[sid] = ("ingest", "FAIL", ing[sid]["failed_file"])
            continue
        v = model.validate(sid)
        if v is None or v["status"] == "FAIL":
            expected[sid] = ("validate", "FAIL", v["first_failure"] if v else "non_empty")
            continue
        if any(row[0] is None for row in model.samples(sid)):
            expected[sid] = ("load", "FAIL", "load")
            continue
        expected[sid] = ("report", "PASS", None)
    got = {r.submission_id: (r.last_stage, r.status, r.failure)
           for r in jobs.end_to_end_runs(spark, folder, str(tmp_path)).collect()}
    assert got == expected

    # The same state folder: nothing is left to do, and every submission names its origin.
    first = {}
    for sid, s in sorted(model.submissions.items(), key=lambda s: (s[1]["received_at"], s[0])):
        inputs = (ing[sid]["counts_sha256"], ing[sid]["samples_sha256"], s["pipeline_version"], s["max_metadata_null_fraction"])
        origin = first.setdefault(inputs, sid) if ing[sid]["status"] == "PASS" else None
        expected[sid] += (origin, origin not in (None, sid))
    curated = lambda: {f for f in (tmp_path / "curated").rglob("*.parquet")}
    before = curated()
    assert {r.submission_id: tuple(r)[1:] for r in jobs.resume_runs(spark, folder, str(tmp_path)).collect()} == expected
    assert curated() == before and any(e[4] for e in expected.values())


def test_outcomes_by_dataset(spark, odd):
    folder, model = odd
    ing, expected = model.ingest(), Counter()
    for sid, s in model.submissions.items():
        v = model.validate(sid) if ing[sid]["status"] == "PASS" else None
        if ing[sid]["status"] == "FAIL":
            last = ("ingest", "FAIL")
        elif v is None or v["status"] == "FAIL":
            last = ("validate", "FAIL")
        else:
            last = ("load", "FAIL") if any(row[0] is None for row in model.samples(sid)) else ("report", "PASS")
        expected[(s["dataset"], *last)] += 1
    assert {tuple(r)[:3]: r.submissions for r in jobs.submission_outcomes_by_dataset(spark, folder).collect()} == expected


def test_run_records_as_text(spark, odd):
    folder, model = odd
    ing = model.ingest()
    records = {(r.stage, r.submission_id): r.record for r in jobs.write_run_records(spark, folder).collect()}
    for text in records.values():
        assert list(json.loads(text)) == sorted(json.loads(text))
    read_all = lambda stage: {sid: json.loads(text) for (s, sid), text in records.items() if s == stage}
    for sid, record in read_all("ingest").items():
        assert {k: record[k] for k in ing[sid]} == ing[sid]  # nulls are written too
    assert read_all("ingest").keys() == ing.keys()
    curated = model.curated()
    sizes = {sid: (len(model.genes(sid)), len(model.samples(sid)), len(model.expression(sid))) for sid in curated}
    assert {sid: (r["gene_rows"], r["sample_rows"], r["expression_rows"]) for sid, r in read_all("transform").items()} == sizes
    loaded = {sid for sid in curated if all(row[0] is not None for row in model.samples(sid))}
    assert {sid for sid, r in read_all("load").items() if r["status"] == "PASS"} == loaded
    assert {sid: (r["check_count"], r["failed_count"], r["status"]) for sid, r in read_all("quality").items()} == {sid: (8, 0, "PASS") for sid in loaded}


def test_sql_over_the_warehouse(spark, odd):
    folder, model = odd
    expected = Counter()
    for sid in model.curated():
        if all(row[0] is not None for row in model.samples(sid)):
            groups, lengths = {s[1]: s[4] for s in model.samples(sid)}, dict(model.genes(sid))
            expected.update((model.submissions[sid]["dataset"], groups[sample]) for gene, sample, _, _ in model.expression(sid) if lengths[gene] >= 2000)
    sql = """SELECT r.dataset, s.group_name, COUNT(*) AS n FROM fact_expression f JOIN dim_sample s ON s.run_id = f.run_id AND s.sample_id = f.sample_id
             JOIN dim_gene g ON g.run_id = f.run_id AND g.gene_id = f.gene_id JOIN pipeline_run r ON r.run_id = f.run_id WHERE g.gene_length >= 2000 GROUP BY ALL"""
    assert {tuple(r)[:2]: r.n for r in jobs.warehouse_sql(spark, folder, sql).collect()} == expected
