"""Raw fields, run records, warehouse sizes and group means against the plain-Python model."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

from countvault import jobs
from countvault.operators.validation import failure_counts
from countvault.plans.stages import Stages
from countvault.sources.fingerprints import _digest_partition
from countvault.sources.landing import Landing
from tests.brute_force import Model, header_of, values_of
from tests.conftest import data_root

LOADED_AT = dt.datetime(2026, 6, 1, 12, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


@pytest.fixture(scope="module")
def stages(spark, folder):
    return Stages(Landing.read(spark, folder), loaded_at=LOADED_AT).warm("loaded")


@pytest.fixture(scope="module")
def loaded(model):
    return [sid for sid in model.curated() if all(s[0] is not None for s in model.samples(sid))]


def test_every_field_of_every_matrix(spark, folder, model):
    expected = Counter()
    for file_id, lines in model.lines["counts"].items():
        if (model.source_files.get(file_id) or {}).get("role") != "counts":
            continue
        header = header_of(lines[0]) if 0 in lines else []
        for line_no, line in lines.items():
            if line_no >= 1:
                for i, value in enumerate(values_of(line)):
                    expected[(file_id, line_no, i + 1, header[i] if i < len(header) else None, value)] += 1
    got = Counter((r.file_id, r.line_no, r.position, r.column_name, r.value)
                  for r in jobs.scan_matrix(spark, folder).collect())
    assert got == expected


def test_unpivoted_matrices(spark, folder, model):
    expected = Counter()
    for sid, s in model.submissions.items():
        lines = model.lines["counts"].get(s["counts_file_id"], {})
        libraries = header_of(lines[0])[2:] if 0 in lines else []
        for line_no, line in lines.items():
            if line_no >= 1:
                fields = values_of(line)
                for i, library in enumerate(libraries, start=2):
                    expected[(sid, line_no, fields[0], library, fields[i] if i < len(fields) else None)] += 1
    got = Counter(tuple(r) for r in jobs.unpivot_matrix(spark, folder).select(
        "submission_id", "line_no", "gene_field", "library_name", "value").collect())
    assert got == expected


def test_run_records(stages, model):
    ingest = model.ingest()
    rows = stages.run_records.collect()
    got = {r.submission_id: (r.dataset, r.pipeline_version, r.counts_sha256, r.samples_sha256) for r in rows}
    assert got == {
        sid: (model.submissions[sid]["dataset"], model.submissions[sid]["pipeline_version"],
              ingest[sid]["counts_sha256"], ingest[sid]["samples_sha256"])
        for sid in model.curated()
    }
    assert len({r.run_id for r in rows}) == len(rows)
    assert {r.loaded_at.timestamp() for r in rows} == {LOADED_AT.timestamp()}


def test_failures_by_rule(stages, model):
    failed = defaultdict(list)
    for sid in model.submissions:
        found = model.validate(sid)
        if found and found["status"] == "FAIL":
            failed[found["first_failure"]].append(sid)
    got = {r.first_failure: (r.submissions, r.example_submission_id) for r in failure_counts(stages.validated).collect()}
    assert got == {rule: (len(sids), min(sids)) for rule, sids in failed.items()}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_digests_do_not_depend_on_batch_boundaries(size):
    # Made-up files: one line repeated at the same number, an empty line, text beyond ASCII.
    files = {(1, "counts"): ["a", "b", "c"], (1, "samples"): ["", "é"], (2, "counts"): ["a"]}
    rows = [(f, role, n, line) for (f, role), lines in files.items() for n, line in enumerate(lines)]
    rows.insert(1, rows[0])
    table = pd.DataFrame(rows, columns=["file_id", "role", "line_no", "line"])
    batches = (table.iloc[i:i + size].reset_index(drop=True) for i in range(0, len(table), size))
    got = {(r.file_id, r.role): (r.bytes, r.md5) for out in _digest_partition(batches) for r in out.itertuples()}
    content = {key: "".join(line + "\n" for line in lines).encode() for key, lines in files.items()}
    assert got == {key: (len(b), hashlib.md5(b).hexdigest()) for key, b in content.items()}
