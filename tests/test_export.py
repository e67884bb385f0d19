"""Exported runs against files put together in plain Python."""

import gzip
import hashlib
from collections import defaultdict
from glob import glob

from countvault import jobs
from tests.brute_force import read
from tests.test_expression_studies import Runs


def field(text):
    return '"' + text.replace('"', '""') + '"' if set(text) & set('\t"\r\n') else text


def test_files_of_every_run(spark, small_dir, workdir):
    lengths = {(r["run_no"], r["gene_id"]): r["gene_length"] for r in read(small_dir, "stored_genes")}
    samples, cells, libraries = defaultdict(dict), defaultdict(dict), defaultdict(list)
    for r in read(small_dir, "stored_samples"):
        samples[r["run_no"]][r["sample_id"]] = r
    for r in read(small_dir, "stored_expression"):
        cells[r["run_no"]][r["gene_id"], r["sample_id"]] = r["expression_value"]
        libraries[r["run_no"], r["sample_id"]].append(r["library_name"])
    found = {r.run_no: tuple(r)[1:] for r in jobs.export_runs(spark, small_dir, workdir).collect()}
    assert found.keys() == Runs(small_dir).runs.keys()
    for run, values in found.items():
        names, genes = sorted(samples[run]), sorted({g for g, _ in cells[run]})
        matrix = [["EntrezGeneID", "Length", *(field(min(libraries[run, s])) for s in names)]]
        matrix += [[str(g), str(lengths[run, g]), *(str(cells[run][g, s]) for s in names)] for g in genes]
        sheet = [["FileName", "SampleName", "CellType", "Status"]] + [[field(samples[run][s][c]) for c in ("file_name", "sample_id", "cell_type", "status")] for s in names]
        matrix, sheet = ("".join("\t".join(line) + "\n" for line in lines).encode() for lines in (matrix, sheet))
        assert values == (len(genes), len(names), len(matrix), hashlib.sha256(matrix).hexdigest(), len(sheet), hashlib.sha256(sheet).hexdigest())
        (packed,), (plain,) = glob(f"{workdir}/run_no={run}/matrix-*.gz"), glob(f"{workdir}/run_no={run}/sheet-*.tsv")
        assert gzip.open(packed).read() == matrix and open(plain, "rb").read() == sheet
