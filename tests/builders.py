"""Landing tables built from small in-memory text files, for tests.

Every matrix, sheet and identifier built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession

from countvault.schemas import LANDING
from countvault.sources.landing import Landing

BASE_MATRIX = (
    "EntrezGeneID\tLength\tTQ7-A_lane1\tTQ7-B_lane4\n"
    "5501\t2310\t12\t0\n"
    "5777\t640\t3\t9\n"
    "90210\t1875\t0\t5\n"
)
BASE_SHEET = (
    "FileName\tSampleName\tCellType\tStatus\n"
    "a.bam\tTQ7.A\tstromal\ttreated\n"
    "b.bam\tTQ7.B\timmune\tcontrol\n"
)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def lines_of(text: str) -> list[str]:
    parts = text.split("\n")
    return parts[:-1] if parts and parts[-1] == "" else parts


def md5_of(text: str) -> str:
    return hashlib.md5("".join(line + "\n" for line in lines_of(text)).encode()).hexdigest()


def make_landing(spark: SparkSession, cases: list[dict]) -> Landing:
    """cases: dicts with submission_id and optional matrix, sheet, threshold, dataset,
    version, counts_md5, samples_md5, received_at, retrieved_at."""
    subs, files, counts, sheets = [], [], [], []
    for i, c in enumerate(cases):
        sid = c["submission_id"]
        matrix = c.get("matrix", BASE_MATRIX)
        sheet = c.get("sheet", BASE_SHEET)
        cfid, sfid = sid * 10 + 1, sid * 10 + 2
        dataset = c.get("dataset", f"QXD{sid:06d}")
        received = c.get("received_at", T0 + dt.timedelta(hours=i))
        subs.append((sid, dataset, c.get("version", "0.1.0"), cfid, sfid, float(c.get("threshold", 0.0)),
                     c.get("retrieved_at", received - dt.timedelta(hours=1)), received))
        files.append((cfid, sid, dataset, "counts", f"{dataset}_counts.txt", f"https://example.org/{dataset}/c.gz",
                      "gzip", c.get("counts_md5", md5_of(matrix) if matrix is not None else None), received))
        files.append((sfid, sid, dataset, "samples", f"{dataset}_samples.tsv", f"https://example.org/{dataset}/s",
                      "plain", c.get("samples_md5", md5_of(sheet) if sheet is not None else None), received))
        if matrix is not None:
            counts += [(cfid, dataset, n, line) for n, line in enumerate(lines_of(matrix))]
        if sheet is not None:
            sheets += [(sfid, dataset, n, line) for n, line in enumerate(lines_of(sheet))]
    frames = {
        "submissions": spark.createDataFrame(subs, LANDING["submissions"]),
        "source_files": spark.createDataFrame(files, LANDING["source_files"]),
        "count_lines": spark.createDataFrame(counts, LANDING["count_lines"]),
        "sheet_lines": spark.createDataFrame(sheets, LANDING["sheet_lines"]),
        "published_runs": spark.createDataFrame([], LANDING["published_runs"]),
        "run_manifests": spark.createDataFrame([], LANDING["run_manifests"]),
        "check_queries": spark.createDataFrame([], LANDING["check_queries"]),
    }
    return Landing(frames)


def replace_cell(text: str, row: int, col: int, value: str) -> str:
    rows = [line.split("\t") for line in lines_of(text)]
    rows[row][col] = value
    return "".join("\t".join(r) + "\n" for r in rows)


def drop_column(text: str, col: int) -> str:
    rows = [line.split("\t") for line in lines_of(text)]
    return "".join("\t".join(r[:col] + r[col + 1:]) + "\n" for r in rows)
