"""Stored runs written back as count matrices and sample sheets."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countvault.operators.expression_studies import complete_runs

FILE_SCHEMA = "run_no long, kind string, lines long, bytes long, sha256 string, path string"


def _field(c: Column | str) -> Column:
    """A text field, in double quotes if it holds a tab, a double quote or a line end."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike('[\\t"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def run_lines(genes: DataFrame, samples: DataFrame, expression: DataFrame) -> DataFrame:
    """run_no, kind ('matrix' or 'sheet'), line and its sort keys, for every complete run with counts."""
    runs = complete_runs(genes, samples, expression)
    facts = expression.join(runs, "run_no", "left_semi")
    values = lambda column: F.transform(F.array_sort(F.collect_list(F.struct("sample_id", column))), lambda s: s[column])
    row = lambda kind, header, line, gene=F.lit(None).cast("long"), sample=F.lit(None).cast("string"): (
        "run_no", F.lit(kind).alias("kind"), F.lit(not header).alias("data"), gene.alias("gene"), sample.alias("sample"), line.alias("line"))

    libraries = facts.groupBy("run_no", "sample_id").agg(_field(F.min("library_name")).alias("library"))
    header = libraries.groupBy("run_no").agg(values("library").alias("names"))
    counts = facts.groupBy("run_no", "gene_id").agg(values("expression_value").alias("counts")).join(genes, ["run_no", "gene_id"])
    fields = [_field(c) for c in ("file_name", "sample_id", "cell_type", "status")]
    parts = [
        header.select(*row("matrix", True, F.concat_ws("\t", F.lit("EntrezGeneID"), F.lit("Length"), "names"))),
        counts.select(*row("matrix", False, F.concat_ws("\t", F.col("gene_id").cast("string"), F.col("gene_length").cast("string"), F.col("counts").cast("array<string>")), F.col("gene_id"))),
        header.select(*row("sheet", True, F.lit("FileName\tSampleName\tCellType\tStatus"))),
        samples.join(header, "run_no", "left_semi").select(*row("sheet", False, F.concat_ws("\t", *fields), sample=F.col("sample_id"))),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def write_run_files(lines: DataFrame, folder: str) -> DataFrame:
    """One gzip matrix and one plain sheet per run under `folder`, written line by line; returns what each file holds.

    A task that is repeated writes files of its own; those returned are the ones that count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa.fs.FileSystem.from_uri(folder)
        attempt, current, rows, out = TaskContext.get().taskAttemptId(), None, [], None
        for batch in batches:
            for run, kind, line in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (run, kind) != current:
                    rows += [out.close()] if out else []
                    current = run, kind
                    fs.create_dir(f"{root}/run_no={run}", recursive=True)
                    out = _RunFile(fs, run, kind, f"{root}/run_no={run}/{kind}-{attempt}.tsv{'.gz' if kind == 'matrix' else ''}")
                out.add(line)
        rows += [out.close()] if out else []
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("run_no", pa.int64()), ("kind", pa.string()), ("lines", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()), ("path", pa.string())]))

    ordered = lines.repartition("run_no", "kind").sortWithinPartitions("run_no", "kind", "data", "gene", "sample")
    return ordered.select("run_no", "kind", "line").mapInArrow(write, FILE_SCHEMA)


class _RunFile:
    def __init__(self, fs: pa.fs.FileSystem, run: int, kind: str, path: str):
        self.about = {"run_no": run, "kind": kind, "lines": -1, "bytes": 0, "path": path}  # the header is no line of data
        self.stream, self.digest = fs.open_output_stream(path, compression=None), hashlib.sha256()
        self.packer = zlib.compressobj(wbits=31) if kind == "matrix" else None

    def add(self, line: str) -> None:
        data = f"{line}\n".encode()
        self.digest.update(data)
        self.about["lines"] += 1
        self.about["bytes"] += len(data)
        self.stream.write(self.packer.compress(data) if self.packer else data)

    def close(self) -> dict:
        if self.packer:
            self.stream.write(self.packer.flush())
        self.stream.close()
        return self.about | {"sha256": self.digest.hexdigest()}
