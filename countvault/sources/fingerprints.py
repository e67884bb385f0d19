"""Byte size, MD5 and SHA-256 of landed files, and checksum verification.

A file's bytes are its distinct lines in `line_no` order, each followed by a
newline, in UTF-8. MD5 and SHA-256 are sequential over the bytes, so a file is
hashed in one task, but never held whole: lines are hash-partitioned by file
and sorted within each partition, then an Arrow-batched `mapInPandas` feeds
them to incremental hashers batch by batch. Memory stays at one Arrow batch
whatever the file size, and a hot dataset spreads over its many file IDs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.sources.landing import Landing
from countvault.sources.text_files import by_file

DIGEST_SCHEMA = "file_id long, role string, bytes long, md5 string, sha256 string"


class _FileDigest:
    __slots__ = ("file_id", "role", "md5", "sha256", "size")

    def __init__(self, file_id: int, role: str):
        self.file_id = file_id
        self.role = role
        self.md5 = hashlib.md5()
        self.sha256 = hashlib.sha256()
        self.size = 0

    def update(self, lines: list[str]) -> None:
        if not lines:
            return
        data = ("\n".join(lines) + "\n").encode("utf-8")
        self.md5.update(data)
        self.sha256.update(data)
        self.size += len(data)

    def row(self) -> tuple:
        return (self.file_id, self.role, self.size, self.md5.hexdigest(), self.sha256.hexdigest())


def _digest_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the files of one partition; rows arrive sorted by (file_id, role, line_no)."""
    columns = ["file_id", "role", "bytes", "md5", "sha256"]
    current: _FileDigest | None = None
    last_line_no = None
    for batch in batches:
        if batch.empty:
            continue
        fid = batch["file_id"].to_numpy()
        role = batch["role"].to_numpy(dtype=object)
        line_no = batch["line_no"].to_numpy()
        lines = batch["line"].to_numpy(dtype=object)
        prev_fid, prev_role, prev_no = np.roll(fid, 1), np.roll(role, 1), np.roll(line_no, 1)
        same_file = (fid == prev_fid) & (role == prev_role)
        if current is None:
            same_file[0] = False
        else:
            same_file[0] = fid[0] == current.file_id and role[0] == current.role
            prev_no[0] = last_line_no if last_line_no is not None else -1
        # Identical (file_id, line_no) copies sort together; keep the first.
        keep = ~(same_file & (line_no == prev_no))
        starts = np.flatnonzero(~same_file).tolist() + [len(batch)]
        if starts[0] != 0:
            starts.insert(0, 0)
        done = []
        for s, e in zip(starts[:-1], starts[1:]):
            if not (s == 0 and same_file[0]):
                if current is not None:
                    done.append(current.row())
                current = _FileDigest(int(fid[s]), role[s])
            current.update(lines[s:e][keep[s:e]].tolist())
        last_line_no = int(line_no[-1])
        if done:
            yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=columns)


def file_digests(lines_by_role: DataFrame) -> DataFrame:
    """file_id, role, bytes, md5, sha256 for every file that has lines.

    `lines_by_role` holds file_id, role, line_no and line.
    """
    ordered = by_file(lines_by_role.select("file_id", "role", "line_no", "line")).sortWithinPartitions("file_id", "role", "line_no")
    return ordered.mapInPandas(_digest_partition, schema=DIGEST_SCHEMA)


def landed_lines(count_lines: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Both line tables with the role of the file they belong to."""
    return count_lines.select("file_id", F.lit("counts").alias("role"), "line_no", "line").unionByName(
        sheet_lines.select("file_id", F.lit("samples").alias("role"), "line_no", "line")
    )


@dataclass
class DigestLog:
    """Digests kept under `path`, so that a file that arrived intact is hashed once.

    A file that differs from its published checksum may still be landing, so it is
    hashed again each time; the latest digest counts.
    """

    landing: Landing
    path: str

    def digests(self) -> DataFrame:
        """file_id, role, bytes, md5, sha256: the latest digest of every hashed file."""
        spark = self.landing.count_lines.sparkSession
        schema = f"{DIGEST_SCHEMA}, hashed_at timestamp"
        try:
            log = spark.read.schema(schema).parquet(self.path)
        except AnalysisException:  # nothing hashed yet
            log = spark.createDataFrame([], schema)
        latest = F.max(F.struct("hashed_at", "bytes", "md5", "sha256")).alias("latest")
        return log.groupBy("file_id", "role").agg(latest).select(
            "file_id", "role", "latest.bytes", "latest.md5", "latest.sha256"
        )

    def update(self, submissions: DataFrame) -> DataFrame:
        """Hash the submissions' files not yet known to be intact; return all digests."""
        return self.update_files(submissions.select(F.explode(F.array("counts_file_id", "samples_file_id")).alias("file_id")))

    def update_files(self, wanted: DataFrame) -> DataFrame:
        """The same for files given by file_id."""
        published = self.landing.source_files.select("file_id", "role", F.lower("expected_md5").alias("md5"))
        intact = self.digests().join(published, ["file_id", "role", "md5"], "left_semi")
        new = wanted.select("file_id").distinct().join(intact, "file_id", "left_anti")
        if not new.isEmpty():
            lines = landed_lines(self.landing.count_lines, self.landing.sheet_lines).join(new, "file_id", "left_semi")
            hashed = file_digests(lines).withColumn("hashed_at", F.current_timestamp())
            hashed.write.mode("append").parquet(self.path)
        return self.digests()


def file_fingerprints(source_files: DataFrame, digests: DataFrame) -> DataFrame:
    """One row per delivered file: present, bytes, md5, sha256 (null when absent)."""
    files = source_files.select("file_id", "role")
    return files.join(digests, ["file_id", "role"], "left").select(
        "file_id",
        "role",
        F.col("md5").isNotNull().alias("present"),
        "bytes",
        "md5",
        "sha256",
    )


def verify_checksums(source_files: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Observed against published MD5 per file: MATCH, MISMATCH or ABSENT; case never matters."""
    expected = F.lower("expected_md5")
    observed = F.lower("md5")
    return source_files.select("file_id", "submission_id", "role", "expected_md5").join(
        fingerprints.select("file_id", "role", "md5", "present"), ["file_id", "role"], "left"
    ).select(
        "file_id",
        "submission_id",
        "role",
        expected.alias("expected_md5"),
        observed.alias("observed_md5"),
        F.when(~F.coalesce(F.col("present"), F.lit(False)), F.lit("ABSENT"))
        .when(expected.isNull() | (expected != observed), F.lit("MISMATCH"))
        .otherwise(F.lit("MATCH"))
        .alias("result"),
    )


# The same result in plain SQL over the landing tables (DuckDB dialect), used to test
# file_fingerprints: whole files rebuilt with an ordered string_agg and hashed.
FILE_FINGERPRINTS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_id, 'counts' AS role, line_no, line FROM count_lines
  UNION ALL
  SELECT DISTINCT file_id, 'samples' AS role, line_no, line FROM sheet_lines
), files AS (
  SELECT file_id, role, string_agg(line || chr(10), '' ORDER BY line_no) AS content
  FROM lines GROUP BY file_id, role
)
SELECT s.file_id, s.role, f.content IS NOT NULL AS present,
       CAST(strlen(f.content) AS BIGINT) AS bytes, md5(f.content) AS md5, sha256(f.content) AS sha256
FROM (SELECT DISTINCT file_id, role FROM source_files) s
LEFT JOIN files f ON f.file_id = s.file_id AND f.role = s.role
"""


# verify_checksums in plain SQL over the landing tables (DuckDB dialect), used in tests.
VERIFY_CHECKSUMS_SQL = f"""
WITH fp AS ({FILE_FINGERPRINTS_SQL})
SELECT s.file_id, s.submission_id, s.role, lower(s.expected_md5) AS expected_md5, fp.md5 AS observed_md5,
       CASE WHEN NOT fp.present THEN 'ABSENT'
            WHEN s.expected_md5 IS NULL OR lower(s.expected_md5) <> fp.md5 THEN 'MISMATCH'
            ELSE 'MATCH' END AS result
FROM (SELECT DISTINCT file_id, submission_id, role, expected_md5 FROM source_files) s
JOIN fp ON fp.file_id = s.file_id AND fp.role = s.role
"""
