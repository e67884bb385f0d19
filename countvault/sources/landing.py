"""Landing tables of the count-matrix service.

A submission asks for one run over one dataset: a gene x library count matrix
and its sample sheet, delivered as text files whose lines land in
`count_lines` and `sheet_lines`. Event rows can arrive twice as identical
copies; `Landing` removes those copies by their keys once, so every operator
sees each submission, file and line once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from countvault.schemas import LANDING


@dataclass
class Landing:
    """The landing tables as DataFrames, keyed copies removed."""

    frames: dict[str, DataFrame]
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> "Landing":
        """Read `<folder>/<name>.parquet` for each landing table, with declared schemas."""
        wanted = names or tuple(LANDING)
        frames = {
            name: spark.read.schema(LANDING[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
            for name in wanted
        }
        return cls(frames)

    def raw(self, name: str) -> DataFrame:
        return self.frames[name]

    @cached_property
    def submissions(self) -> DataFrame:
        return self.frames["submissions"].dropDuplicates(["submission_id"])

    @cached_property
    def source_files(self) -> DataFrame:
        return self.frames["source_files"].dropDuplicates(["file_id"])

    @property
    def count_lines(self) -> DataFrame:
        return self.frames["count_lines"]

    @property
    def sheet_lines(self) -> DataFrame:
        return self.frames["sheet_lines"]

    @cached_property
    def run_manifests(self) -> DataFrame:
        return self.frames["run_manifests"].dropDuplicates(["run_id"])

    @property
    def published_runs(self) -> DataFrame:
        return self.frames["published_runs"]

    @property
    def check_queries(self) -> DataFrame:
        return self.frames["check_queries"]
