"""Landed text files: count matrices and sample sheets stored one row per line.

A file's content is its distinct lines in `line_no` order. Lines are
hash-partitioned by `file_id`; de-duplication, per-file aggregates and the join
of data lines to their header all reuse that partitioning. A single file is bounded (at most a
few tens of thousands of lines), while a dataset delivered many times spreads
over many file IDs, so the file is a safe unit of co-location.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countvault.functions import numbers as num
from countvault.functions import text as tx
from countvault.session import spread

REQUIRED_SHEET_COLUMNS = ("CellType", "FileName", "SampleName", "Status")


def by_file(lines: DataFrame) -> DataFrame:
    """Rows dealt by file over all shuffle partitions."""
    return spread(lines, "file_id")


def distinct_lines(lines: DataFrame, deal=lambda df: df.repartition("file_id")) -> DataFrame:
    """One row per (file_id, line_no), with the rows of a file in one partition."""
    # Rows equal in (file_id, line_no) are identical copies, so a distinct over the three
    # columns is a key-only hash aggregate (no sort, no first()).
    return deal(lines.select("file_id", "line_no", "line")).distinct()


class TextFiles:
    """Parsed view of one line table: headers (line 0) and data lines (line_no >= 1).

    `keep` may store the headers, one row per file, and return them read back, so
    that the many steps that need them do not each search the line table.
    """

    def __init__(self, lines: DataFrame, *, sheet: bool = False,
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df):
        self._raw = lines
        self._sheet = sheet
        self._keep = keep

    @cached_property
    def lines(self) -> DataFrame:
        return distinct_lines(self._raw)

    @cached_property
    def headers(self) -> DataFrame:
        """file_id, header: the header names of every file that has a line 0."""
        return self._keep(self.lines.where(F.col("line_no") == 0).select(
            "file_id", tx.header_fields("line").alias("header")
        ))

    @cached_property
    def data(self) -> DataFrame:
        """file_id, line_no, fields: data lines split on tab, missing tokens as nulls."""
        parse = tx.sheet_value_fields if self._sheet else tx.value_fields
        return self.lines.where(F.col("line_no") >= 1).select(
            "file_id", "line_no", parse("line").alias("fields")
        )

    def fields(self) -> DataFrame:
        """file_id, position, field: every field of every data line of a matrix as written."""
        return distinct_lines(self._raw.where(F.col("line_no") >= 1), by_file).select(
            "file_id", F.posexplode(tx.split_fields("line")).alias("pos0", "field")
        ).select("file_id", (F.col("pos0") + 1).cast("int").alias("position"), "field")

    @cached_property
    def files(self) -> DataFrame:
        """file_id, data_lines, header for every file with at least one line."""
        counts = self.lines.groupBy("file_id").agg(
            F.count_if(F.col("line_no") >= 1).alias("data_lines")
        )
        return counts.join(self.headers, "file_id", "left").select(
            "file_id",
            "data_lines",
            F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
        )

    @cached_property
    def data_with_header(self) -> DataFrame:
        """Data lines with their file's header array; both sides share the file partitioning."""
        return self.data.join(self.headers, "file_id", "left").select(
            "file_id",
            "line_no",
            "fields",
            F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
        )

    # -- count matrices -------------------------------------------------------------

    @cached_property
    def header_columns(self) -> DataFrame:
        """file_id, position, column_name: one row per header field."""
        return self.headers.select(
            "file_id", F.posexplode("header").alias("pos0", "column_name")
        ).select("file_id", (F.col("pos0") + 1).cast("int").alias("position"), "column_name")

    @cached_property
    def library_columns(self) -> DataFrame:
        """file_id, position, library_name, sample_id for header fields 3 onward."""
        return self.header_columns.where(F.col("position") >= 3).select(
            "file_id",
            "position",
            F.col("column_name").alias("library_name"),
            tx.library_to_sample_id(F.col("column_name")).alias("sample_id"),
        )

    def cells(self) -> DataFrame:
        """file_id, line_no, position, column_name, value: every field of every data line."""
        return self.data_with_header.select(
            "file_id", "line_no", "header", F.posexplode("fields").alias("pos0", "value")
        ).select(
            "file_id",
            "line_no",
            (F.col("pos0") + 1).cast("int").alias("position"),
            F.try_element_at("header", (F.col("pos0") + 1).cast("int")).alias("column_name"),
            "value",
        )

    def _data_lines_of(self, files: DataFrame) -> DataFrame:
        """The data lines of some files as landed, copies included; other files' lines are dropped before any shuffle."""
        return self._raw.where(F.col("line_no") >= 1).join(F.broadcast(files.select("file_id")), "file_id", "left_semi")

    def gene_rows(self, files: DataFrame) -> DataFrame:
        """file_id, gene_id, gene_length of every distinct data line of some matrices.

        Only these two values and a hash of the line, which tells its copies, are shuffled.
        """
        fields = F.split(tx.drop_trailing_cr("line"), "\t", 3)
        whole = lambda i: num.whole_value(tx.null_if_missing(F.get(fields, F.lit(i))))
        return self._data_lines_of(files).select(
            "file_id", "line_no", F.xxhash64("line").alias("content"), whole(0).alias("gene_id"), whole(1).alias("gene_length")
        ).repartition("file_id").distinct().select("file_id", "gene_id", "gene_length")

    def library_cells(self, files: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """One row per data line and header position 3 onward, for each row of `files`
        (file_id and `keys`); a field missing from a short line is null, fields past the
        header are dropped.

        What belongs to the file or the line (sample IDs, the gene) is worked out before
        the line is taken apart, so that a cell's row carries only its own values.
        """
        names = F.slice("header", 3, F.greatest(F.size("header") - 2, F.lit(0)))
        named = self.headers.where(F.size("header") >= 3).join(files, "file_id").select(
            "file_id", *keys, names.alias("library_name"), F.transform(names, tx.library_to_sample_id).alias("sample_id"))
        gene = tx.null_if_missing(F.get("raw", F.lit(0)))
        values = F.slice("raw", F.lit(3), F.size("library_name")).alias("value")
        # A line is split after the join, which may have to sort: whole lines take much less memory.
        return (
            distinct_lines(self._data_lines_of(files), by_file).join(named, "file_id")
            .select(*keys, "line_no", "library_name", "sample_id", tx.split_fields("line").alias("raw"))
            .select(*keys, "line_no", gene.alias("gene_field"), num.whole_value(gene).alias("gene_id"), "library_name", "sample_id", values)
            .select(*keys, "line_no", "gene_field", "gene_id", F.inline(F.arrays_zip("library_name", "sample_id", "value")))
            .withColumn("value", tx.null_if_missing(F.col("value")))
        )

    # -- sample sheets --------------------------------------------------------------

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """file_id, line_no and the four required columns, taken by header name."""

        def by_name(name: str):
            pos = F.array_position("header", name)
            return F.when(pos > 0, F.try_element_at("fields", pos.cast("int"))).alias(name)

        return self.data_with_header.select(
            "file_id", "line_no", *[by_name(n) for n in ("FileName", "SampleName", "CellType", "Status")]
        )

    @cached_property
    def sheet_missing_columns(self) -> DataFrame:
        """file_id, missing_columns: required names absent from the header, sorted."""
        required = F.array(*[F.lit(c) for c in REQUIRED_SHEET_COLUMNS])
        return self.files.select(
            "file_id",
            F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        )


# library_to_sample_id in plain SQL over the landing tables (DuckDB dialect), used in tests.
LIBRARY_TO_SAMPLE_ID_SQL = r"""
WITH headers AS (
  SELECT DISTINCT l.file_id,
         string_split(regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), ''), chr(9)) AS names
  FROM count_lines l JOIN (SELECT DISTINCT file_id FROM source_files WHERE role = 'counts') f USING (file_id)
  WHERE l.line_no = 0
), names AS (
  SELECT unnest(names[3:]) AS raw FROM headers
), unquoted AS (
  SELECT CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
              THEN replace(raw[2:length(raw) - 1], '""', '"') ELSE raw END AS library_name
  FROM names
)
SELECT DISTINCT library_name, replace(split_part(library_name, '_', 1), '-', '.') AS sample_id FROM unquoted
"""
