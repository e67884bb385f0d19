"""Raw validation of a count matrix against its sample sheet.

Each rule is data: one check row per submission (or per library column), never
an exception. All rules over the matrix are answered by one aggregate over the
cells of its data lines, one row per file and column: identifiers are column 1,
lengths column 2, counts the rest. It is stored, as are the headers, so the line
table is read once for each of the two, whatever the number of rules.

Rule order (first failure decides):
 0 row_width, 1 leading_columns, 2 required_columns, 3 non_empty,
 4 id_present, 5 id_unique, 6 length_present, 7 length_positive,
 8 has_libraries, 9 library_ids_unique, 10 sheet_ids_unique, 11 samples_match,
 12 counts_present, 13 counts_non_negative, 14 counts_integral (library by
 library: the earliest failing library column decides, then the lower rule),
 15 metadata_null_fraction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countvault.functions import numbers as num
from countvault.functions import text as tx
from countvault.sources.text_files import TextFiles

RULES = (
    "row_width",
    "leading_columns",
    "required_columns",
    "non_empty",
    "id_present",
    "id_unique",
    "length_present",
    "length_positive",
    "has_libraries",
    "library_ids_unique",
    "sheet_ids_unique",
    "samples_match",
    "counts_present",
    "counts_non_negative",
    "counts_integral",
    "metadata_null_fraction",
)
LIBRARY_RULES = ("counts_present", "counts_non_negative", "counts_integral")


def pass_fail(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _check(key: str, name: str, checked: Column, failed: Column) -> list[Column]:
    return [
        F.col(key),
        F.lit(name).alias("check_name"),
        checked.cast("long").alias("records_checked"),
        failed.cast("long").alias("records_failed"),
        pass_fail(failed).alias("status"),
    ]


class MatrixChecks:
    """Per-file facts about count matrices, from which the matrix rules are read."""

    def __init__(self, matrix: TextFiles, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df):
        self.matrix = matrix
        self.keep = keep

    @cached_property
    def cell_stats(self) -> DataFrame:
        """Per file and column of its data lines: cells, and how many are present, whole,
        negative, not whole or not positive; for column 1 also the distinct whole values."""
        cells = self.matrix.fields().withColumn("whole", num.whole_value(F.col("field")))
        field, whole = F.col("field"), F.col("whole")
        # No missing-value token is a number, so only other fields are looked up among them.
        present = whole.isNotNull() | ~tx.is_missing(field)
        return cells.groupBy("file_id", "position").agg(
            F.count("*").alias("cells"),
            F.count_if(present).alias("present"),
            F.count("whole").alias("whole"),
            F.count_distinct(F.when(F.col("position") == 1, whole)).alias("distinct_ids"),
            F.count_if(whole <= 0).alias("not_positive"),
            F.count_if(num.is_negative_number(field)).alias("negative"),
            F.count_if(whole.isNull() & present).alias("not_whole"),
        )

    @cached_property
    def columns(self) -> DataFrame:
        """`cell_stats`, stored."""
        return self.keep(self.cell_stats, "matrix_columns")

    @cached_property
    def line_stats(self) -> DataFrame:
        """Per file with data lines: their number, widest line, identifier and length outcomes."""

        def of_column(position: int, stat: str) -> Column:
            return F.coalesce(F.max(F.when(F.col("position") == position, F.col(stat))), F.lit(0))

        # Every line has a first field, but maybe no second.
        lines = of_column(1, "cells")
        return self.columns.groupBy("file_id").agg(
            lines.alias("data_lines"),
            F.max("position").alias("max_width"),
            of_column(1, "whole").alias("id_whole"),
            (lines - of_column(1, "whole")).alias("id_failed"),
            (of_column(1, "whole") - of_column(1, "distinct_ids")).alias("id_repeats"),
            (lines - of_column(2, "whole")).alias("length_failed"),
            of_column(2, "not_positive").alias("length_nonpositive"),
        )

    @cached_property
    def files(self) -> DataFrame:
        """One row per counts file with lines: header facts joined to line facts."""
        header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
        libs = F.slice(header, 3, F.greatest(F.size(header) - 2, F.lit(0)))
        sample_ids = F.transform(libs, tx.library_to_sample_id)
        facts = [F.coalesce(c, F.lit(0)).alias(c) for c in self.line_stats.columns if c != "file_id"]
        return self.matrix.headers.join(self.line_stats, "file_id", "full").select(
            "file_id",
            *facts,
            F.size(header).alias("header_width"),
            (F.coalesce(F.try_element_at(header, F.lit(1)) == "EntrezGeneID", F.lit(False))
             & F.coalesce(F.try_element_at(header, F.lit(2)) == "Length", F.lit(False))).alias("leading_ok"),
            F.size(libs).alias("library_count"),
            (F.size(libs) - F.size(F.array_distinct(sample_ids))).alias("library_id_repeats"),
        )

    @cached_property
    def library_checks(self) -> DataFrame:
        """file_id, position, library_name, records_checked and the three failure counts."""
        lines = self.line_stats.select("file_id", "data_lines")
        data_lines = F.coalesce("data_lines", F.lit(0))
        return (
            self.matrix.library_columns.join(self.columns, ["file_id", "position"], "left")
            .join(lines, "file_id", "left")
            .select(
                "file_id",
                "position",
                "library_name",
                data_lines.alias("records_checked"),
                (data_lines - F.coalesce("present", F.lit(0))).alias("present_failed"),
                F.coalesce("negative", F.lit(0)).alias("negative_failed"),
                F.coalesce("not_whole", F.lit(0)).alias("integral_failed"),
            )
        )

    @cached_property
    def library_summary(self) -> DataFrame:
        """Per file, for each count rule: failing columns and the first failing position."""
        out = []
        for rule, col in zip(LIBRARY_RULES, ("present_failed", "negative_failed", "integral_failed")):
            failing = F.col(col) > 0
            out.append(F.count_if(failing).alias(f"{rule}_columns"))
            out.append(F.min(F.when(failing, F.col("position"))).alias(f"{rule}_first"))
        return self.library_checks.groupBy("file_id").agg(*out)


class SheetChecks:
    """Per-file facts about sample sheets."""

    def __init__(self, sheet: TextFiles):
        self.sheet = sheet

    @cached_property
    def keyed_rows(self) -> DataFrame:
        """Sheet rows with their sample key: stripped SampleName, a null read as 'nan'."""
        return self.sheet.sheet_rows.withColumn("sample_key", tx.text_or_nan(tx.strip(F.col("SampleName"))))

    @cached_property
    def files(self) -> DataFrame:
        rows = self.keyed_rows.groupBy("file_id").agg(
            F.count("*").alias("rows"),
            F.count_distinct("sample_key").alias("distinct_keys"),
            sum(F.count_if(F.col(c).isNull()) for c in ("FileName", "SampleName", "CellType", "Status")).alias("null_cells"),
        )
        return self.sheet.sheet_missing_columns.join(self.sheet.files.select("file_id", "data_lines"), "file_id").join(
            rows, "file_id", "left"
        ).select(
            "file_id",
            "missing_columns",
            F.col("data_lines").alias("sheet_rows"),
            (F.col("data_lines") - F.coalesce("distinct_keys", F.lit(0))).alias("sheet_id_repeats"),
            F.coalesce("null_cells", F.lit(0)).alias("null_cells"),
        )


class SubmissionValidation:
    """Every raw rule for every submission, keyed by submission_id."""

    def __init__(self, submissions: DataFrame, matrix: TextFiles, sheet: TextFiles,
                 keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df):
        self.keep = keep  # stores a result under a name and returns it read back
        self.submissions = submissions.select(
            "submission_id", "counts_file_id", "samples_file_id",
            F.col("max_metadata_null_fraction").alias("threshold"),
        )
        self.matrix_checks = MatrixChecks(matrix, keep)
        self.sheet_checks = SheetChecks(sheet)
        self.matrix = matrix
        self.sheet = sheet

    # -- per-rule check rows -----------------------------------------------------------

    @cached_property
    def matrix_files(self) -> DataFrame:
        """Submissions whose counts file has lines, with the file's facts."""
        return self.submissions.join(
            self.matrix_checks.files.withColumnRenamed("file_id", "counts_file_id"), "counts_file_id"
        )

    @cached_property
    def sheet_files(self) -> DataFrame:
        """Submissions whose samples file has lines, with the sheet's facts."""
        return self.submissions.join(
            self.sheet_checks.files.withColumnRenamed("file_id", "samples_file_id"), "samples_file_id"
        )

    def leading_columns(self) -> DataFrame:
        f = self.matrix_files
        return f.select(*_check("submission_id", "leading_columns", F.lit(1), F.when(F.col("leading_ok"), 0).otherwise(1)))

    def id_present(self) -> DataFrame:
        return self.matrix_files.select(*_check("submission_id", "id_present", F.col("data_lines"), F.col("id_failed")))

    def id_unique(self) -> DataFrame:
        return self.matrix_files.select(*_check("submission_id", "id_unique", F.col("id_whole"), F.col("id_repeats")))

    def length_present(self) -> DataFrame:
        return self.matrix_files.select(*_check("submission_id", "length_present", F.col("data_lines"), F.col("length_failed")))

    def length_positive(self) -> DataFrame:
        return self.matrix_files.select(
            *_check("submission_id", "length_positive", F.col("data_lines"), F.col("length_nonpositive"))
        )

    def has_libraries(self) -> DataFrame:
        return self.matrix_files.select(
            *_check("submission_id", "has_libraries", F.lit(1), F.when(F.col("header_width") < 3, 1).otherwise(0))
        )

    def library_ids_unique(self) -> DataFrame:
        return self.matrix_files.select(
            *_check("submission_id", "library_ids_unique", F.col("library_count"), F.col("library_id_repeats"))
        )

    def required_columns(self) -> DataFrame:
        missing = F.size("missing_columns")
        return self.sheet_files.select(
            "submission_id",
            F.lit(4).cast("long").alias("records_checked"),
            missing.cast("long").alias("records_failed"),
            "missing_columns",
            pass_fail(missing).alias("status"),
        )

    def sheet_ids_unique(self) -> DataFrame:
        return self.sheet_files.select(
            *_check("submission_id", "sheet_ids_unique", F.col("sheet_rows"), F.col("sheet_id_repeats"))
        )

    def metadata_null_fraction(self) -> DataFrame:
        """Null share of the four required sheet columns against the submission's threshold.

        An absent column reads as null on every row, so it counts all its cells.
        """
        rows = F.col("sheet_rows")
        fraction = F.when(rows > 0, F.col("null_cells").cast("double") / (rows * 4).cast("double"))
        return self.sheet_files.select(
            "submission_id",
            F.col("null_cells").cast("long").alias("null_cells"),
            rows.cast("long").alias("sheet_rows"),
            fraction.alias("fraction"),
            "threshold",
            F.when(F.coalesce(fraction > F.col("threshold"), F.lit(False)), "FAIL").otherwise("PASS").alias("status"),
        )

    def non_empty(self) -> DataFrame:
        m = self.matrix_checks.files.select(F.col("file_id").alias("counts_file_id"), F.col("data_lines").alias("m_rows"))
        s = self.sheet_checks.files.select(F.col("file_id").alias("samples_file_id"), F.col("sheet_rows").alias("s_rows"))
        matrix_rows = F.coalesce("m_rows", F.lit(0)).cast("long")
        sheet_rows = F.coalesce("s_rows", F.lit(0)).cast("long")
        failed_side = F.when(matrix_rows == 0, "matrix").when(sheet_rows == 0, "sheet")
        return (
            self.submissions.join(m, "counts_file_id", "left")
            .join(s, "samples_file_id", "left")
            .select(
                "submission_id",
                matrix_rows.alias("matrix_rows"),
                sheet_rows.alias("sheet_rows"),
                failed_side.alias("failed_side"),
                F.when(failed_side.isNotNull(), "FAIL").otherwise("PASS").alias("status"),
            )
        )

    def library_checks(self) -> DataFrame:
        """One row per submission and library column with its three count checks."""
        return self.submissions.join(
            self.matrix_checks.library_checks.withColumnRenamed("file_id", "counts_file_id"), "counts_file_id"
        )

    def counts_check(self, rule: str) -> DataFrame:
        col = {"counts_present": "present_failed", "counts_non_negative": "negative_failed",
               "counts_integral": "integral_failed"}[rule]
        return self.library_checks().select(
            "submission_id",
            "position",
            "library_name",
            F.col("records_checked").cast("long").alias("records_checked"),
            F.col(col).cast("long").alias("records_failed"),
            pass_fail(F.col(col)).alias("status"),
        )

    @cached_property
    def both_files(self) -> DataFrame:
        """Submissions whose two files both have lines."""
        return self.matrix_files.join(
            self.sheet_files.select("submission_id", "missing_columns", "sheet_rows", "sheet_id_repeats", "null_cells"),
            "submission_id",
        )

    def reconcile_samples(self) -> DataFrame:
        """submission_id, sample_id, side: IDs in only the matrix ('missing') or only the sheet ('extra')."""
        subs = self.both_files.select("submission_id", "counts_file_id", "samples_file_id")
        matrix_ids = (
            subs.join(self.matrix.library_columns.withColumnRenamed("file_id", "counts_file_id"), "counts_file_id")
            .select("submission_id", "sample_id")
            .distinct()
            .withColumn("in_matrix", F.lit(True))
        )
        sheet_ids = (
            subs.join(self.sheet_checks.keyed_rows.withColumnRenamed("file_id", "samples_file_id"), "samples_file_id")
            .select("submission_id", F.col("sample_key").alias("sample_id"))
            .distinct()
            .withColumn("in_sheet", F.lit(True))
        )
        return (
            matrix_ids.join(sheet_ids, ["submission_id", "sample_id"], "full")
            .where(F.col("in_matrix").isNull() | F.col("in_sheet").isNull())
            .select(
                "submission_id",
                "sample_id",
                F.when(F.col("in_sheet").isNull(), "missing").otherwise("extra").alias("side"),
            )
        )

    # -- all rules together -------------------------------------------------------------

    @cached_property
    def rule_table(self) -> DataFrame:
        """One wide row per submission with both files: a status per rule and the first failure."""
        base = self.both_files
        mismatches = self.reconcile_samples().groupBy("submission_id").agg(F.count("*").alias("mismatches"))
        libs = self.matrix_checks.library_summary.withColumnRenamed("file_id", "counts_file_id")
        nulls = self.metadata_null_fraction().select("submission_id", F.col("status").alias("null_status"),
                                                     F.col("fraction").alias("null_fraction"))
        t = (
            base.join(mismatches, "submission_id", "left")
            .join(libs, "counts_file_id", "left")
            .join(nulls, "submission_id", "left")
        )

        def status(failed: Column, skip: Column | None = None) -> Column:
            s = F.when(failed, F.lit("FAIL")).otherwise(F.lit("PASS"))
            return s if skip is None else F.when(skip, F.lit("SKIP")).otherwise(s)

        lead_fail = ~F.col("leading_ok")
        req_fail = F.size("missing_columns") > 0
        libs_fail = F.col("header_width") < 3
        lib_skip = lead_fail | libs_fail
        statuses = {
            "row_width": status(F.col("max_width") > F.col("header_width")),
            "leading_columns": status(lead_fail),
            "required_columns": status(req_fail),
            "non_empty": status((F.col("data_lines") == 0) | (F.col("sheet_rows") == 0)),
            "id_present": status(F.col("id_failed") > 0, lead_fail),
            "id_unique": status(F.col("id_repeats") > 0, lead_fail),
            "length_present": status(F.col("length_failed") > 0, lead_fail),
            "length_positive": status(F.col("length_nonpositive") > 0, lead_fail),
            "has_libraries": status(libs_fail),
            "library_ids_unique": status(F.col("library_id_repeats") > 0, libs_fail),
            "sheet_ids_unique": status(F.col("sheet_id_repeats") > 0, req_fail),
            "samples_match": status(F.coalesce("mismatches", F.lit(0)) > 0, req_fail | libs_fail),
            "counts_present": status(F.coalesce("counts_present_columns", F.lit(0)) > 0, lib_skip),
            "counts_non_negative": status(F.coalesce("counts_non_negative_columns", F.lit(0)) > 0, lib_skip),
            "counts_integral": status(F.coalesce("counts_integral_columns", F.lit(0)) > 0, lib_skip),
            "metadata_null_fraction": status(F.col("null_status") == "FAIL", req_fail),
        }
        # Ordering key of a failure: (group, library position, rule order).
        candidates = []
        for order, rule in enumerate(RULES):
            group = 12 if rule in LIBRARY_RULES else order
            pos = F.col(f"{rule}_first") if rule in LIBRARY_RULES else F.lit(0)
            candidates.append(
                F.struct(
                    F.lit(group).alias("g"), pos.cast("int").alias("p"), F.lit(order).alias("o"),
                    F.lit(rule).alias("rule"), (statuses[rule] == "FAIL").alias("failed"),
                )
            )
        failures = F.filter(F.array(*candidates), lambda c: c["failed"])
        first = F.when(F.size(failures) > 0, F.array_min(failures)["rule"])
        return self.keep(t.select(
            "submission_id",
            "counts_file_id",
            "samples_file_id",
            *[statuses[r].alias(r) for r in RULES],
            first.alias("first_failure"),
            F.col("data_lines").alias("gene_lines"),
            F.col("library_count"),
            F.col("null_fraction"),
        ), "validation_rules")

    def findings(self) -> DataFrame:
        """submission_id, rule_order, rule, status: 16 rows per submission with both files."""
        entries = F.array(*[
            F.struct(F.lit(i).alias("rule_order"), F.lit(r).alias("rule"), F.col(r).alias("status"))
            for i, r in enumerate(RULES)
        ])
        return self.rule_table.select("submission_id", F.inline(entries))

    def outcome(self, fingerprints: DataFrame) -> DataFrame:
        """One validation record per submission with both files."""
        ok = F.col("first_failure").isNull()
        sha = fingerprints.select("file_id", "sha256")
        return (
            self.rule_table.join(sha.withColumnRenamed("file_id", "counts_file_id")
                                 .withColumnRenamed("sha256", "counts_sha256"), "counts_file_id", "left")
            .join(sha.withColumnRenamed("file_id", "samples_file_id")
                  .withColumnRenamed("sha256", "samples_sha256"), "samples_file_id", "left")
            .select(
                "submission_id",
                F.when(ok, "PASS").otherwise("FAIL").alias("status"),
                "first_failure",
                F.when(ok, F.col("gene_lines")).cast("long").alias("gene_count"),
                F.when(ok, F.col("library_count")).cast("long").alias("sample_count"),
                F.when(ok, F.col("gene_lines") * F.col("library_count")).cast("long").alias("expression_value_count"),
                F.when(ok, F.col("null_fraction")).cast("double").alias("metadata_null_fraction"),
                "counts_sha256",
                "samples_sha256",
            )
        )


def failure_counts(outcomes: DataFrame) -> DataFrame:
    """Failed submissions per first failing rule, with the smallest submission as example."""
    return (
        outcomes.where(F.col("status") == "FAIL")
        .groupBy("first_failure")
        .agg(F.count("*").alias("submissions"), F.min("submission_id").alias("example_submission_id"))
    )


# check_non_empty in plain SQL over the landing tables (DuckDB dialect), used in tests.
CHECK_NON_EMPTY_SQL = """
WITH subs AS (SELECT DISTINCT submission_id, counts_file_id, samples_file_id FROM submissions),
m AS (SELECT file_id, count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS n FROM count_lines GROUP BY 1),
s AS (SELECT file_id, count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS n FROM sheet_lines GROUP BY 1)
SELECT submission_id, CAST(coalesce(m.n, 0) AS BIGINT) AS matrix_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS sheet_rows,
       CASE WHEN coalesce(m.n, 0) = 0 THEN 'matrix' WHEN coalesce(s.n, 0) = 0 THEN 'sheet' END AS failed_side,
       CASE WHEN coalesce(m.n, 0) = 0 OR coalesce(s.n, 0) = 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM subs LEFT JOIN m ON m.file_id = subs.counts_file_id LEFT JOIN s ON s.file_id = subs.samples_file_id
"""
