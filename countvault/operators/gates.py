"""The eight data-quality gates over a run's warehouse tables, and the run verdict.

Each gate is a function of the four tables alone, grouped by a run key, so it
checks any number of runs in one job and also judges altered tables. Gates
over one table share one aggregate. Row and negative-value counts need one row
per run and task. The two relationship gates reduce the facts to their (run, gene)
and (run, sample) pairs before meeting the dimensions, so the join never sees the
full fact table. The uniqueness gate shuffles whole fact keys only for runs that may
repeat one. The pair count of a relationship gate (a fact row
paired with every dimension row of its key) is sum(fact copies x max(1,
dimension copies)).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countvault.operators.warehouse import facts_of, irregular_runs

GATES = (
    "expression_key_unique",
    "expression_matrix_complete",
    "expression_non_negative",
    "gene_id_not_null",
    "gene_length_positive",
    "gene_relationship_valid",
    "sample_metadata_complete",
    "sample_relationship_valid",
)
# Those that compare fact keys with each other and with the dimensions.
KEY_GATES = ("expression_key_unique", "gene_relationship_valid", "sample_relationship_valid")


def _rows(df: DataFrame, key: str, name: str, checked: Column, failed: Column) -> DataFrame:
    return df.select(
        key,
        F.lit(name).alias("check_name"),
        F.coalesce(checked, F.lit(0)).cast("long").alias("records_checked"),
        F.coalesce(failed, F.lit(0)).cast("long").alias("records_failed"),
    ).withColumn("status", F.when(F.col("records_failed") == 0, "PASS").otherwise("FAIL"))


class Gates:
    """Gate results for the runs listed in `runs` (one row per run key).

    `irregular` may give the runs whose facts may repeat a key, and `key_results` the
    results of the gates over fact keys, where these are known already.
    """

    def __init__(self, runs: DataFrame, dim_gene: DataFrame, dim_sample: DataFrame, fact: DataFrame,
                 key: str = "submission_id", irregular: DataFrame | None = None, key_results: DataFrame | None = None):
        self.key = key
        self.runs = runs.select(key)
        self.dim_gene = dim_gene
        self.dim_sample = dim_sample
        self.fact = fact
        self._irregular = irregular
        self._known_results = key_results

    def _per_run(self, agg: DataFrame) -> DataFrame:
        return self.runs.join(agg, self.key, "left")

    def _gene_stats(self) -> DataFrame:
        return self._per_run(self.dim_gene.groupBy(self.key).agg(
            F.count("*").alias("genes"),
            F.count_if(F.col("gene_id").isNull()).alias("null_ids"),
            F.count_if(F.col("gene_length") <= 0).alias("nonpositive"),
        ))

    def _sample_stats(self) -> DataFrame:
        any_null = F.col("sample_id").isNull()
        for c in ("file_name", "cell_type", "status", "group_name"):
            any_null = any_null | F.col(c).isNull()
        return self._per_run(self.dim_sample.groupBy(self.key).agg(
            F.count("*").alias("samples"), F.count_if(any_null).alias("incomplete"),
        ))

    def _fact_stats(self) -> DataFrame:
        """Fact rows per run, counted before any shuffle."""
        return self._per_run(self.fact.groupBy(self.key).agg(
            F.count("*").alias("facts"), F.count_if(F.col("expression_value") < 0).alias("negative"),
        ))

    def _fact_key_stats(self) -> DataFrame:
        """Fact rows per run, and those beyond the first of their complete key or without one."""
        cols = [c for c in (self.key, "run_id", "gene_id", "sample_id") if c in self.fact.columns]
        cols = list(dict.fromkeys(cols))
        complete = reduce(and_, [F.col(c).isNotNull() for c in cols if c != self.key])
        totals = self.fact.groupBy(self.key).agg(F.count("*").alias("facts"), F.count_if(~complete).alias("incomplete"))
        runs = self._irregular if self._irregular is not None else irregular_runs(self.fact, self.key)
        repeats = facts_of(self.fact, runs, self.key).where(complete).groupBy(*cols).agg(F.count("*").alias("n")).groupBy(self.key).agg(F.sum(F.col("n") - 1).alias("repeats"))
        return self._per_run(totals.join(repeats, self.key, "left"))

    def _relationship(self, name: str, dim: DataFrame, col: str) -> DataFrame:
        used = self.fact.groupBy(self.key, col).agg(F.count("*").alias("n"))
        known = dim.groupBy(self.key, col).agg(F.count("*").alias("d")).where(F.col(col).isNotNull())
        pairs = used.join(known, [self.key, col], "left").groupBy(self.key).agg(
            F.sum(F.col("n") * F.greatest(F.coalesce("d", F.lit(0)), F.lit(1))).alias("pairs"),
            F.sum(F.when(F.col("d").isNull(), F.col("n")).otherwise(0)).alias("orphans"),
        )
        return _rows(self._per_run(pairs), self.key, name, F.col("pairs"), F.col("orphans"))

    def key_results(self) -> DataFrame:
        """Results of the three gates over fact keys."""
        if self._known_results is not None:
            return self.runs.join(self._known_results, self.key)
        unique = _rows(self._fact_key_stats(), self.key, "expression_key_unique", F.col("facts"),
                       F.coalesce("incomplete", F.lit(0)) + F.coalesce("repeats", F.lit(0)))
        return (unique.unionByName(self._relationship("gene_relationship_valid", self.dim_gene, "gene_id"))
                .unionByName(self._relationship("sample_relationship_valid", self.dim_sample, "sample_id")))

    def _table_gates(self) -> dict[str, tuple[str, Column, Column]]:
        """The gates that need only totals of the tables: those tables, and the records checked and failed."""
        rows = {c: F.coalesce(c, F.lit(0)) for c in ("facts", "genes", "samples")}
        whole = rows["facts"] == rows["genes"] * rows["samples"]
        return {
            "gene_id_not_null": ("g", F.col("genes"), F.col("null_ids")),
            "gene_length_positive": ("g", F.col("genes"), F.col("nonpositive")),
            "sample_metadata_complete": ("s", F.col("samples"), F.col("incomplete")),
            "expression_non_negative": ("f", F.col("facts"), F.col("negative")),
            "expression_matrix_complete": ("gsf", F.lit(1), F.when(whole, 0).otherwise(1)),
        }

    def _totals(self, tables: str) -> DataFrame:
        """The totals of the chosen tables, one row per run."""
        stats = {"g": self._gene_stats, "s": self._sample_stats, "f": self._fact_stats}
        return reduce(lambda a, b: a.join(b, self.key), [stats[t]() for t in tables])

    def results(self) -> DataFrame:
        """key, check_name, records_checked, records_failed, status for every run and gate."""
        number = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
        entries = [F.struct(F.lit(name).alias("check_name"), number(checked, "records_checked"), number(failed, "records_failed"))
                   for name, (_, checked, failed) in self._table_gates().items()]
        totals = self._totals("gsf").select(self.key, F.inline(F.array(*entries)))
        return totals.withColumn("status", F.when(F.col("records_failed") == 0, "PASS").otherwise("FAIL")).unionByName(self.key_results())

    def gate(self, name: str) -> DataFrame:
        """The rows of `results` of one gate, for which only the tables it needs are read."""
        if name in KEY_GATES:
            return self.key_results().where(F.col("check_name") == name)
        tables, checked, failed = self._table_gates()[name]
        return _rows(self._totals(tables), self.key, name, checked, failed)


def sure_key_results(fact_rows: DataFrame, key: str = "submission_id") -> DataFrame:
    """Results of the gates over fact keys in runs that surely meet every constraint.

    Each of their facts has one gene and one sample, so none fails; `fact_rows` holds their
    keys and numbers of facts `n`.
    """
    entries = [F.struct(F.lit(name).alias("check_name"), F.col("n").alias("records_checked"), F.lit(0).cast("long").alias("records_failed"),
                        F.lit("PASS").alias("status")) for name in KEY_GATES]
    return fact_rows.select(key, F.inline(F.array(*entries)))


def verdict(checks: DataFrame, runs: DataFrame, key: str = "submission_id") -> DataFrame:
    """key, check_count, failed_count, status, checks (sorted by check_name).

    Anything but exactly 'PASS' fails, null included; a run with no checks passes.
    """
    entry = F.struct("check_name", "records_checked", "records_failed", "status")
    agg = checks.groupBy(key).agg(
        F.count("*").alias("check_count"),
        F.count_if(~F.col("status").eqNullSafe("PASS")).alias("failed_count"),
        F.sort_array(F.collect_list(entry)).alias("checks"),
    )
    empty = F.array().cast(
        "array<struct<check_name:string,records_checked:bigint,records_failed:bigint,status:string>>"
    )
    return runs.select(key).join(agg, key, "left").select(
        key,
        F.coalesce("check_count", F.lit(0)).cast("long").alias("check_count"),
        F.coalesce("failed_count", F.lit(0)).cast("long").alias("failed_count"),
        F.when(F.coalesce("failed_count", F.lit(0)) == 0, "PASS").otherwise("FAIL").alias("status"),
        F.coalesce("checks", empty).alias("checks"),
    )


def first_failed_check(checks: DataFrame, key: str = "submission_id") -> DataFrame:
    """key, failure: the first failing check name in ascending order."""
    return checks.where(~F.col("status").eqNullSafe("PASS")).groupBy(key).agg(F.min("check_name").alias("failure"))
