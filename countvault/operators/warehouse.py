"""Warehouse tables of a run and the constraints a run must meet before it is published.

Parquet enforces no keys and accepts nulls in any column, so the guarantees of
the warehouse (no nulls, unique keys, facts that point at a known run, gene and
sample) are batch checks that return rows, one aggregate per table. All tables
carry `run_id`; every check is grouped by it, so one job checks any number of
runs.

Facts are first summed up per run and sample, which shuffles next to nothing and
tells which runs surely break no constraint (`doubtful_runs` are the others). The rows
that break one are looked for in the doubtful runs only: orphan genes and samples on
the distinct (run, key) pairs of the facts, repeated fact keys in runs that are no
complete grid of genes and samples (`irregular_runs`), since a complete grid repeats
none. The lists of such runs are broadcast: they hold one key per run.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_COLUMNS = {
    "pipeline_run": ("run_id", "dataset", "pipeline_version", "counts_sha256", "samples_sha256", "loaded_at"),
    "dim_gene": ("gene_id", "gene_length"),
    "dim_sample": ("sample_id", "file_name", "cell_type", "status", "group_name"),
    "fact_expression": ("run_id", "gene_id", "sample_id", "library_name", "expression_value"),
}


def run_record(curated: DataFrame, loaded_at) -> DataFrame:
    """pipeline_run rows: the run's identity, source digests and one load instant."""
    return curated.select(
        "submission_id",
        "run_id",
        "dataset",
        "pipeline_version",
        "counts_sha256",
        "samples_sha256",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def dim_sample(samples: DataFrame, keys: tuple[str, ...] = ("submission_id",)) -> DataFrame:
    """The sample dimension: sample_id first, values unchanged."""
    return samples.select(*keys, "sample_id", "file_name", "cell_type", "status", "group_name")


def fact_rows(expression: DataFrame, runs: DataFrame, keys: tuple[str, ...] = ("submission_id",)) -> DataFrame:
    """Expression rows with the run's run_id on every row."""
    return expression.join(runs.select(*keys, "run_id"), list(keys)).select(
        *keys, "run_id", "gene_id", "sample_id", "library_name", "expression_value"
    )


def null_counts(tables: dict[str, DataFrame], runs: DataFrame, key: str = "submission_id") -> DataFrame:
    """key, table_name, column_name, null_count: one row per run and warehouse column."""
    parts = []
    for table, columns in TABLE_COLUMNS.items():
        counts = tables[table].groupBy(key).agg(
            *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns]
        )
        entries = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"nulls_{c}").alias("null_count"))
            for c in columns
        ])
        parts.append(runs.select(key).join(counts, key, "left").select(key, F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "table_name", "column_name", F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"))


def fact_key_counts(fact: DataFrame, key: str = "submission_id") -> DataFrame:
    """Distinct (key, gene_id, sample_id) of the facts with their copy count `n`.

    It shuffles every fact, so give it the facts of few runs, such as `irregular_runs`.
    """
    return fact.groupBy(key, "gene_id", "sample_id").agg(F.count("*").alias("n"))


def _any_null(table: str) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in TABLE_COLUMNS[table]])


def doubtful_runs(tables: dict[str, DataFrame], key: str = "submission_id") -> DataFrame:
    """The runs that may break a constraint: all but those that surely meet every one.

    A run surely does if it has no nulls, its dimensions repeat no key, its facts name
    only its own run and known samples, and each sample has as many facts as there are
    genes, with two 64-bit hashes of the genes, combined over the facts, equal to those over
    the gene dimension: then every sample has each gene once.
    """
    totals = lambda c: [F.bit_xor(F.xxhash64(c)).alias("h1"), F.bit_xor(F.xxhash64(c, F.lit(1))).alias("h2")]
    run = F.xxhash64("run_id")
    facts = tables["fact_expression"].groupBy(key, "sample_id").agg(
        F.count("*").alias("n"), *totals("gene_id"), F.min(run).alias("low_run"), F.max(run).alias("high_run"),
        F.bool_or(_any_null("fact_expression")).alias("fact_null"))
    labels = tables["dim_sample"].groupBy(key, "sample_id").agg(
        F.count("*").alias("copies"), F.bool_or(_any_null("dim_sample")).alias("sample_null"))
    sound = (F.col("copies") == 1) & ~F.col("sample_null") & ~F.coalesce("fact_null", F.lit(False))
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("n", "h1", "h2") for f in (F.min, F.max)]
    samples = facts.join(labels, [key, "sample_id"], "full").groupBy(key).agg(
        *ends, F.min("low_run").alias("low_run"), F.max("high_run").alias("high_run"), F.bool_and(F.coalesce(sound, F.lit(False))).alias("sound"))
    genes = tables["dim_gene"].groupBy(key, "gene_id").agg(
        F.count("*").alias("copies"), F.bool_or(_any_null("dim_gene")).alias("gene_null")
    ).groupBy(key).agg(F.count("*").alias("n"), *totals("gene_id"), F.max("copies").alias("gene_copies"), F.bool_or("gene_null").alias("gene_null"))
    runs = tables["pipeline_run"].select(key, run.alias("known_run"), _any_null("pipeline_run").alias("run_null")).groupBy(key).agg(
        F.min("known_run").alias("first_run"), F.max("known_run").alias("last_run"), F.bool_or("run_null").alias("run_null"))
    clean = F.col("sound") & (F.col("gene_copies") == 1) & ~F.col("gene_null") & ~F.col("run_null")
    for low, high, expected in [(f"min_{c}", f"max_{c}", c) for c in ("n", "h1", "h2")] + [("low_run", "high_run", "first_run"), ("last_run", "last_run", "first_run")]:
        clean = clean & (F.col(low) == F.col(expected)) & (F.col(high) == F.col(expected))
    return runs.join(genes, key, "full").join(samples, key, "full").where(~F.coalesce(clean, F.lit(False))).select(key)


def tables_of(tables: dict[str, DataFrame], runs: DataFrame, key: str = "submission_id") -> dict[str, DataFrame]:
    """The rows of some runs in every table."""
    return {name: facts_of(df, runs, key) for name, df in tables.items()}


def irregular_runs(fact: DataFrame, key: str = "submission_id") -> DataFrame:
    """The runs whose facts may repeat a (gene_id, sample_id) pair.

    A run is left out if each of its genes has as many facts as the run has samples, and
    two 64-bit hashes of the samples, each combined over the gene's facts, equal those over
    the run's samples: then every gene has each sample once. Each fact only updates the
    totals of its gene before the shuffle.
    """
    hashes = {"h1": F.xxhash64("sample_id"), "h2": F.xxhash64("sample_id", F.lit(1))}
    totals = [F.count("*").alias("n"), *[F.bit_xor(h).alias(name) for name, h in hashes.items()]]
    names = ("n", *hashes)
    genes = fact.groupBy(key, "gene_id").agg(*totals).groupBy(key).agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)])
    samples = fact.select(F.col(key).alias("run"), "sample_id").distinct().groupBy("run").agg(*totals)
    regular = F.lit(True)
    for c in names:
        regular = regular & (F.col(f"min_{c}") == F.col(c)) & (F.col(f"max_{c}") == F.col(c))
    return genes.join(samples, F.col(key).eqNullSafe(F.col("run"))).where(~regular).select(key)


def facts_of(fact: DataFrame, runs: DataFrame, key: str = "submission_id") -> DataFrame:
    """The facts, or other rows, of some runs, listed by their keys (null matches null)."""
    return fact.join(F.broadcast(runs.select(F.col(key).alias("chosen_run")).distinct()), F.col(key).eqNullSafe(F.col("chosen_run")), "left_semi")


def duplicate_keys(tables: dict[str, DataFrame], key: str = "submission_id",
                   fact_keys: DataFrame | None = None) -> DataFrame:
    """key, table_name, gene_id, sample_id, copies: primary keys present more than once.

    Nulls in key columns group together, so two null keys are a repeat.
    """
    keys = fact_keys if fact_keys is not None else fact_key_counts(tables["fact_expression"], key)
    gene = tables["dim_gene"].groupBy(key, "gene_id").agg(F.count("*").alias("copies")).select(
        key, F.lit("dim_gene").alias("table_name"), "gene_id", F.lit(None).cast("string").alias("sample_id"), "copies"
    )
    sample = tables["dim_sample"].groupBy(key, "sample_id").agg(F.count("*").alias("copies")).select(
        key, F.lit("dim_sample").alias("table_name"), F.lit(None).cast("long").alias("gene_id"), "sample_id", "copies"
    )
    fact = keys.select(key, F.lit("fact_expression").alias("table_name"), "gene_id", "sample_id", F.col("n").alias("copies"))
    return gene.unionByName(sample).unionByName(fact).where(F.col("copies") > 1)


def orphan_facts(tables: dict[str, DataFrame], key: str = "submission_id") -> DataFrame:
    """key, gene_id, sample_id, parent: fact rows whose run, gene or sample is unknown.

    A null key never matches, and repeated fact rows give repeated output rows.
    Orphans are looked for among the distinct runs, genes and samples of the facts; only
    facts of runs that have some are then matched one by one.
    """
    fact = tables["fact_expression"]
    # A null key never matches an anti join, so it is reported too.
    run_key = list(dict.fromkeys([key, "run_id"]))
    known_runs = tables["pipeline_run"].select(*run_key).where(F.col("run_id").isNotNull()).distinct()
    strays = fact.select(*run_key).distinct().join(known_runs, run_key, "left_anti")
    out = facts_of(fact, strays, key).join(known_runs, run_key, "left_anti").select(key, "gene_id", "sample_id", F.lit("run").alias("parent"))
    for parent in ("gene", "sample"):
        cols = [key, f"{parent}_id"]
        known = tables[f"dim_{parent}"].select(*cols).where(F.col(cols[1]).isNotNull()).distinct()
        orphans = fact.select(*cols).distinct().join(known, cols, "left_anti")
        out = out.unionByName(facts_of(fact, orphans, key).join(known, cols, "left_anti").select(
            key, "gene_id", "sample_id", F.lit(parent).alias("parent")))
    return out


def load_status(runs: DataFrame, nulls: DataFrame, duplicates: DataFrame, orphans: DataFrame,
                key: str = "submission_id") -> DataFrame:
    """key, violations, status: PASS when a run breaks no constraint."""
    bad = (
        nulls.where(F.col("null_count") > 0).select(key)
        .unionByName(duplicates.select(key))
        .unionByName(orphans.select(key))
        .groupBy(key).agg(F.count("*").alias("violations"))
    )
    return runs.select(key).join(bad, key, "left").select(
        key,
        F.coalesce("violations", F.lit(0)).alias("violations"),
        F.when(F.col("violations").isNull(), "PASS").otherwise("FAIL").alias("status"),
    )
