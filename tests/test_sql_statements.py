"""Jobs against their plain-SQL statements, run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest
from countvault.jobs import WAREHOUSE_EXAMPLE_SQL

TABLES = ("submissions", "source_files", "count_lines", "sheet_lines", "run_manifests", "published_runs",
          "check_queries")


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted(tuple(normalise(v) for v in row) for row in con.sql(sql).fetchall())


def test_example_sql_adds_up_counts_beyond_a_long(spark):
    spark.sql("SELECT 'r' AS run_id, 'd' AS dataset").createOrReplaceTempView("pipeline_run")
    spark.sql("SELECT 'r' AS run_id, id AS gene_id, 500 AS gene_length FROM range(3)").createOrReplaceTempView("dim_gene")
    spark.sql("SELECT 'r' AS run_id, 'a' AS sample_id, 'g' AS group_name").createOrReplaceTempView("dim_sample")
    spark.sql(f"SELECT 'r' AS run_id, id AS gene_id, 'a' AS sample_id, {2 ** 62} AS expression_value FROM range(3)").createOrReplaceTempView("fact_expression")
    assert [(r.facts, r.total_count) for r in spark.sql(WAREHOUSE_EXAMPLE_SQL).collect()] == [(3, 3 * 2 ** 62)]
