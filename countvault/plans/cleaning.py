"""Keeping a stored warehouse small: superseded runs and leftovers go, small files are merged, readers go on."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countvault.operators.atlas import current_runs

TABLES = ("runs", "genes", "samples", "expression")


@dataclass
class StoredWarehouse:
    """The tables of stored runs, in versions under `root`; before the first one, those given in `folder` count.

    A version holds all four tables. It counts from the moment a single append puts
    it on the list of versions, so they are replaced together or not at all. Readers
    that began earlier finish on the files of the version they began with.
    """

    spark: SparkSession
    folder: str
    root: str
    _written: list[str] = field(default_factory=list)

    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema("version string").parquet(f"{self.root}/versions")
        except AnalysisException:  # none yet
            return self.spark.createDataFrame([], "version string")

    def table(self, name: str) -> DataFrame:
        version = self._versions().agg(F.max("version")).first()[0]
        return self.spark.read.parquet(f"{self.root}/{version}/{name}" if version else f"{self.folder}/stored_{name}.parquet")

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Writes a new version, in few large files sorted by run, and makes it the one that counts."""
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        for name in TABLES:
            tables[name].hint("rebalance").sortWithinPartitions("run_no").write.parquet(f"{self.root}/{version}/{name}")
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self._written.append(version)

    def remove_replaced(self) -> None:
        """Deletes the versions that this object wrote and replaced since. Call it when their readers are done.

        Tables that were given, and versions written by others, are never deleted.
        """
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        while len(self._written) > 1:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self._written.pop(0)}")
            path.getFileSystem(conf).delete(path, True)


def clean_warehouse(warehouse: StoredWarehouse) -> DataFrame:
    """Keeps the current run of every dataset only; tells for each run what became of it and what the tables hold of it now."""
    before = {name: warehouse.table(name) for name in TABLES}
    current = current_runs(before["runs"]).select("run_no")
    numbers = [df.select("run_no", F.lit(name == "runs").alias("listed")).distinct() for name, df in before.items()]
    found = numbers[0]
    for more in numbers[1:]:
        found = found.unionByName(more)
    found = found.groupBy("run_no").agg(F.bool_or("listed").alias("listed")).join(current.withColumn("kept", F.lit(True)), "run_no", "left")

    warehouse.replace({name: df.join(current, "run_no", "left_semi") for name, df in before.items()})
    rows = lambda table, name, *more: warehouse.table(table).groupBy("run_no").agg(F.count("*").alias(name), *more)
    total = F.sum(F.col("expression_value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_count")
    for counted in (rows("genes", "genes"), rows("samples", "samples"), rows("expression", "expression_rows", total)):
        found = found.join(counted, "run_no", "left")
    zero = [F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (("genes", "long"), ("samples", "long"), ("expression_rows", "long"), ("total_count", "decimal(38,0)"))]
    return found.select("run_no", F.when(F.col("kept"), "kept").when(F.col("listed"), "superseded").otherwise("leftover").alias("action"), *zero)
