"""Intermediate tables of one job, written below the shared scratch folder.

A written table cuts the lineage: when an executor is lost, its readers
start again from files that every executor can see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakwise.sources.tables import scratch_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class WorkTables:
    """Writes and removes the named Parquet tables of one run."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = scratch_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str, folders: str | None = None) -> DataFrame:
        """Compute ``df`` once and return the written table, which has a
        folder for each value of the column ``folders``."""
        path = f"{self.root}/{name}"
        df.write.parquet(path, partitionBy=folders)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(name)
