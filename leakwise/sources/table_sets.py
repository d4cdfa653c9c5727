"""Sets of tables that are replaced together.

Each version of a set lies in a folder of its own and is complete before it is
published.  Publishing creates one empty file, whose name holds the version, so
readers see all tables of the old version or all of the new one, wherever a job
dies.  Old versions stay until the storage's own retention rules remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableSet:
    """The versions of a set of Parquet tables below one folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _files(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def published(self) -> str | None:
        """The name under which the present version was published, if there is one."""
        path, files = self._files()
        if not files.exists(path):
            return None
        return max((s.getPath().getName() for s in files.listStatus(path)), default=None)

    def label(self) -> str | None:
        """What the present version was labelled with."""
        name = self.published()
        return name.split("_", 2)[2] if name else None

    def publish(
        self, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], label: str = ""
    ) -> dict[str, int]:
        """Write all tables, then make them the present version; returns the
        rows of each.  ``label`` may hold letters, digits and dashes.

        A table that follows from earlier ones can be given as a function of
        them as written, so that they are not worked out again."""
        version = uuid.uuid4().hex
        rows, written = {}, {}
        for name, table in tables.items():
            df = table(written) if callable(table) else table
            # Most bytes are ids without repeated parts, which the default codec leaves as they are.
            df.write.option("compression", "zstd").parquet(f"{self.root}/versions/{version}/{name}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/versions/{version}/{name}")
            rows[name] = written[name].count()
        last = self.published()
        number = int(last.split("_")[0]) + 1 if last else 1
        path, files = self._files()
        files.mkdirs(path)
        name = f"{number:012d}_{version}_{label}"
        files.createNewFile(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name))
        return rows

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A table of the present version."""
        present = self.published()
        if present is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.root}/versions/{present.split('_')[1]}/{name}")


def input_versions(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """A figure for each named dataset that changes with its files.

    It comes from the files' paths, sizes and times, which Spark lists without
    opening them; the driver gets one row for each dataset.
    """
    listed = None
    for name, path in paths.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        files = files.select(F.lit(name).alias("name"), F.xxhash64("path", "length", "modificationTime").alias("h"))
        listed = files if listed is None else listed.unionByName(files)
    if listed is None:
        return {}
    found = listed.groupBy("name").agg(F.count("*").alias("n"), F.bit_xor("h").alias("h")).collect()
    return {r["name"]: f"{r['n']}:{r['h']}" for r in found}
