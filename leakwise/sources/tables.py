"""Reading the input tables and finding a durable scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from leakwise.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table below a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    A missing path raises at once, so a job that reads all its sources
    before writing fails before anything is replaced.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and write intermediate tables below it, so the folder
    must be visible to every executor.  Only a local-mode session without
    the setting gets a fresh private folder, so tests run unconfigured.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="leakwise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/leakwise/{label}-{uuid.uuid4().hex[:12]}"


def list_folders_in_groups(spark: SparkSession) -> None:
    """Let each listing task of this session look into many folders.

    By default Spark starts one task for each folder.  Tables with a folder a
    day or an hour then take longer to list than to read.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


__all__ = [
    "checkpoint_root",
    "list_folders_in_groups",
    "read_table",
    "scratch_dir",
    "table_path",
]
