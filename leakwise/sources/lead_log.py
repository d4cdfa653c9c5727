"""An append-only log of validated leads.

Loads write what came in and never look at older rows, so a backlog can be taken
in pieces of any size and in any order.  Readers take the first row of each load
key in landing order, which is what loading the files one by one leaves.

Compaction folds the log into one table with a row per key.  That table names
the last load it holds; readers take it and the loads after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.sources.leads import BRONZE_LEAD_COLUMNS, first_per_load_key, load_key
from leakwise.sources.table_sets import TableSet

LOGGED_LEAD = T.StructType(
    [T.StructField(c, T.TimestampType() if c.endswith("_at") else T.StringType()) for c in BRONZE_LEAD_COLUMNS]
    + [T.StructField("landed_file", T.StringType())]
)


class LeadLog:
    """The lead log below one folder; loads have ascending numbers from 0."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.loads = f"{root}/loads"
        self.compacted = TableSet(spark, f"{root}/compacted")

    def last_compacted(self) -> int:
        """Number of the last load in the compacted table, or -1."""
        return int(self.compacted.label() or -1)

    def append(self, leads: DataFrame, number: int) -> None:
        """Store the sanitized leads (with ``landed_file``) of one load.

        A load that died is repeated under its number and replaces its own rows.
        """
        rows = first_per_load_key(leads).select(*LOGGED_LEAD.names)
        # In order of time, so that a search by created_at skips most row groups.
        rows.sortWithinPartitions("created_at").write.mode("overwrite").parquet(f"{self.loads}/load={number}")

    def rows(self, before: int | None = None) -> DataFrame:
        """All rows of the log, or those of the loads ``before`` a number; a
        key can have several."""
        done = self.last_compacted()
        older = [self.compacted.read("leads", LOGGED_LEAD)] if done >= 0 else []
        try:
            newer = self._newer_loads()
            newer = newer if before is None else newer.filter(F.col("load") < before)
            older.append(newer.drop("load"))
        except AnalysisException:  # nothing has been loaded yet
            older = older or [self.spark.createDataFrame([], LOGGED_LEAD)]
        return older[0] if len(older) == 1 else older[0].unionByName(older[1])

    def read(self) -> DataFrame:
        """The bronze lead table: the first row of each load key.

        Right after a compaction the compacted table is just that."""
        if self.last_compacted() >= 0 and self._newer_loads().isEmpty():
            return self.compacted.read("leads", LOGGED_LEAD).select(*BRONZE_LEAD_COLUMNS)
        return first_per_load_key(self.rows()).select(*BRONZE_LEAD_COLUMNS)

    def _newer_loads(self) -> DataFrame:
        """The loads that the compacted table doesn't hold, with their numbers."""
        loads = self.spark.read.schema(T.StructType([*LOGGED_LEAD, T.StructField("load", T.LongType())]))
        return loads.parquet(self.loads).filter(F.col("load") > self.last_compacted())

    def added_by(self, number: int) -> DataFrame:
        """The rows of a load, not compacted yet, whose key no earlier load has."""
        own = self.spark.read.schema(LOGGED_LEAD).parquet(f"{self.loads}/load={number}")
        first, last = own.agg(F.min("created_at"), F.max("created_at")).first()
        if first is None:
            return own
        known = self.rows(before=number).filter(F.col("created_at").between(first, last))
        same = [F.col(f"n.{x}") == F.col(f"k.{x}") for x in ("lead_id", "created_at", "campaign")]
        known = known.select("lead_id", "created_at", load_key(known)[2].alias("campaign"))
        own = own.withColumn("campaign", load_key(own)[2])
        return own.alias("n").join(known.alias("k"), same[0] & same[1] & same[2], "left_anti").drop("campaign")

    def compact(self, number: int) -> None:
        """Fold all loads up to ``number``, the last one stored, into one table."""
        rows = first_per_load_key(self.rows(before=number + 1)).select(*LOGGED_LEAD.names)
        self.compacted.publish({"leads": rows.repartitionByRange("created_at")}, label=str(number))
