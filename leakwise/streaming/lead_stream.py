"""Continuous, restartable ingest of landed lead files.

A file-source stream picks up newly landed JSON Lines files, a bounded number at
a time, and appends the validated leads of each micro-batch to the lead log.
Progress lives in the stream's checkpoint, so a restarted stream skips the files
it has committed.  A micro-batch that is replayed after a failure replaces its
own rows, audit and quarantine.  There is no watermark: late rows of any age are
accepted.

Of rows with one load key the first landed wins, by file name.  The log's
readers see to that, so it doesn't matter which files shared a micro-batch, or
which came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwise.sources.lead_log import LeadLog
from leakwise.sources.leads import quarantined_leads, sanitize_leads
from leakwise.sources.schemas import LANDED_LEAD
from leakwise.sources.tables import list_folders_in_groups


#: Files that a micro-batch takes at most, and micro-batches between compactions.
FILES_PER_BATCH = 5000
COMPACT_EVERY = 50


def landed_lead_stream(
    spark: SparkSession, landing_dir: str, folder_per_file: bool = False, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream of landed lead events with their ``landed_file``.

    That is the path of the file, or with ``folder_per_file`` the name in its
    folder's ``landed_file=``.
    """
    schema = LANDED_LEAD
    if folder_per_file:
        schema = T.StructType([*LANDED_LEAD.fields, T.StructField("landed_file", T.StringType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).json(landing_dir)
    if not folder_per_file:
        stream = stream.withColumn("landed_file", F.col("_metadata.file_path"))
    return stream


def start_lead_ingest(
    spark: SparkSession,
    landing_dir: str,
    log_path: str,
    checkpoint_path: str,
    audit_path: str,
    quarantine_path: str,
    folder_per_file: bool = False,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
):
    """Start the ingest stream; returns the StreamingQuery.

    ``available_now`` processes everything landed so far and stops; otherwise
    the stream keeps polling.  The leads are read with ``LeadLog(spark,
    log_path).read()``.  One audit row per micro-batch counts the leads whose
    key no earlier one held.
    """
    list_folders_in_groups(spark)
    log = LeadLog(spark, log_path)
    stream = landed_lead_stream(spark, landing_dir, folder_per_file, files_per_batch)

    def load(batch: DataFrame, number: int) -> None:
        done = log.last_compacted()
        if number <= done:  # it died after its compaction, when all else was stored
            return
        batch.persist()  # read for the log and for the quarantine
        log.append(sanitize_leads(batch, keep_file=True), number)
        quarantined_leads(batch).write.mode("overwrite").parquet(f"{quarantine_path}/load={number}")
        batch.unpersist()
        log.added_by(number).agg(F.count("*").alias("row_count")).select(
            F.lit("marketing_leads_stream").alias("source_name"),
            F.lit(f"micro-batch {number}").alias("details"),
            "row_count",
            F.lit("success").alias("status"),
            F.current_timestamp().alias("loaded_at"),
        ).write.mode("overwrite").parquet(f"{audit_path}/load={number}")
        if number - done >= compact_every:
            log.compact(number)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
