"""The cold path: every broker record lands in the event lake, unfiltered.

The file sink commits each micro-batch through its ``_spark_metadata`` log,
so batch readers of the lake folder see only whole batches, and offsets in
the checkpoint make a restart neither lose nor repeat records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.quality import record_status
from fleetlens.schema import EVENT_COLUMNS, EVENT_SCHEMA, RECORD_COLUMNS
from fleetlens.sources.records import decode_events
from fleetlens.streaming.batches import (
    SinkOwnedByAnotherCheckpoint,
    guard_sink_checkpoint,
    write_batch_partition,
)
from fleetlens.streaming.source import COLD_TRIGGER

DEDUP_WATERMARK = "10 minutes"
# Records with these statuses cannot be used and go to the quarantine.
QUARANTINED = ["undecodable", "unknown_type", "no_time"]


def decoded_events(records: DataFrame) -> DataFrame:
    """The 16 event columns of each record (undecodable ones all NULL)."""
    return decode_events(records).select(*EVENT_COLUMNS)


def dedup_within_watermark(events: DataFrame, delay: str = DEDUP_WATERMARK) -> DataFrame:
    """Drop repeats of an event id seen within the watermark delay.

    Rows without an event id or event time are dropped. State for an id is
    kept until the watermark passes its first copy's time.
    """
    keyed = events.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["event_id"])


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def stream_to_lake(
    records: DataFrame,
    lake_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedup: bool = False,
    query_name: str = "cold",
) -> StreamingQuery:
    """Append every decoded record to the Parquet lake folder.

    ``dedup`` (off by default) removes repeated event ids within the
    watermark before landing; the lake otherwise keeps repeats as delivered.
    A lake folder written under one checkpoint refuses a fresh checkpoint
    instead of silently skipping its first batches.
    """
    guard_sink_checkpoint(records.sparkSession, lake_path, checkpoint)
    events = decoded_events(records)
    if dedup:
        events = dedup_within_watermark(events)
    return (
        events.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or COLD_TRIGGER))
        .queryName(query_name)
        .start(lake_path)
    )


def ensure_event_table(spark: SparkSession, table: str) -> None:
    """Create the catalog table with the 16-column schema if it is missing."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, schema=EVENT_SCHEMA, source="parquet")


def stream_to_table(
    records: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    table_format: str | None = None,
    query_name: str = "cold_table",
) -> StreamingQuery:
    """Append the decoded records to a catalog table (created when missing).

    ``table_format`` selects a table format provider such as 'iceberg' when
    its catalog is configured; by default the session catalog's Parquet
    tables are used. The checkpoint must differ from the folder sink's, and
    a table written by one checkpoint refuses a fresh one (see
    :func:`guard_sink_checkpoint`).
    """
    spark = records.sparkSession
    if table_format is None:
        ensure_event_table(spark, table)
        guard_sink_checkpoint(spark, table_location(spark, table), checkpoint)
    writer = (
        decoded_events(records)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or COLD_TRIGGER))
        .queryName(query_name)
    )
    if table_format:
        writer = writer.format(table_format)
    return writer.toTable(table)


def stream_with_quarantine(
    records: DataFrame,
    lake_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str = "cold_quarantine",
) -> StreamingQuery:
    """Usable events to the lake, unusable records raw to a quarantine folder.

    One query (one checkpoint) writes both outputs in each micro-batch. Each
    output is written as that batch's partition with dynamic partition
    overwrite, so a batch replayed after a failure replaces its own files and
    a restart repeats neither output.
    """

    for folder in (lake_path, quarantine_path):
        guard_sink_checkpoint(records.sparkSession, folder, checkpoint, marker="")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = record_status(batch, keep=RECORD_COLUMNS).persist()
        try:
            bad = classified.where(F.col("status").isin(*QUARANTINED)).select(
                *RECORD_COLUMNS, F.col("status").alias("reason")
            )
            good = classified.where(~F.col("status").isin(*QUARANTINED)).select(
                *[F.col("_e")[c].alias(c) for c in EVENT_COLUMNS]
            )
            write_batch_partition(good, lake_path, batch_id)
            write_batch_partition(bad, quarantine_path, batch_id)
        finally:
            classified.unpersist()

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or COLD_TRIGGER))
        .queryName(query_name)
        .start()
    )
