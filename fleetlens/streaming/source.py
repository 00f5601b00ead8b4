"""Stream sources with the broker record columns.

In production records come from Kafka, one topic per platform. Offline (tests,
backfills from an archived topic dump) the same six columns are read as a file
stream from Parquet files of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import RECORD_COLUMNS, RECORD_SCHEMA

TOPIC_PATTERN = "fleet.events.*"
COLD_TRIGGER = {"processingTime": "30 seconds"}
HOT_TRIGGER = {"processingTime": "15 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}


def read_event_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    pattern: str = TOPIC_PATTERN,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to every topic matching ``pattern``; a first start skips history.

    ``min_partitions`` splits hot broker partitions into more Spark tasks
    (one key per topic would otherwise put a whole platform in one task), and
    ``max_offsets_per_trigger`` bounds a micro-batch after downtime. Needs the
    Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", pattern)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*RECORD_COLUMNS)


def read_record_files(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """A file stream of broker records: every matching Parquet file in ``folder``.

    The stream watches a folder (a single-file path cannot be streamed);
    ``glob`` selects the record files inside it. With ``pattern``, only records whose
    whole topic name matches that regular expression are read, as from a broker.
    """
    reader = (
        spark.readStream.schema(RECORD_SCHEMA)
        .format("parquet")
        .option("pathGlobFilter", glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(folder).select(*RECORD_COLUMNS)
    return records.where(F.col("topic").rlike(f"^(?:{pattern})$")) if pattern else records
