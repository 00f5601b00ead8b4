"""Batch scans of the event lake, the broker record log and the live write log.

Each reader applies the declared schema instead of inferring one, so a batch
job sees the same 16 typed columns whatever the files would suggest. Spark's
file listing skips hidden and underscore files, and a folder written by a
streaming file sink is read through its commit log, so files of unfinished
writes are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import EVENT_SCHEMA, LIVE_WRITE_SCHEMA, RECORD_SCHEMA

# File names of the three tables inside a data folder.
TABLE_FILES = {
    "fleet_lake": "fleet_lake.parquet",
    "fleet_records": "fleet_records.parquet",
    "live_writes": "live_writes.parquet",
}


def table_path(data_dir: str, table: str) -> str:
    """Path of one of the tables inside a data folder."""
    return data_dir.rstrip("/") + "/" + TABLE_FILES[table]


def read_lake(spark: SparkSession, path: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """Every row of the event lake with the fixed 16-column schema, unfiltered.

    ``partitions`` names partition columns of the folder (such as event_date) to read as well.
    """
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_SCHEMA.names, *partitions)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Broker records (topic, partition, offset, timestamp, key, value)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_live_writes(spark: SparkSession, path: str) -> DataFrame:
    """The live store's write log, one row per hash write."""
    return spark.read.schema(LIVE_WRITE_SCHEMA).parquet(path)
