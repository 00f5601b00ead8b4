"""Exactly-once output of foreachBatch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of ``path``.

    Dynamic partition overwrite replaces only that partition, so a batch
    replayed after a failure rewrites its own rows and nothing else, and a
    partly written attempt is never visible next to the committed one.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a sink has written; no rows if none of its batches had any."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class SinkOwnedByAnotherCheckpoint(RuntimeError):
    """A file sink folder already holds batches committed under another checkpoint."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def guard_sink_checkpoint(
    spark: SparkSession, sink_path: str, checkpoint: str, marker: str = "_spark_metadata"
) -> None:
    """Refuse a fresh checkpoint on a folder that a sink already wrote to.

    Output is keyed by batch id: the file sink skips ids it has committed and
    the per-batch writers replace them, so a new checkpoint (whose ids start
    at 0 again) would silently drop or overwrite earlier output. Resume with
    the folder's checkpoint or write a new folder. ``marker`` is the entry
    whose presence shows earlier output ('' for the folder itself).
    """
    written = sink_path.rstrip("/") + (f"/{marker}" if marker else "")
    resumed = _exists(spark, checkpoint.rstrip("/") + "/offsets")
    if _exists(spark, written) and not resumed:
        raise SinkOwnedByAnotherCheckpoint(
            f"{sink_path} already holds committed batches of another checkpoint; "
            "resume with that checkpoint or write to a new folder"
        )
