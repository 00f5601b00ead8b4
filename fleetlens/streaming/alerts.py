"""Alerts on changes of a device pair's health band.

A minute raises an alert when it is closed, that is once the watermark has passed its end, and its band
differs from that of the pair's previous minute. Every micro-batch writes its alerts and the last band of
each pair under its own id, and starts from the bands of the batch before. A batch repeated after a
failure therefore reads the same bands and replaces its own output: each alert appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fleetlens.functions import health_band
from fleetlens.operators.windows import WINDOW
from fleetlens.streaming.batches import guard_sink_checkpoint, write_batch_partition
from fleetlens.streaming.hot import WATERMARK, live_health_stream
from fleetlens.streaming.source import HOT_TRIGGER

#: What a pair's first minute is compared with.
FIRST_BAND = "good"
PAIR = ["platform", "hardware"]
ALERT_SCHEMA = StructType(
    [
        StructField("platform", StringType()),
        StructField("hardware", StringType()),
        StructField("window_end", TimestampType()),
        StructField("old_band", StringType()),
        StructField("new_band", StringType()),
        StructField("build_count", LongType()),
        StructField("success_rate", DoubleType()),
    ]
)
BANDS = "platform string, hardware string, new_band string"


def closed_minutes(records: DataFrame, window: str = WINDOW, watermark: str = WATERMARK) -> DataFrame:
    """Health and band of each window and pair of a record stream, emitted once when the window is closed."""
    return live_health_stream(records, window, watermark).select(
        *PAIR, "window_end", health_band("success_rate").alias("new_band"), "build_count", "success_rate"
    )


def band_changes(minutes: DataFrame, bands: DataFrame) -> DataFrame:
    """The minutes at which a pair's band changed; ``bands`` holds each pair's band before them."""
    in_order = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("window_end"))
    before = F.coalesce(F.lag("new_band").over(in_order), F.lit(FIRST_BAND))
    rows = minutes.unionByName(bands, allowMissingColumns=True).withColumn("old_band", before)
    return rows.where(F.col("window_end").isNotNull() & (F.col("old_band") != F.col("new_band"))).select(*ALERT_SCHEMA.names)


def last_bands(minutes: DataFrame, bands: DataFrame) -> DataFrame:
    """Each pair's band after the given minutes."""
    rows = minutes.unionByName(bands, allowMissingColumns=True)
    at = F.struct(F.col("window_end").isNotNull(), "window_end")
    return rows.groupBy(*PAIR).agg(F.max_by("new_band", at).alias("new_band"))


def start_health_alerts(
    records: DataFrame, alerts_path: str, bands_path: str, checkpoint: str, trigger: dict | None = None, query_name: str = "alerts"
) -> StreamingQuery:
    """Start the stream that writes alerts to ``alerts_path`` and remembers bands in ``bands_path``."""
    for folder in (alerts_path, bands_path):
        guard_sink_checkpoint(records.sparkSession, folder, checkpoint, marker="")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bands = spark.read.schema(BANDS).parquet(f"{bands_path}/{batch_id - 1}") if batch_id else spark.createDataFrame([], BANDS)
        minutes = batch.persist()
        try:
            write_batch_partition(band_changes(minutes, bands), alerts_path, batch_id)
            last_bands(minutes, bands).write.mode("overwrite").parquet(f"{bands_path}/{batch_id}")
        finally:
            minutes.unpersist()

    return (
        closed_minutes(records)
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or HOT_TRIGGER))
        .queryName(query_name)
        .start()
    )
