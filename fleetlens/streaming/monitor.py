"""Stream monitoring: ingest volume per topic and builds the hot path drops as late.

Ingest counts are stateless per micro-batch: each batch writes its own partial
counts as that batch's partition (a replayed batch replaces itself), and the
totals are summed on read. Late drops are the difference between what the hot
path received and what it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.windows import WINDOW, timed_builds
from fleetlens.sources.records import decode_events
from fleetlens.streaming.batches import guard_sink_checkpoint, write_batch_partition
from fleetlens.streaming.hot import latest_window_totals
from fleetlens.streaming.source import HOT_TRIGGER


def start_ingest_rate(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = WINDOW,
    query_name: str = "ingest_rate",
) -> StreamingQuery:
    """Per topic and broker-time window: records and payload bytes of each batch."""
    guard_sink_checkpoint(records.sparkSession, path, checkpoint, marker="")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        )
        write_batch_partition(
            counts.select(
                "topic",
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                "records",
                "payload_bytes",
            ),
            path,
            batch_id,
        )

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or HOT_TRIGGER))
        .queryName(query_name)
        .start()
    )


def ingest_rate(spark: SparkSession, path: str) -> DataFrame:
    """Final totals per topic and window, summed over all batches."""
    return (
        spark.read.parquet(path)
        .groupBy("topic", "window_start", "window_end")
        .agg(
            F.sum("records").cast("bigint").alias("records"),
            F.sum("payload_bytes").cast("bigint").alias("payload_bytes"),
        )
    )


def late_drops(records: DataFrame, changelog: DataFrame, window: str = WINDOW) -> DataFrame:
    """Builds that the hot path dropped as late, per window and pair (no rows if none).

    ``records`` are the broker records that the hot path has consumed and ``changelog`` what it
    emitted. What it received but does not show in its last totals was dropped; nothing is assumed
    about when its watermark moved.
    """
    received = (
        timed_builds(decode_events(records))
        .groupBy(F.window("timestamp", window).alias("w"), "platform", "hardware")
        .agg(F.count(F.lit(1)).alias("builds"))
        .select("w.start", "w.end", "platform", "hardware", "builds")
    )
    shown = latest_window_totals(changelog).select(
        F.col("window_start").alias("start"), F.col("window_end").alias("end"), "platform", "hardware", (-F.col("build_count")).alias("builds")
    )
    return (
        received.unionByName(shown)
        .groupBy(F.col("start").alias("window_start"), F.col("end").alias("window_end"), "platform", "hardware")
        .agg(F.sum("builds").cast("bigint").alias("dropped_builds"))
        .where(F.col("dropped_builds") > 0)
    )
