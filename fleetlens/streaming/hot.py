"""The hot path: 1-minute event-time build health for the live view.

Builds are filtered before the watermark is declared, so only builds advance
it. The stateful aggregation runs in update mode: every micro-batch emits the
running totals of the windows it changed, open windows included. Each batch's
rows are written to a changelog as that batch's partition, so a batch
replayed after a failure replaces its own rows and changes nothing else. The
live store is then resolved from the changelog: per pair, the newest window
wins over a later write of an older window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fleetlens.functions import count_true, live_key, ratio
from fleetlens.operators.windows import LIVE_TTL_SECONDS, WINDOW, WINDOW_END_FORMAT, timed_builds
from fleetlens.sources.records import decode_events
from fleetlens.sources.writers import replace_table
from fleetlens.streaming.batches import guard_sink_checkpoint, read_or_empty, write_batch_partition
from fleetlens.streaming.source import HOT_TRIGGER

WATERMARK = "10 minutes"
STATE_PARTITIONS = 8

CHANGELOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("platform", StringType()),
        StructField("hardware", StringType()),
        StructField("build_count", LongType()),
        StructField("success_count", LongType()),
        StructField("avg_duration_seconds", DoubleType()),
        StructField("success_rate", DoubleType()),
        StructField("latest_build_ts", TimestampType()),
    ]
)
CHANGELOG_COLUMNS = CHANGELOG_SCHEMA.names


def live_health_stream(
    records: DataFrame, window: str = WINDOW, watermark: str = WATERMARK
) -> DataFrame:
    """Running per-window, per-pair build health of a record stream."""
    builds = timed_builds(decode_events(records)).withWatermark("timestamp", watermark)
    agg = builds.groupBy(F.window("timestamp", window), "platform", "hardware").agg(
        F.count(F.lit(1)).alias("build_count"),
        count_true("success").alias("success_count"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("timestamp").alias("latest_build_ts"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "platform",
        "hardware",
        "build_count",
        "success_count",
        "avg_duration_seconds",
        ratio("success_count", "build_count").alias("success_rate"),
        "latest_build_ts",
    )


def _state_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session sharing the context whose shuffle partitions pin the state layout."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def start_live_health(
    records: DataFrame,
    changelog_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = WINDOW,
    watermark: str = WATERMARK,
    extra_sinks: list[Callable[[DataFrame, int], None]] | None = None,
    query_name: str = "hot",
) -> StreamingQuery:
    """Start the hot query: window totals -> changelog (and any extra sinks).

    ``records`` must belong to a session made by :func:`hot_session` (or any
    session with the intended shuffle partitions): the state store layout is
    fixed by the checkpoint at the first start.
    """
    guard_sink_checkpoint(records.sparkSession, changelog_path, checkpoint, marker="")
    sinks = list(extra_sinks or [])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(batch.drop("batch_id"), changelog_path, batch_id)
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        live_health_stream(records, window, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or HOT_TRIGGER))
        .queryName(query_name)
        .start()
    )


def hot_session(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> SparkSession:
    """Session for the hot query with the state partition count it is checkpointed with."""
    return _state_session(spark, partitions)


def read_changelog(spark: SparkSession, changelog_path: str) -> DataFrame:
    """All rows the hot path emitted, with their batch ids."""
    return read_or_empty(spark, changelog_path, CHANGELOG_SCHEMA).select(*CHANGELOG_COLUMNS)


def latest_window_totals(changelog: DataFrame) -> DataFrame:
    """Per window and pair, the last running totals emitted (greatest batch id)."""
    picked = changelog.groupBy("window_start", "platform", "hardware").agg(
        F.max_by(
            F.struct(*[c for c in CHANGELOG_COLUMNS if c not in ("window_start", "platform", "hardware")]),
            "batch_id",
        ).alias("t")
    )
    return picked.select("window_start", "platform", "hardware", "t.*")


def _reference_time(changelog: DataFrame, as_of):
    if as_of is None:
        return changelog.agg(F.max("latest_build_ts")).scalar()
    return F.lit(str(as_of)).cast("timestamp")


def _newest_per_pair(totals: DataFrame, at, ttl_seconds: int) -> DataFrame:
    current = totals.where(F.col("window_start") <= at)
    newest = current.groupBy("platform", "hardware").agg(
        F.max_by(F.struct(*[c for c in CHANGELOG_COLUMNS if c not in ("platform", "hardware")]), "window_end").alias("w")
    )
    live = newest.where(F.col("w.window_end") > at - F.make_interval(secs=F.lit(ttl_seconds)))
    return live.select("platform", "hardware", "w.*")


def live_snapshot(
    changelog: DataFrame, as_of=None, ttl_seconds: int = LIVE_TTL_SECONDS
) -> DataFrame:
    """The live store resolved from the changelog: one row per pair.

    The newest window per pair wins (not the last written). ``as_of``
    defaults to the newest build time seen; windows starting after it are
    ignored, and a pair expires when its newest window ended ``ttl_seconds``
    before ``as_of`` or earlier.
    """
    newest = _newest_per_pair(latest_window_totals(changelog), _reference_time(changelog, as_of), ttl_seconds)
    return newest.select(
        "platform",
        "hardware",
        F.date_format("window_end", WINDOW_END_FORMAT).alias("window_end"),
        "build_count",
        "success_count",
        "success_rate",
        F.coalesce(F.col("avg_duration_seconds"), F.lit(0.0)).alias("avg_duration_seconds"),
    )


def live_rows(changelog: DataFrame, as_of=None, ttl_seconds: int = LIVE_TTL_SECONDS) -> DataFrame:
    """The changelog's rows that the live view still shows: each live pair's newest window, last totals."""
    totals = latest_window_totals(changelog)
    return _newest_per_pair(totals, _reference_time(changelog, as_of), ttl_seconds).select(*CHANGELOG_COLUMNS)


def compact_changelog(
    spark: SparkSession,
    changelog: DataFrame,
    base_dir: str,
    table: str = "live_changelog",
    as_of=None,
    ttl_seconds: int = LIVE_TTL_SECONDS,
) -> DataFrame:
    """Publish the changelog reduced to the rows the live store still shows.

    Per pair only the newest window's last emitted row survives, and pairs
    past expiry are dropped; the result replaces ``table`` whole.
    """
    replace_table(spark, live_rows(changelog, as_of, ttl_seconds), table, base_dir)
    return spark.table(table)


def kv_write_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """The hash writes a micro-batch makes in the key-value store, as text rows."""
    return batch.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("written_at"),
        live_key("platform", "hardware").alias("redis_key"),
        F.date_format("window_end", WINDOW_END_FORMAT).alias("window_end"),
        F.col("build_count").cast("string").alias("build_count"),
        F.col("success_rate").cast("string").alias("success_rate"),
        F.col("avg_duration_seconds").cast("string").alias("avg_duration_seconds"),
    )


def write_log_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Record the store's hash writes in a write log (one partition per batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(kv_write_rows(batch, batch_id).drop("batch_id"), path, batch_id)

    return sink


def newest_write_per_key(writes: DataFrame) -> DataFrame:
    """One write per key: that of its newest window."""
    newest = F.max_by(F.struct(*writes.columns), "window_end").alias("w")
    return writes.groupBy("redis_key").agg(newest).select("w.*")


def redis_hash_sink(
    host: str, port: int = 6379, ttl_seconds: int = LIVE_TTL_SECONDS
) -> Callable[[DataFrame, int], None]:
    """Write each window's totals as a Redis hash per pair with a rolling expiry.

    Executors write their own partitions (one pipelined connection per task);
    nothing is collected to the driver. Writes within a pair keep the newest
    window: a hash is only replaced when the incoming window end is not older.
    Needs the ``redis`` client on the executors.
    """

    def write_partition(rows) -> None:
        import redis

        rows = list(rows)  # one small row per device pair
        client = redis.Redis(host=host, port=port, decode_responses=True)
        pipe = client.pipeline(transaction=False)
        for row in rows:
            pipe.hget(row["redis_key"], "window_end")
        shown = pipe.execute()
        for row, current in zip(rows, shown, strict=True):
            if current is not None and current > row["window_end"]:
                continue
            pipe.hset(
                row["redis_key"],
                mapping={
                    "window_end": row["window_end"],
                    "build_count": row["build_count"] or "0",
                    "success_rate": row["success_rate"] or "0",
                    "avg_duration_seconds": row["avg_duration_seconds"] or "0",
                },
            )
            pipe.expire(row["redis_key"], ttl_seconds)
        pipe.execute()

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest_write_per_key(kv_write_rows(batch, batch_id)).foreachPartition(write_partition)

    return sink


STORE_COLUMNS = [
    "platform",
    "hardware",
    "window_start",
    "window_end",
    "build_count",
    "success_count",
    "avg_duration_seconds",
    "success_rate",
    "batch_id",
    "latest_build_ts",
]


def merge_into_store(store: DataFrame, batch: DataFrame, ttl_seconds: int = LIVE_TTL_SECONDS) -> DataFrame:
    """Upsert window totals into the keyed store: one row per pair.

    Per pair the newest window wins, and for the same window the later
    batch's running totals. The merge is a maximum, so applying the same
    batch twice changes nothing. Pairs whose window ended ``ttl_seconds``
    before the newest build seen are dropped.
    """
    rows = store.select(*STORE_COLUMNS).unionByName(batch.select(*STORE_COLUMNS))
    newest_seen = rows.agg(F.max("latest_build_ts")).scalar()
    merged = rows.groupBy("platform", "hardware").agg(
        F.max_by(
            F.struct(*[c for c in STORE_COLUMNS if c not in ("platform", "hardware")]),
            F.struct("window_end", "batch_id"),
        ).alias("s"),
        F.max("latest_build_ts").alias("_pair_latest"),
    )
    live = merged.where(F.col("s.window_end") > newest_seen - F.make_interval(secs=F.lit(ttl_seconds)))
    return live.select(
        "platform",
        "hardware",
        *[F.col(f"s.{c}").alias(c) for c in STORE_COLUMNS if c not in ("platform", "hardware", "latest_build_ts")],
        F.greatest(F.col("s.latest_build_ts"), F.lit(newest_seen)).alias("latest_build_ts"),
    )


def live_store_sink(
    spark: SparkSession, base_dir: str, table: str = "live_store", ttl_seconds: int = LIVE_TTL_SECONDS
) -> Callable[[DataFrame, int], None]:
    """Keep catalog table ``table`` as the live store, upserted every micro-batch.

    Each batch writes the merged store (a few rows per device pair) into a new
    version folder and repoints the table, so readers always see a whole
    version. The store's size is bounded by the number of pairs, not by the
    stream. Versions written by this sink in the same run are removed once
    two newer ones exist.
    """
    from fleetlens.sources.writers import replace_table

    written: list[str] = []
    empty = spark.createDataFrame(
        [],
        "platform string, hardware string, window_start timestamp, window_end timestamp, "
        "build_count bigint, success_count bigint, avg_duration_seconds double, "
        "success_rate double, batch_id bigint, latest_build_ts timestamp",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = session.table(table) if session.catalog.tableExists(table) else empty
        incoming = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        merged = merge_into_store(current, incoming, ttl_seconds).coalesce(1)
        written.append(replace_table(session, merged, table, base_dir))
        while len(written) > 3:
            remove_own_folder(session, written.pop(0))

    return sink


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling sink wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def read_live_store(spark: SparkSession, table: str = "live_store") -> DataFrame:
    """The live store in served form: window end as text, NULL mean duration as 0."""
    published = spark.catalog.tableExists(table)
    store = spark.table(table) if published else spark.createDataFrame([], CHANGELOG_SCHEMA)
    return store.select(
        "platform",
        "hardware",
        F.date_format("window_end", WINDOW_END_FORMAT).alias("window_end"),
        "build_count",
        "success_count",
        "success_rate",
        F.coalesce(F.col("avg_duration_seconds"), F.lit(0.0)).alias("avg_duration_seconds"),
    )
