"""The hot path's changelog as a compacted base and the micro-batches after it.

The hot query writes every micro-batch as a partition of its own, so its log grows for ever, while the live
view needs one row per device pair. A compaction reduces the base and all later batches to those rows and
writes them as a new base, named for the last batch it covers. The base takes effect in one step, when its
writer marks it as complete: readers take the newest complete base and only the batches after it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.windows import LIVE_TTL_SECONDS
from fleetlens.streaming.batches import read_or_empty
from fleetlens.streaming.hot import CHANGELOG_COLUMNS, CHANGELOG_SCHEMA, live_rows, read_changelog, remove_own_folder

#: Covered batches and replaced bases stay this long for readers that began before.
RETENTION_SECONDS = 3600


def newest_base(spark: SparkSession, base_path: str) -> tuple[int, str | None]:
    """The last batch that the newest complete base covers, and its folder; (-1, None) without a base."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base_path.rstrip('/')}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    folders = [status.getPath().getParent() for status in found or []]
    return max(((int(x.getName().split("-")[0]), x.toString()) for x in folders), default=(-1, None))


def read_live_log(spark: SparkSession, changelog_path: str, base_path: str) -> DataFrame:
    """The log's rows from which the live view is resolved, in the layout of ``read_changelog``."""
    covered, base = newest_base(spark, base_path)
    later = read_changelog(spark, changelog_path).where(F.col("batch_id") > covered)
    return later.unionByName(read_or_empty(spark, base, CHANGELOG_SCHEMA).select(*CHANGELOG_COLUMNS)) if base else later


def compact_live_log(
    spark: SparkSession, changelog_path: str, base_path: str, through: int, ttl_seconds: int = LIVE_TTL_SECONDS
) -> str | None:
    """Fold all batches up to ``through`` into a new base; returns its folder, or None if nothing is new.

    The base keeps each pair's newest window, unless it expired before the newest build seen. A later batch can
    only bring a newer window, newer totals of the same one, or an older window that the view ignores, so the
    live view at the newest build stays the same. Views at earlier instants need the log as it was.
    """
    if through <= newest_base(spark, base_path)[0]:
        return None
    rows = read_live_log(spark, changelog_path, base_path).where(F.col("batch_id") <= through)
    folder = f"{base_path.rstrip('/')}/{through:012d}-{uuid.uuid4().hex}"
    live_rows(rows, ttl_seconds=ttl_seconds).coalesce(1).write.parquet(folder)
    return folder


def compacting_sink(
    changelog_path: str,
    base_path: str,
    every: int = 240,
    ttl_seconds: int = LIVE_TTL_SECONDS,
    retention_seconds: float = RETENTION_SECONDS,
) -> Callable[[DataFrame, int], None]:
    """A sink of the hot query that compacts its changelog after every ``every`` batches.

    Covered batches and replaced bases are removed after ``retention_seconds``, if this run of the query wrote
    them. Those of earlier runs are left to the storage's retention policy; no reader opens them any more.
    """
    waiting: list[str] = []  # batches of this run that no base covers yet
    retired: list[tuple[float, str]] = []
    current: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting.append(f"{changelog_path.rstrip('/')}/batch_id={batch_id}")
        if (batch_id + 1) % every == 0:
            folder = compact_live_log(spark, changelog_path, base_path, batch_id, ttl_seconds)
            if folder:
                retired.extend((time.monotonic(), path) for path in [*waiting, *current])
                waiting.clear()
                current[:] = [folder]
        while retired and time.monotonic() - retired[0][0] >= retention_seconds:
            remove_own_folder(spark, retired.pop(0)[1])

    return sink
