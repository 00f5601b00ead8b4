"""Event-time windowed build health, shared by the batch and the streaming hot path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import count_true, ratio
from fleetlens.operators.staging import AsOf, as_of_col, only_builds

WINDOW = "1 minute"
LIVE_TTL_SECONDS = 3600
WINDOW_END_FORMAT = "yyyy-MM-dd HH:mm:ss"


def timed_builds(events: DataFrame) -> DataFrame:
    """Builds (event_type exactly 'build') that have an event time."""
    return only_builds(events).where(F.col("timestamp").isNotNull())


def window_aggregates(builds: DataFrame, window: str = WINDOW) -> DataFrame:
    """Grouped per tumbling window and device pair, keeping the window struct.

    Windows are [start, end) aligned to the epoch, so a build exactly on a
    boundary opens the later window. Usable on a streaming frame.
    """
    return builds.groupBy(F.window("timestamp", window), "platform", "hardware").agg(
        F.count(F.lit(1)).alias("build_count"),
        count_true("success").alias("success_count"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )


def flatten_windows(agg: DataFrame) -> DataFrame:
    """Window struct -> window_start / window_end columns, plus the success rate."""
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "platform",
        "hardware",
        "build_count",
        "success_count",
        "avg_duration_seconds",
        ratio("success_count", "build_count").alias("success_rate"),
    )


def windowed_build_health(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per window and device pair: builds, successes, mean duration, success rate."""
    return flatten_windows(window_aggregates(timed_builds(events), window))


def newest_window_per_pair(windows: DataFrame) -> DataFrame:
    """Each pair's window with the greatest end (NULL pair parts are groups)."""
    picked = windows.groupBy("platform", "hardware").agg(
        F.max_by(
            F.struct(
                "window_end",
                "build_count",
                "success_count",
                "success_rate",
                "avg_duration_seconds",
            ),
            "window_end",
        ).alias("w")
    )
    return picked.select("platform", "hardware", "w.*")


def live_from_events(
    events: DataFrame,
    as_of: AsOf,
    window: str = WINDOW,
    ttl_seconds: int = LIVE_TTL_SECONDS,
) -> DataFrame:
    """The live per-pair view at ``as_of`` rebuilt from the event lake.

    Each pair shows its newest window among builds at or before ``as_of``;
    a pair expires once that window ended ``ttl_seconds`` before ``as_of``.
    Only windows ending after the cut-off can survive, so builds older than
    cut-off minus one window are filtered before anything else; on a lake
    partitioned or sorted by time that filter skips almost all the data.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    at = as_of_col(as_of)
    cutoff = at - F.make_interval(secs=F.lit(ttl_seconds))
    earliest = cutoff - F.expr(f"INTERVAL {window}")
    builds = timed_builds(events).where(
        (F.col("timestamp") <= at) & (F.col("timestamp") >= earliest)
    )
    windows = flatten_windows(window_aggregates(builds, window)).where(
        F.col("window_end") > cutoff
    )
    newest = newest_window_per_pair(windows)
    return newest.select(
        "platform",
        "hardware",
        F.date_format("window_end", WINDOW_END_FORMAT).alias("window_end"),
        "build_count",
        "success_count",
        "success_rate",
        F.coalesce("avg_duration_seconds", F.lit(0.0)).alias("avg_duration_seconds"),
    )
