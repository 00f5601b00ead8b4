"""The live view served from the key-value store's write log.

Each hash write by the hot path is one row of the log. A key's live value is
its write with the newest window (window_end text order, NULL lowest), then
the latest write, and a key expires ``ttl`` seconds after its latest write.
All lookups are single aggregations keyed by the store key, combined
map-side, so a hot key never gathers its writes into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import (
    health_band,
    live_key_hardware,
    live_key_platform,
    percent_label,
    ratio_or_zero,
    seconds_label,
)
from fleetlens.operators.staging import AsOf, as_of_col
from fleetlens.operators.windows import LIVE_TTL_SECONDS
from fleetlens.schema import LIVE_KEY_PREFIX, LIVE_WRITE_COLUMNS

LIVE_COLUMNS = [
    "platform",
    "hardware",
    "window_end",
    "build_count",
    "success_rate",
    "avg_duration_seconds",
]


def _newest_write_order() -> Column:
    """Sort key of writes: newest window first (NULL lowest), then latest write."""
    return F.struct(
        F.col("window_end").isNotNull(),
        F.coalesce(F.col("window_end"), F.lit("")),
        F.col("written_at"),
    )


def _as_of_or_latest(writes: DataFrame, as_of: AsOf | Column) -> Column:
    """A given instant, or the latest write of the log as a scalar subquery."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is not None:
        return as_of_col(as_of)
    return writes.agg(F.max("written_at")).scalar()


def surviving_writes(
    writes: DataFrame,
    as_of: AsOf | Column = None,
    ttl_seconds: int = LIVE_TTL_SECONDS,
    build_health_only: bool = True,
) -> DataFrame:
    """Per live key, the one write it shows at ``as_of`` (all seven columns).

    ``as_of`` defaults to the latest write in the log. Writes after it do not
    count; a key is live while as_of is before its latest write + ttl.
    """
    at = _as_of_or_latest(writes, as_of)
    seen = writes.where(F.col("written_at") <= at)
    if build_health_only:
        seen = seen.where(F.col("redis_key").startswith(LIVE_KEY_PREFIX))
    per_key = seen.groupBy("redis_key").agg(
        F.max("written_at").alias("_last_write"),
        F.max_by(F.struct(*LIVE_WRITE_COLUMNS), _newest_write_order()).alias("w"),
    )
    live = per_key.where(at < F.col("_last_write") + F.make_interval(secs=F.lit(ttl_seconds)))
    return live.select("w.*")


def typed_live_rows(writes: DataFrame) -> DataFrame:
    """Store text -> served types: key parts split out, NULL numbers read as 0."""
    return writes.select(
        live_key_platform("redis_key").alias("platform"),
        live_key_hardware("redis_key").alias("hardware"),
        F.coalesce(F.col("window_end"), F.lit("")).alias("window_end"),
        F.coalesce(F.col("build_count").try_cast("bigint"), F.lit(0)).alias("build_count"),
        F.coalesce(F.col("success_rate").try_cast("double"), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.col("avg_duration_seconds").try_cast("double"), F.lit(0.0)).alias(
            "avg_duration_seconds"
        ),
    )


def live_build_health(
    writes: DataFrame, as_of: AsOf = None, ttl_seconds: int = LIVE_TTL_SECONDS
) -> DataFrame:
    """Current live build health of every device pair; expired pairs skipped."""
    return typed_live_rows(surviving_writes(writes, as_of, ttl_seconds))


def live_health_for(
    writes: DataFrame,
    platform: str,
    hardware: str,
    as_of: AsOf = None,
    ttl_seconds: int = LIVE_TTL_SECONDS,
) -> DataFrame:
    """The live row of one pair, or no rows when it is absent or expired.

    The pair's key is matched before aggregating, so only its writes are read.
    """
    key = f"{LIVE_KEY_PREFIX}{platform}:{hardware}"
    at = _as_of_or_latest(writes, as_of)
    own = writes.where(F.col("redis_key") == key)
    rows = typed_live_rows(surviving_writes(own, at, ttl_seconds))
    return rows.where((F.col("platform") == platform) & (F.col("hardware") == hardware))


def fleet_summary(live: DataFrame) -> DataFrame:
    """Dashboard headline: one row, also on empty input.

    Success is weighted by builds; the mean duration is the plain mean of the
    pairs' means, as the dashboard shows it.
    """
    totals = live.agg(
        F.coalesce(F.sum("build_count"), F.lit(0)).cast("bigint").alias("total_builds"),
        F.sum(F.col("build_count") * F.col("success_rate")).alias("_ok"),
        F.coalesce(F.avg("avg_duration_seconds"), F.lit(0.0)).alias("avg_duration_seconds"),
        F.count(F.lit(1)).alias("active_combos"),
        F.count_distinct("platform").alias("platform_count"),
    )
    rate = ratio_or_zero("_ok", "total_builds")
    return totals.select(
        "total_builds",
        rate.alias("success_rate"),
        "avg_duration_seconds",
        "active_combos",
        "platform_count",
        health_band(rate).alias("band"),
    )


def _weighted(live: DataFrame, keys: list[str]) -> DataFrame:
    grouped = live.groupBy(*keys) if keys else live
    return grouped.agg(
        F.coalesce(F.sum("build_count"), F.lit(0)).cast("bigint").alias("builds"),
        F.sum(F.col("build_count") * F.col("success_rate")).alias("_ok"),
    ).withColumn("success_rate", ratio_or_zero("_ok", "builds"))


def platform_breakdown(live: DataFrame) -> DataFrame:
    """Build-weighted live success per platform, worst first."""
    return (
        _weighted(live, ["platform"])
        .select("platform", "builds", "success_rate", health_band("success_rate").alias("band"))
        .orderBy("success_rate", "platform")
    )


def worst_first(live: DataFrame) -> DataFrame:
    """Live pairs with their band, from the worst success rate."""
    return live.select(*LIVE_COLUMNS, health_band("success_rate").alias("band")).orderBy(
        "success_rate", "platform", "hardware"
    )


def live_health_bands(live: DataFrame) -> DataFrame:
    """Bands per pair, per platform (weighted) and overall (weighted, always one row)."""
    pairs = live.select(
        F.lit("pair").alias("level"), "platform", "hardware", "success_rate"
    )
    platforms = _weighted(live, ["platform"]).select(
        F.lit("platform").alias("level"),
        "platform",
        F.lit(None).cast("string").alias("hardware"),
        "success_rate",
    )
    overall = _weighted(live, []).select(
        F.lit("overall").alias("level"),
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("hardware"),
        "success_rate",
    )
    return (
        pairs.unionByName(platforms)
        .unionByName(overall)
        .withColumn("band", health_band("success_rate"))
    )


def display_labels(live: DataFrame) -> DataFrame:
    """Live-table labels: '66.7%' success and whole-second mean duration."""
    return live.select(
        "platform",
        "hardware",
        percent_label("success_rate").alias("rate_label"),
        seconds_label("avg_duration_seconds").alias("duration_label"),
    )
