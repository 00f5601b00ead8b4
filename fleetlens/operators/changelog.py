"""Analyses of the live store's write log: key hygiene, history and replay.

The log grows with every micro-batch, so each analysis is a keyed
aggregation. Replaying the dashboard over time is done per (key, hour)
bucket and a running maximum over a key's buckets, whose number is bounded
by the time span rather than by the number of writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import (
    live_key_hardware,
    live_key_platform,
    ratio_or_zero,
)
from fleetlens.operators.live import surviving_writes
from fleetlens.operators.percentiles import with_percentiles
from fleetlens.operators.staging import AsOf
from fleetlens.operators.windows import LIVE_TTL_SECONDS
from fleetlens.schema import LIVE_KEY_PREFIX, LIVE_WRITE_COLUMNS


def live_key_parse(writes: DataFrame) -> DataFrame:
    """Every distinct store key, split into platform and hardware, with a well-formedness flag.

    A key is well formed when it has the build-health prefix, exactly four
    ':'-parts, and neither part is empty or the text 'None'.
    """
    keys = writes.groupBy("redis_key").agg(F.count(F.lit(1)).alias("writes"))
    platform = live_key_platform("redis_key")
    hardware = live_key_hardware("redis_key")
    parts = F.size(F.split("redis_key", ":", -1))
    is_bh = F.col("redis_key").startswith(LIVE_KEY_PREFIX)

    def usable(part):
        return part.isNotNull() & (part != "") & (part != "None")

    return keys.select(
        "redis_key",
        "writes",
        parts.alias("parts"),
        is_bh.alias("is_build_health"),
        platform.alias("platform"),
        hardware.alias("hardware"),
        (is_bh & (parts == 4) & usable(platform) & usable(hardware)).alias("well_formed"),
    )


def live_changelog_compaction(
    writes: DataFrame, as_of: AsOf = None, ttl_seconds: int = LIVE_TTL_SECONDS
) -> DataFrame:
    """The one surviving write per live key (any prefix), columns unchanged."""
    return surviving_writes(writes, as_of, ttl_seconds, build_health_only=False).select(
        *LIVE_WRITE_COLUMNS
    )


def live_window_history(writes: DataFrame) -> DataFrame:
    """Per pair and window: how often it was written and its last written totals."""
    own = writes.where(
        F.col("redis_key").startswith(LIVE_KEY_PREFIX) & F.col("window_end").isNotNull()
    )
    per_window = own.groupBy("redis_key", "window_end").agg(
        F.count(F.lit(1)).alias("writes"),
        F.max_by(
            F.struct("build_count", "success_rate", "avg_duration_seconds"), "written_at"
        ).alias("w"),
    )
    return per_window.select(
        live_key_platform("redis_key").alias("platform"),
        live_key_hardware("redis_key").alias("hardware"),
        "window_end",
        "writes",
        F.col("w.build_count").try_cast("bigint").alias("build_count"),
        F.col("w.success_rate").try_cast("double").alias("success_rate"),
        F.col("w.avg_duration_seconds").try_cast("double").alias("avg_duration_seconds"),
    )


def _next_hour(ts):
    """The first whole UTC hour at or after an instant."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def fleet_summary_timeline(writes: DataFrame, ttl_seconds: int = LIVE_TTL_SECONDS) -> DataFrame:
    """What the dashboard headline showed at every whole hour of the log.

    A write is visible from the first hour at or after it. Per (key, hour) we
    keep the best write and the latest write time; a running maximum over the
    key's hours gives the value shown, and the key stays live for the hours
    before its latest write + ttl, up to its next written hour.
    """
    hour = _next_hour(F.col("written_at"))
    own = writes.where(F.col("redis_key").startswith(LIVE_KEY_PREFIX)).select(
        "redis_key",
        hour.alias("hour"),
        "written_at",
        F.struct(
            F.col("window_end").isNotNull().alias("has_window"),
            F.coalesce("window_end", F.lit("")).alias("window_end"),
            F.col("written_at"),
            F.coalesce(F.col("build_count").try_cast("bigint"), F.lit(0)).alias("build_count"),
            F.coalesce(F.col("success_rate").try_cast("double"), F.lit(0.0)).alias("success_rate"),
        ).alias("best"),
    )
    buckets = own.groupBy("redis_key", "hour").agg(
        F.max("best").alias("best"), F.max("written_at").alias("last_write")
    )
    by_key = Window.partitionBy("redis_key").orderBy("hour")
    running = buckets.select(
        "redis_key",
        "hour",
        F.max("best").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("shown"),
        (F.col("last_write") + F.make_interval(secs=F.lit(ttl_seconds))).alias("expires"),
        F.lead("hour").over(by_key).alias("next_hour"),
    )
    # Live hours of a bucket: [hour, min(next written hour, expiry)), whole hours.
    last_live = F.least(
        F.coalesce(F.col("next_hour"), F.col("expires")), F.col("expires")
    ) - F.expr("INTERVAL 1 MICROSECOND")
    last_hour = F.date_trunc("hour", last_live)
    live_hours = running.where(last_hour >= F.col("hour")).select(
        F.explode(F.sequence(F.col("hour"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("as_of"),
        F.col("shown.build_count").alias("build_count"),
        F.col("shown.success_rate").alias("success_rate"),
    )
    per_hour = live_hours.groupBy("as_of").agg(
        F.sum("build_count").alias("total_builds"),
        F.sum(F.col("build_count") * F.col("success_rate")).alias("_ok"),
        F.count(F.lit(1)).alias("active_combos"),
    )
    span = writes.agg(
        _next_hour(F.min("written_at")).alias("first"), _next_hour(F.max("written_at")).alias("last")
    )
    hours = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("as_of")
    )
    return hours.join(per_hour, "as_of", "left").select(
        "as_of",
        F.coalesce("total_builds", F.lit(0)).cast("bigint").alias("total_builds"),
        ratio_or_zero("_ok", "total_builds").alias("success_rate"),
        F.coalesce("active_combos", F.lit(0)).cast("bigint").alias("active_combos"),
    )


def live_write_freshness(writes: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per UTC date of writing: how far writes trail (or lead) the window they carry.

    lag = written_at - window end. A negative lag is a running total of a
    still-open window; a lag beyond ``late_seconds`` is a late event
    reopening an old window. Writes without a parseable window end are
    counted apart.
    """
    own = writes.where(F.col("redis_key").startswith(LIVE_KEY_PREFIX))
    window_end = F.try_to_timestamp("window_end", F.lit("yyyy-MM-dd HH:mm:ss"))
    lagged = own.select(
        F.to_date("written_at").alias("write_date"),
        ((F.unix_micros("written_at") - F.unix_micros(window_end)) / 1_000_000.0).alias("lag"),
    )
    totals = lagged.groupBy("write_date").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(F.col("lag").isNull()).alias("unparsed_windows"),
        F.count_if(F.col("lag") < 0).alias("open_window_writes"),
        F.count_if(F.col("lag") > late_seconds).alias("late_writes"),
        F.max("lag").alias("max_lag_seconds"),
    )
    wanted = {"p50_lag_seconds": 0.5, "p95_lag_seconds": 0.95}
    counts = ["writes", "unparsed_windows", "open_window_writes", "late_writes"]
    return with_percentiles(totals, lagged, ["write_date"], "lag", wanted).select(
        "write_date", *counts, *wanted, "max_lag_seconds"
    )


def live_outages(writes: DataFrame, ttl_seconds: int = LIVE_TTL_SECONDS) -> DataFrame:
    """Stretches in which a device pair seen before was gone from the live view.

    A write keeps its key live for ``ttl_seconds``. Writes in one slot of that length leave no gap between them,
    so a slot's first and last write are enough, and no key's whole history is sorted in one task. An outage
    still going on at the newest write of the log has no end.
    """
    slot = F.floor(F.unix_micros("written_at") / (ttl_seconds * 1_000_000))
    slots = writes.where(F.col("redis_key").startswith(LIVE_KEY_PREFIX)).groupBy("redis_key", slot.alias("slot"))
    slots = slots.agg(F.min("written_at").alias("first"), F.max("written_at").alias("last"))
    gone_at = F.col("last") + F.make_interval(secs=F.lit(ttl_seconds))
    back_at = F.lead("first").over(Window.partitionBy("redis_key").orderBy("slot"))
    gaps = slots.select("redis_key", gone_at.alias("gone_at"), back_at.alias("back_at"))
    newest = writes.agg(F.max("written_at").alias("newest"))
    over = F.col("back_at") > F.col("gone_at")
    return (
        gaps.join(F.broadcast(newest))  # one row
        .where(over | (F.col("back_at").isNull() & (F.col("gone_at") <= F.col("newest"))))
        .select(
            live_key_platform("redis_key").alias("platform"),
            live_key_hardware("redis_key").alias("hardware"),
            "gone_at",
            "back_at",
            ((F.unix_micros("back_at") - F.unix_micros("gone_at")) / 1_000_000.0).alias("outage_seconds"),
        )
    )
