"""How many devices of a pair are busy at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import utc_date
from fleetlens.operators.staging import only_builds

PAIR = ["platform", "hardware"]
#: A build is taken to end after a century at the latest, which keeps its end a valid instant.
LONGEST_SECONDS = 100 * 365 * 86_400


def farm_peak_load(events: DataFrame) -> DataFrame:
    """Per UTC date and device pair: builds started, and the most that ran at once at any of their starts.

    A build adds one at its start and takes one away at its end. Each day's changes are summed up first, which
    gives the builds still running from earlier days; a pair's days are then worked out apart from each other.
    Repeated events count once, with their longest duration. Builds without an id, a time or a positive finite
    duration are left out.
    """
    seconds = F.col("duration_seconds")
    usable = F.col("event_id").isNotNull() & F.col("timestamp").isNotNull() & (seconds > 0) & (seconds < float("inf"))
    builds = only_builds(events).where(usable).groupBy("event_id", "timestamp", *PAIR).agg(F.max(seconds).alias("seconds"))
    lasting = F.round(F.least("seconds", F.lit(float(LONGEST_SECONDS))) * 1_000_000).cast("long")
    begins = F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ends = F.struct(F.timestamp_micros(F.unix_micros("timestamp") + lasting).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    changes = builds.select(*PAIR, F.inline(F.array(begins, ends))).groupBy(*PAIR, "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )
    changes = changes.withColumn("build_date", utc_date("at"))

    days = changes.groupBy(*PAIR, "build_date").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(*PAIR).orderBy("build_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*PAIR, "build_date", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"))
    # The builds carried into a day come before all its instants.
    rows = changes.unionByName(carried.select("*", F.lit(None).cast("timestamp").alias("at"), F.lit(0).alias("started")))
    so_far = Window.partitionBy(*PAIR, "build_date").orderBy(F.asc_nulls_first("at"))
    running = rows.withColumn("running", F.sum("change").over(so_far)).where("started > 0")
    peak = F.max(F.struct("running", (-F.unix_micros("at")).alias("before")))
    return running.groupBy("build_date", *PAIR).agg(F.sum("started").alias("builds"), peak.alias("peak")).select(
        "build_date", *PAIR, "builds", F.col("peak.running").alias("peak_running"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )
