"""What broke: breaking commits, the effect of a change, and suites with contradictory outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import count_true, ratio
from fleetlens.operators.staging import only_builds, only_tests


def breaking_commits(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per breakage of a branch on a device pair, with the commits that broke and repaired it.

    A breakage starts at a failed build right after a successful one and lasts until the next success.
    Builds are ordered by timestamp, event_id, failures before successes, then commit_sha, NULL first.
    Each (group, ``bucket``) slice of time is first reduced to its runs of equal outcomes, so that no
    group's builds are sorted in one task; only the runs are chained in time order.
    """
    group = ["branch", "platform", "hardware"]
    builds = only_builds(events).where("timestamp IS NOT NULL").select(
        *group, "timestamp", "event_id", "commit_sha",
        (~F.coalesce("success", F.lit(False))).alias("failed"),
        F.date_trunc(bucket, "timestamp").alias("bucket"),
    )
    order = ["timestamp", "event_id", F.col("failed").desc(), "commit_sha"]
    in_slice = Window.partitionBy(*group, "bucket").orderBy(*order)
    changed = F.col("failed") != F.lag("failed").over(in_slice)
    runs = (
        builds.withColumn("changed", F.coalesce(changed, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("changed").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*group, "bucket", "run", "failed")
        .agg(F.min(F.struct("timestamp", "event_id", "commit_sha")).alias("start"), F.count("*").alias("builds"))
    )
    in_group = Window.partitionBy(*group).orderBy("bucket", "run").rowsBetween(Window.unboundedPreceding, 0)
    failures = F.when(F.col("failed"), F.col("start"))
    periods = (
        runs.withColumn("period", F.count_if(~F.col("failed")).over(in_group))
        .groupBy(*group, "period")
        .agg(
            F.min(failures).alias("broken"),
            F.sum(F.when(F.col("failed"), F.col("builds"))).alias("failed_builds"),
            F.min(F.when(~F.col("failed"), F.col("start"))).alias("success"),
        )
        .withColumn("fixed", F.lead("success").over(Window.partitionBy(*group).orderBy("period")))
    )
    return periods.where("period > 0 AND broken IS NOT NULL").select(
        *group,
        F.col("broken.timestamp").alias("broken_at"),
        F.col("broken.event_id").alias("event_id"),
        F.col("broken.commit_sha").alias("broken_by"),
        "failed_builds",
        F.col("fixed.timestamp").alias("fixed_at"),
        F.col("fixed.commit_sha").alias("fixed_by"),
    )


def change_impact(events: DataFrame, change_at: str, days: int = 7) -> DataFrame:
    """Per platform: builds, mean queue time and success rate in the ``days`` before and after a change."""
    at = F.lit(change_at).cast("timestamp")
    span = F.make_dt_interval(hours=F.lit(24 * days))
    builds = only_builds(events).where((F.col("timestamp") >= at - span) & (F.col("timestamp") < at + span))
    periods = {"before": F.col("timestamp") < at, "after": F.col("timestamp") >= at}

    def both(name: str, measure) -> list[Column]:
        return [measure(period, inside).alias(f"{name}_{period}") for period, inside in periods.items()]

    sums = builds.groupBy("platform").agg(
        *both("builds", lambda _, inside: F.count_if(inside)),
        *both("mean_queue_seconds", lambda _, inside: F.avg(F.when(inside, F.col("queue_seconds")))),
        *both("successes", lambda _, inside: F.count_if(inside & F.coalesce("success", F.lit(False)))),
    )
    rated = sums.select("*", *both("success_rate", lambda period, _: ratio(f"successes_{period}", f"builds_{period}")))
    return rated.select(
        "platform", "builds_before", "builds_after", "mean_queue_seconds_before", "mean_queue_seconds_after",
        (F.col("mean_queue_seconds_after") - F.col("mean_queue_seconds_before")).alias("queue_change_seconds"),
        "success_rate_before", "success_rate_after",
        (F.col("success_rate_after") - F.col("success_rate_before")).alias("success_rate_change"),
    )


def flaky_by_outcome(events: DataFrame) -> DataFrame:
    """Per suite and device pair: commits tested more than once, and those that both passed and failed.

    ``unlabelled_commits`` are flaky commits of which no run carries the flaky label. A run belongs to
    the commits of its build. Repeated rows change nothing.
    """
    pair = ["suite", "platform", "hardware"]
    commits = only_builds(events).where("event_id IS NOT NULL AND commit_sha IS NOT NULL")
    commits = commits.select(F.col("event_id").alias("build_event_id"), F.col("commit_sha").alias("commit")).distinct()
    runs = only_tests(events).where("event_id IS NOT NULL AND passed IS NOT NULL")
    tested = (
        runs.select(*pair, "event_id", "build_event_id", "passed", "flaky")
        .join(commits, "build_event_id")
        .groupBy(*pair, "commit")
        .agg(
            (F.min("event_id") != F.max("event_id")).alias("retested"),
            (F.max("passed") & ~F.min("passed")).alias("is_flaky"),
            F.coalesce(F.max("flaky"), F.lit(False)).alias("labelled"),
        )
        .where("retested")
        .withColumn("missed", F.col("is_flaky") & ~F.col("labelled"))
    )
    return (
        tested.groupBy(*pair)
        .agg(
            F.count("*").alias("retested_commits"),
            count_true("is_flaky").alias("flaky_commits"),
            count_true("missed").alias("unlabelled_commits"),
        )
        .withColumn("flaky_share", ratio("flaky_commits", "retested_commits"))
    )
