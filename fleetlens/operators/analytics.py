"""Build and test analytics beyond the two marts.

All of these are keyed aggregations (partial + final) or joins of small
aggregates back onto rows. Orderings within a device pair (failure streaks)
are computed per (pair, time bucket) and then combined across a pair's
buckets, so a pair holding a large share of all builds is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import count_true, exact_percentile, health_band, ratio, utc_date
from fleetlens.operators.percentiles import with_percentiles
from fleetlens.operators.staging import AsOf, only_builds, only_tests, trailing_days

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Relative accuracy of the approximate quantiles: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _builds_with_date(events: DataFrame) -> DataFrame:
    return only_builds(events).withColumn("build_date", utc_date("timestamp"))


def pair_daily_build_health(events: DataFrame) -> DataFrame:
    """Per UTC date and device pair: counts, success rate, mean and exact p95 duration."""
    return (
        _builds_with_date(events)
        .groupBy("build_date", "platform", "hardware")
        .agg(
            F.count(F.lit(1)).alias("build_count"),
            count_true("success").alias("success_count"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
            exact_percentile("duration_seconds", 0.95).alias("p95_duration_seconds"),
        )
        .select(
            "build_date",
            "platform",
            "hardware",
            "build_count",
            "success_count",
            ratio("success_count", "build_count").alias("success_rate"),
            "avg_duration_seconds",
            "p95_duration_seconds",
        )
    )


def hourly_build_health(events: DataFrame) -> DataFrame:
    """Per UTC hour and platform over all history."""
    builds = only_builds(events).where(F.col("timestamp").isNotNull())
    return (
        builds.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "platform")
        .agg(
            F.count(F.lit(1)).alias("build_count"),
            count_true("success").alias("success_count"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
        )
        .select(
            "hour_start",
            "platform",
            "build_count",
            "success_count",
            ratio("success_count", "build_count").alias("success_rate"),
            "avg_duration_seconds",
        )
    )


def branch_build_health(events: DataFrame) -> DataFrame:
    """Per UTC date and source branch (exact text): builds and success rate."""
    return (
        _builds_with_date(events)
        .groupBy("build_date", "branch")
        .agg(
            F.count(F.lit(1)).alias("build_count"),
            count_true("success").alias("success_count"),
        )
        .withColumn("success_rate", ratio("success_count", "build_count"))
    )


def signing_failure_rate(events: DataFrame) -> DataFrame:
    """Per UTC date and platform: share of successful builds whose signing failed."""
    ok = _builds_with_date(events).where(F.col("success") == F.lit(True))
    return (
        ok.groupBy("build_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("successful_builds"),
            F.count_if(~F.coalesce(F.col("signing_ok"), F.lit(False))).alias("signing_failures"),
        )
        .withColumn("signing_failure_rate", ratio("signing_failures", "successful_builds"))
    )


def queue_time_trend(events: DataFrame) -> DataFrame:
    """Per platform: mean queue wait and the least-squares slope of daily means.

    Each date weighs equally in the slope; it is NULL with fewer than 2 dates.
    """
    builds = only_builds(events).where(
        F.col("timestamp").isNotNull() & F.col("queue_seconds").isNotNull()
    )
    daily = builds.groupBy("platform", utc_date("timestamp").alias("d")).agg(
        F.sum("queue_seconds").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return daily.groupBy("platform").agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_queue_seconds"),
        F.regr_slope(
            (F.col("_sum") / F.col("_n")), F.unix_date("d").cast("double")
        ).alias("slope_seconds_per_day"),
    )


def commit_build_outcomes(events: DataFrame) -> DataFrame:
    """Per commit: builds, successes, platforms, first and last build, all failed."""
    builds = only_builds(events).where(F.col("commit_sha").isNotNull())
    return (
        builds.groupBy("commit_sha")
        .agg(
            F.count(F.lit(1)).alias("builds"),
            count_true("success").alias("successful_builds"),
            F.count_distinct("platform").alias("platforms"),
            F.min("timestamp").alias("first_build_ts"),
            F.max("timestamp").alias("last_build_ts"),
        )
        .withColumn("all_failed", F.col("successful_builds") == 0)
    )


def unhealthy_pairs(events: DataFrame, as_of: AsOf = None, days: int = 7) -> DataFrame:
    """Pairs whose trailing-days success rate is below the good band, worst first."""
    recent = trailing_days(_builds_with_date(events), "build_date", days, as_of)
    per_pair = (
        recent.groupBy("platform", "hardware")
        .agg(F.count(F.lit(1)).alias("build_count"), count_true("success").alias("_ok"))
        .select(
            "platform",
            "hardware",
            "build_count",
            ratio("_ok", "build_count").alias("success_rate"),
        )
        .withColumn("band", health_band("success_rate"))
    )
    return per_pair.where(F.col("band") != "good").orderBy("success_rate", "platform", "hardware")


def duration_outliers(events: DataFrame) -> DataFrame:
    """Builds slower than the exact p95 of their (UTC date, platform) group.

    The per-group p95 table is joined back with NULL-safe keys; AQE broadcasts
    it when it is small and otherwise splits skewed partitions of the builds.
    """
    builds = _builds_with_date(events)
    p95 = builds.groupBy("build_date", "platform").agg(
        exact_percentile("duration_seconds", 0.95).alias("p95_duration_seconds")
    )
    p95 = p95.select(
        F.col("build_date").alias("_d"), F.col("platform").alias("_p"), "p95_duration_seconds"
    )
    joined = builds.join(
        p95,
        builds["build_date"].eqNullSafe(p95["_d"]) & builds["platform"].eqNullSafe(p95["_p"]),
        "inner",
    )
    return joined.where(F.col("duration_seconds") > F.col("p95_duration_seconds")).select(
        "event_id", "build_date", "platform", "hardware", "duration_seconds", "p95_duration_seconds"
    )


def weekly_duration_change(events: DataFrame) -> DataFrame:
    """Per Monday-started UTC week and platform: exact p95 and its change on the week before."""
    builds = only_builds(events).where(F.col("timestamp").isNotNull())
    weekly = builds.groupBy(
        F.to_date(F.date_trunc("week", "timestamp")).alias("week_start"), "platform"
    ).agg(
        F.count(F.lit(1)).alias("build_count"),
        exact_percentile("duration_seconds", 0.95).alias("p95_duration_seconds"),
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("_w"),
        F.col("platform").alias("_p"),
        F.col("p95_duration_seconds").alias("prev_p95_duration_seconds"),
    )
    joined = weekly.join(
        prev,
        (weekly["week_start"] == prev["_w"]) & weekly["platform"].eqNullSafe(prev["_p"]),
        "left",
    )
    change = F.when(
        F.col("prev_p95_duration_seconds") != 0,
        F.col("p95_duration_seconds") / F.col("prev_p95_duration_seconds") - 1,
    )
    return joined.select(
        "week_start",
        "platform",
        "build_count",
        "p95_duration_seconds",
        "prev_p95_duration_seconds",
        change.alias("change_ratio"),
    )


def test_pass_rate(events: DataFrame) -> DataFrame:
    """Per UTC date and device pair: runs, passed runs, pass rate."""
    tests = only_tests(events).withColumn("test_date", utc_date("timestamp"))
    return (
        tests.groupBy("test_date", "platform", "hardware")
        .agg(F.count(F.lit(1)).alias("runs"), count_true("passed").alias("passed_runs"))
        .withColumn("pass_rate", ratio("passed_runs", "runs"))
    )


def crash_rate_by_suite(events: DataFrame) -> DataFrame:
    """Per suite and device pair: share of failed runs that crashed (NULL without failures)."""
    failed = F.col("passed") == F.lit(False)
    return (
        only_tests(events)
        .groupBy("suite", "platform", "hardware")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(failed).alias("failed_runs"),
            F.count_if(failed & (F.col("crash_on_test") == F.lit(True))).alias("crashes"),
        )
        .withColumn("crash_rate", ratio("crashes", "failed_runs"))
    )


def flake_rate_trend(events: DataFrame) -> DataFrame:
    """Per UTC date and suite across the fleet: runs, flaky runs, flake rate."""
    tests = only_tests(events).where(F.col("timestamp").isNotNull())
    return (
        tests.groupBy(utc_date("timestamp").alias("test_date"), "suite")
        .agg(F.count(F.lit(1)).alias("total_runs"), count_true("flaky").alias("flaky_runs"))
        .withColumn("flake_rate", ratio("flaky_runs", "total_runs"))
    )


def suite_duration_percentiles(events: DataFrame) -> DataFrame:
    """Per suite and platform: runs and exact p50 / p95 test-run duration."""
    per_group = (
        only_tests(events)
        .groupBy("suite", "platform")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.percentile("duration_seconds", [0.5, 0.95]).alias("_p"),
        )
    )
    return per_group.select(
        "suite",
        "platform",
        "runs",
        F.col("_p")[0].alias("p50_duration_seconds"),
        F.col("_p")[1].alias("p95_duration_seconds"),
    )


def build_test_rollup(events: DataFrame) -> DataFrame:
    """Per build id: copies of the build and its test runs, failed and flaky ones.

    Both sides are aggregated per id before the join, so the join sees one
    row per id on each side whatever the repeats.
    """
    builds = (
        only_builds(events)
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("build_copies"),
            # Any copy's device will do; prefer one whose parts are known.
            F.min(
                F.struct(
                    F.col("platform").isNull().alias("_np"),
                    F.col("hardware").isNull().alias("_nh"),
                    "platform",
                    "hardware",
                )
            ).alias("_dev"),
        )
    )
    tests = (
        only_tests(events)
        .where(F.col("build_event_id").isNotNull())
        .groupBy(F.col("build_event_id").alias("_bid"))
        .agg(
            F.count(F.lit(1)).alias("test_runs"),
            F.count_if(F.col("passed") == F.lit(False)).alias("failed_tests"),
            count_true("flaky").alias("flaky_tests"),
        )
    )
    joined = builds.join(tests, builds["event_id"] == tests["_bid"], "left")
    return joined.select(
        F.col("event_id").alias("build_event_id"),
        F.col("_dev.platform").alias("platform"),
        F.col("_dev.hardware").alias("hardware"),
        "build_copies",
        F.coalesce("test_runs", F.lit(0)).cast("bigint").alias("test_runs"),
        F.coalesce("failed_tests", F.lit(0)).cast("bigint").alias("failed_tests"),
        F.coalesce("flaky_tests", F.lit(0)).cast("bigint").alias("flaky_tests"),
    )


def approx_p95_duration(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC date and platform: exact build count and an approximate p95 duration.

    A fixed-size quantile sketch per group (rank error about 1/accuracy)
    replaces the exact value map, for groups with very many distinct values.
    """
    return (
        _builds_with_date(events)
        .groupBy("build_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("build_count"),
            F.percentile_approx("duration_seconds", 0.95, accuracy).alias("p95_duration_seconds"),
        )
    )


def approx_distinct_commits(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC date and platform: exact builds and a HyperLogLog++ count of commits."""
    return (
        _builds_with_date(events)
        .groupBy("build_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("build_count"),
            F.approx_count_distinct("commit_sha", rsd).alias("distinct_commits"),
        )
    )


def approx_duration_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per platform: approximate build-duration deciles over all history."""
    builds = only_builds(events).where(F.col("duration_seconds").isNotNull())
    per_platform = builds.groupBy("platform").agg(
        F.percentile_approx("duration_seconds", DECILES, accuracy).alias("_q")
    )
    return per_platform.select(
        "platform",
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("quantile"), F.col("_q").alias("duration_seconds"))
        ).alias("z"),
    ).select("platform", "z.quantile", "z.duration_seconds")


def failure_streaks(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per device pair: builds, longest and current run of consecutive failed builds.

    Builds are ordered by timestamp, then event_id (NULL first), failures
    before successes. Stage one summarises each (pair, ``bucket``) slice of
    time: its size, the failures before its first success (prefix), after its
    last success (suffix) and its longest inner run. Stage two chains a pair's
    slices in time order: the run entering a slice is the suffix of the last
    slice with a success plus every all-failure slice since.
    """
    builds = only_builds(events).where(F.col("timestamp").isNotNull()).select(
        "platform",
        "hardware",
        "timestamp",
        "event_id",
        (~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
        F.date_trunc(bucket, "timestamp").alias("bucket"),
    )
    slice_key = ["platform", "hardware", "bucket"]
    in_slice = Window.partitionBy(*slice_key).orderBy(
        F.col("timestamp"), F.col("event_id").asc_nulls_first(), F.col("failed").desc()
    )
    numbered = builds.withColumn("rn", F.row_number().over(in_slice))
    # Each row belongs to the run opened by the last success at or before it (0: none yet).
    numbered = numbered.withColumn(
        "run_id",
        F.coalesce(
            F.max(F.when(~F.col("failed"), F.col("rn"))).over(
                in_slice.rowsBetween(Window.unboundedPreceding, 0)
            ),
            F.lit(0),
        ),
    )
    runs = numbered.groupBy(*slice_key, "run_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("failed").alias("fails")
    )
    slices = runs.groupBy(*slice_key).agg(
        F.sum("size").alias("n"),
        F.max("fails").alias("inner"),
        F.coalesce(F.max(F.when(F.col("run_id") == 0, F.col("fails"))), F.lit(0)).alias("prefix"),
        F.max_by("fails", "run_id").alias("_last_run"),
        (F.max("run_id") == 0).alias("all_failed"),
    ).withColumn("suffix", F.when(F.col("all_failed"), F.col("n")).otherwise(F.col("_last_run")))

    pair = Window.partitionBy("platform", "hardware").orderBy("bucket")
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    chained = slices.withColumn(
        "n_before", F.coalesce(F.sum("n").over(before), F.lit(0))
    ).withColumn(
        "_last_break",
        F.last(
            F.when(~F.col("all_failed"), F.struct(
                    (F.col("n_before") + F.col("n")).alias("n_through"), F.col("suffix")
                )),
            ignorenulls=True,
        ).over(before),
    )
    carry_in = F.when(
        F.col("_last_break").isNull(), F.col("n_before")
    ).otherwise(
        F.col("_last_break.suffix") + F.col("n_before") - F.col("_last_break.n_through")
    )
    chained = chained.withColumn("carry_in", carry_in).withColumn(
        "carry_out",
        F.when(F.col("all_failed"), F.col("carry_in") + F.col("n")).otherwise(F.col("suffix")),
    )
    return chained.groupBy("platform", "hardware").agg(
        F.sum("n").cast("bigint").alias("builds"),
        F.max(F.greatest("inner", F.col("carry_in") + F.col("prefix"))).cast("bigint").alias(
            "longest_failure_streak"
        ),
        F.max_by("carry_out", "bucket").cast("bigint").alias("current_failure_streak"),
    )


def test_duration_outliers(events: DataFrame) -> DataFrame:
    """Test runs slower than the exact p95 of their UTC date, suite and device pair.

    Same shape as the build outliers: a small per-group p95 table joined back
    with NULL-safe keys (broadcast by AQE when small).
    """
    tests = only_tests(events).withColumn("test_date", utc_date("timestamp"))
    keys = ["test_date", "suite", "platform", "hardware"]
    p95 = tests.groupBy(*keys).agg(
        exact_percentile("duration_seconds", 0.95).alias("p95_duration_seconds")
    )
    p95 = p95.select(*[F.col(k).alias(f"_{k}") for k in keys], "p95_duration_seconds")
    cond = None
    for k in keys:
        c = tests[k].eqNullSafe(p95[f"_{k}"])
        cond = c if cond is None else cond & c
    joined = tests.join(p95, cond, "inner")
    return joined.where(F.col("duration_seconds") > F.col("p95_duration_seconds")).select(
        "event_id",
        "build_event_id",
        "test_date",
        "suite",
        "platform",
        "hardware",
        "duration_seconds",
        "p95_duration_seconds",
    )


def retry_recovery(events: DataFrame) -> DataFrame:
    """Per platform: how often a commit that failed to build later built successfully.

    Per (platform, commit) only the first failure time and the last success
    time are kept, so no commit's builds are ever gathered or sorted.
    """
    builds = only_builds(events).where(
        F.col("commit_sha").isNotNull() & F.col("timestamp").isNotNull()
    )
    failed = ~F.coalesce(F.col("success"), F.lit(False))
    per_commit = builds.groupBy("platform", "commit_sha").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(failed, F.col("timestamp"))).alias("first_failure"),
        F.max(F.when(~failed, F.col("timestamp"))).alias("last_success"),
    )
    return (
        per_commit.groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_if(F.col("n") >= 2).alias("retried_commits"),
            F.count_if(F.col("first_failure").isNotNull()).alias("failed_commits"),
            F.count_if(F.col("last_success") > F.col("first_failure")).alias("recovered_commits"),
        )
        .withColumn("recovery_rate", ratio("recovered_commits", "failed_commits"))
    )


def test_start_delay(events: DataFrame) -> DataFrame:
    """Per device pair: how long after its build's event time each test run starts.

    Builds are first reduced to one row per id (earliest time of its copies),
    then joined with the test runs on the id: a shuffle join of two large
    sides on a near-unique key, with AQE splitting any id that many runs share.
    Negative delays (a test stamped before its build) are counted, not dropped.
    """
    builds = (
        only_builds(events)
        .where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("event_id").alias("_bid"))
        .agg(F.min("timestamp").alias("_built"))
    )
    tests = only_tests(events).where(
        F.col("build_event_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    joined = tests.join(builds, tests["build_event_id"] == builds["_bid"], "inner")
    delay = (F.unix_micros("timestamp") - F.unix_micros("_built")) / 1_000_000.0
    timed = joined.select("platform", "hardware", delay.alias("delay"))
    totals = timed.groupBy("platform", "hardware").agg(
        F.count(F.lit(1)).alias("test_runs"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )
    wanted = {"p50_delay_seconds": 0.5, "p95_delay_seconds": 0.95}
    return with_percentiles(totals, timed, ["platform", "hardware"], "delay", wanted).select(
        "platform", "hardware", "test_runs", *wanted, "max_delay_seconds", "negative_delays"
    )


def time_to_green(events: DataFrame) -> DataFrame:
    """Per platform: how long commits take from their first build to their first success.

    One row per (platform, commit) holds the first build and first success
    times; the platform rows then count green and never-green commits and
    give exact p50 / p95 seconds to green.
    """
    builds = only_builds(events).where(
        F.col("commit_sha").isNotNull() & F.col("timestamp").isNotNull()
    )
    per_commit = builds.groupBy("platform", "commit_sha").agg(
        F.min("timestamp").alias("first_build"),
        F.min(F.when(F.col("success") == F.lit(True), F.col("timestamp"))).alias("first_success"),
    )
    seconds = (F.unix_micros("first_success") - F.unix_micros("first_build")) / 1_000_000.0
    totals = per_commit.groupBy("platform").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.col("first_success").isNotNull()).alias("green_commits"),
        F.count_if(F.col("first_success") == F.col("first_build")).alias("green_first_time"),
        F.count_if(F.col("first_success").isNull()).alias("never_green"),
    )
    wanted = {"p50_seconds_to_green": 0.5, "p95_seconds_to_green": 0.95}
    return with_percentiles(totals, per_commit.withColumn("seconds", seconds), ["platform"], "seconds", wanted)
