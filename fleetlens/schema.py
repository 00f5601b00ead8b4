"""Event schema and the record shapes the jobs serve."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 event fields, in wire and lake order. Every field is nullable: a
# field that does not apply to the event kind is absent from the payload.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("build_event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("hardware", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("queue_seconds", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("flaky", T.BooleanType()),
        T.StructField("signing_ok", T.BooleanType()),
        T.StructField("crash_on_test", T.BooleanType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Broker records as a Kafka source hands them over.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# One row per hash write into the live key-value store; values are text there.
LIVE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("redis_key", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("build_count", T.StringType()),
        T.StructField("success_rate", T.StringType()),
        T.StructField("avg_duration_seconds", T.StringType()),
    ]
)
LIVE_WRITE_COLUMNS = [f.name for f in LIVE_WRITE_SCHEMA.fields]

# Served record: the live build health of one device pair.
LIVE_BUILD_HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("hardware", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("build_count", T.LongType()),
        T.StructField("success_rate", T.DoubleType()),
        T.StructField("avg_duration_seconds", T.DoubleType()),
    ]
)

# Served record: one platform's day in the trend chart.
PLATFORM_TREND_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("build_count", T.LongType()),
        T.StructField("success_rate", T.DoubleType()),
        T.StructField("p95_duration_seconds", T.DoubleType()),
    ]
)

# Served record: one suite on one device pair in the flakiness panel.
FLAKY_TEST_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("hardware", T.StringType()),
        T.StructField("flaky_runs_7d", T.LongType()),
        T.StructField("total_runs_7d", T.LongType()),
        T.StructField("flake_rate", T.DoubleType()),
    ]
)

# Columns of the published marts that the served records require to be set.
REQUIRED_MART_COLUMNS = {
    "fct_build_health": ["build_date", "platform", "build_count", "success_rate"],
    "fct_test_health": [
        "suite",
        "platform",
        "hardware",
        "flaky_runs_7d",
        "total_runs_7d",
        "flake_rate",
    ],
}

BUILD = "build"
TEST_RUN = "test_run"
LIVE_KEY_PREFIX = "live:build_health:"
TOPIC_PREFIX = "fleet.events."
