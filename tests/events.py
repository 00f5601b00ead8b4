"""Small hand-made event tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import EVENT_COLUMNS, EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Event rows from dicts; missing fields are NULL."""
    data = [tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def build(event_id, when, platform, hardware, duration=None, success=None, **extra) -> dict:
    row = {
        "event_type": "build",
        "event_id": event_id,
        "timestamp": ts(when) if isinstance(when, str) else when,
        "platform": platform,
        "hardware": hardware,
        "duration_seconds": duration,
        "success": success,
    }
    row.update(extra)
    return row


def run_event(event_id, when, platform, hardware, suite, flaky=None, **extra) -> dict:
    row = {
        "event_type": "test_run",
        "event_id": event_id,
        "timestamp": ts(when) if isinstance(when, str) else when,
        "platform": platform,
        "hardware": hardware,
        "suite": suite,
        "flaky": flaky,
    }
    row.update(extra)
    return row


# The golden case: builds and test runs around 2024-01-10 10:02:30 UTC.
GOLDEN_AS_OF = "2024-01-10 10:02:30"
GOLDEN_ROWS = [
    build("b1", "2024-01-10 10:00:05", "macOS", "M1", 400.0, True),
    build("b2", "2024-01-10 10:00:59.999999", "macOS", "M1", 500.0, False),
    build("b3", "2024-01-10 10:01:00", "macOS", "M1", 300.0, True),
    build("b4", "2024-01-10 10:01:10", "macOS", "M1", None, None),
    build("b5", "2024-01-10 10:01:20", "macOS", "M2", 600.0, True),
    build("b6", "2024-01-10 10:00:30", "iOS", "A17", 200.0, False),
    build("b7", "2024-01-10 08:00:00", "tvOS", "A15", 100.0, True),
    build("b8", "2023-12-11 00:00:00", "iOS", "A17", 250.0, True),
    build("b9", "2023-12-10 23:59:59", "iOS", "A17", 350.0, True),
    run_event("t1", "2024-01-10 10:00:06", "macOS", "M1", "UnitTests", True),
    run_event("t2", "2024-01-10 10:00:07", "macOS", "M1", "UnitTests", False),
    run_event("t3", "2024-01-03 00:00:00", "macOS", "M1", "UnitTests", None),
    run_event("t4", "2024-01-02 23:59:59", "macOS", "M1", "UnitTests", True),
    run_event("t5", "2024-01-10 10:00:31", "iOS", "A17", "UITests", True),
    run_event("t6", "2024-01-10 10:01:21", "macOS", "M2", "UITests", False),
]
