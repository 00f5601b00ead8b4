"""Staging: typed build and test-run rows, and the trailing-days filter.

Event kinds are matched exactly ('Build' or 'BUILD' are not builds), and no
other cleaning happens: repeated rows, NULLs and negative durations are kept,
because every metric is defined over the rows as they landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import utc_date
from fleetlens.schema import BUILD, TEST_RUN

AsOf = str | dt.datetime | dt.date | Column | None


def as_of_col(as_of: AsOf) -> Column:
    """The reference instant of a job: a literal, a column, or now when None."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def only_builds(events: DataFrame) -> DataFrame:
    """Rows whose event_type is exactly 'build' (pushed into the scan)."""
    return events.where(F.col("event_type") == BUILD)


def only_tests(events: DataFrame) -> DataFrame:
    """Rows whose event_type is exactly 'test_run' (pushed into the scan)."""
    return events.where(F.col("event_type") == TEST_RUN)


def stage_builds(events: DataFrame) -> DataFrame:
    """One row per build event with its timestamp and UTC date."""
    return only_builds(events).select(
        "event_id",
        F.col("timestamp").alias("build_ts"),
        utc_date("timestamp").alias("build_date"),
        "platform",
        "hardware",
        "branch",
        "commit_sha",
        "duration_seconds",
        "queue_seconds",
        "success",
        "signing_ok",
    )


def stage_tests(events: DataFrame) -> DataFrame:
    """One row per test-run event with its timestamp and UTC date."""
    return only_tests(events).select(
        "event_id",
        "build_event_id",
        F.col("timestamp").alias("test_ts"),
        utc_date("timestamp").alias("test_date"),
        "platform",
        "hardware",
        "suite",
        "duration_seconds",
        "passed",
        "flaky",
        "crash_on_test",
    )


def trailing_days(df: DataFrame, date_col: str, days: int, as_of: AsOf = None) -> DataFrame:
    """Keep rows dated on or after (UTC date of as_of) - days.

    The bound is inclusive, so 7 days span 8 dates; later dates pass too and
    NULL dates are out. With a literal as_of the bound folds to a constant.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    bound = F.date_sub(F.to_date(as_of_col(as_of)), days)
    return df.where(F.col(date_col) >= bound)
