"""Text labels: rounding rules and formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.functions import live_key, percent_label, runs_label, seconds_label, short_date_label, topic_for


def test_percent_and_seconds_rounding(spark):
    df = spark.createDataFrame(
        [(0.6667, 419.5), (0.15, -2.5), (1.0, 0.4), (0.0, -0.4), (0.12345, 1234.5)], "r double, s double"
    )
    got = [tuple(x) for x in df.select(percent_label("r"), seconds_label("s")).collect()]
    assert got == [("66.7%", "420s"), ("15.0%", "-3s"), ("100.0%", "0s"), ("0.0%", "0s"), ("12.3%", "1235s")]


def test_runs_dates_keys_and_topics(spark):
    df = spark.createDataFrame(
        [(3, 40, "2026-03-05", "PhoneOS", "C18"), (0, 1, "2026-12-31", None, "K2:pro")],
        "f bigint, t bigint, d string, p string, h string",
    )
    got = [
        tuple(x)
        for x in df.select(
            runs_label("f", "t"), short_date_label("d"), live_key("p", "h"), topic_for(F.col("p"))
        ).collect()
    ]
    assert got == [
        ("3 / 40", "Mar 5", "live:build_health:PhoneOS:C18", "fleet.events.phoneos"),
        ("0 / 1", "Dec 31", "live:build_health:None:K2:pro", None),
    ]
