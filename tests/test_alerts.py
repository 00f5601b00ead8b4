"""Alerts on health bands against a plain walk over the closed minutes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import windows
from fleetlens.session import work_dir
from fleetlens.sources.lake import read_records, table_path
from fleetlens.sources.records import decode_events, encode_and_route
from fleetlens.streaming import alerts, hot
from fleetlens.streaming.job import await_pipeline
from fleetlens.streaming.source import read_record_files
from tests.events import build, events


def expected_alerts(decoded) -> set[tuple]:
    builds = decoded.where("event_type = 'build'")
    closed = builds.agg(F.max("timestamp")).first()[0] - dt.timedelta(minutes=10)
    pairs = defaultdict(list)
    for row in windows.windowed_build_health(decoded).where(F.col("window_end") <= F.lit(closed)).collect():
        pairs[row.platform, row.hardware].append((row.window_end, row.build_count, row.success_rate))
    found = set()
    for pair, minutes in pairs.items():
        old = "good"
        for end, count, rate in sorted(minutes):
            new = "good" if rate >= 0.95 else "warn" if rate >= 0.85 else "bad"
            if new != old:
                found.add((*pair, end, old, new, count, rate))
            old = new
    return found


def test_alerts_of_one_batch(spark, small_dir):
    found = [tuple(row) for row in jobs.stream_health_alerts(spark, small_dir).collect()]
    decoded = decode_events(read_records(spark, table_path(small_dir, "fleet_records")))
    assert len(found) == len(set(found)) > 0
    assert set(found) == expected_alerts(decoded)


def test_bands_are_remembered_across_batches_and_restarts(spark):
    """Made-up builds, one a minute, whose outcome changes every few minutes."""
    root, start = work_dir(spark, "alerts_restart"), dt.datetime(2024, 1, 10, 10)
    rows = [
        build(f"{hardware}{i}", start + dt.timedelta(minutes=i), None if hardware == "M3" else "macOS", hardware, 1.0, i // every % 2 == 0)
        for hardware, every in (("M1", 7), ("M2", 13), ("M3", 4))
        for i in range(90)
    ]
    session = hot.hot_session(spark)
    for part in range(3):
        batch = events(spark, [row for row in rows if start + dt.timedelta(minutes=30 * part) <= row["timestamp"] < start + dt.timedelta(minutes=30 * part + 30)])
        records = encode_and_route(batch).select("topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "key", "value")
        records.coalesce(1).write.mode("append").parquet(f"{root}/records")
        # A new query each time, which goes on from the checkpoint.
        stream = read_record_files(session, f"{root}/records")
        query = alerts.start_health_alerts(stream, f"{root}/alerts", f"{root}/bands", f"{root}/checkpoint", {"availableNow": True})
        await_pipeline([query], until_all=True)
    found = [tuple(row) for row in spark.read.parquet(f"{root}/alerts").select(*alerts.ALERT_SCHEMA.names).collect()]
    assert len(found) == len(set(found)) > 20
    assert set(found) == expected_alerts(events(spark, rows))
