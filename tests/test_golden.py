"""Hand-computed results on a small fleet: windows, live view, roll-ups, marts."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import live, staging, windows
from tests.events import GOLDEN_AS_OF, GOLDEN_ROWS, build, events


@pytest.fixture(scope="module")
def golden(spark):
    return events(spark, GOLDEN_ROWS)


@pytest.fixture(scope="module")
def live_rows(golden):
    return windows.live_from_events(golden, GOLDEN_AS_OF)


def test_windows_are_half_open_and_skip_nulls(golden):
    rows = windows.windowed_build_health(golden).collect()
    assert len(rows) == 7
    m1 = {
        r.window_start.strftime("%H:%M"): r
        for r in rows
        if (r.platform, r.hardware) == ("macOS", "M1") and r.window_start.date() == dt.date(2024, 1, 10)
    }
    assert (m1["10:00"].build_count, m1["10:00"].success_rate, m1["10:00"].avg_duration_seconds) == (2, 0.5, 450.0)
    assert (m1["10:01"].build_count, m1["10:01"].success_rate, m1["10:01"].avg_duration_seconds) == (2, 0.5, 300.0)


def test_newest_window_wins_and_old_pairs_expire(live_rows):
    got = {
        (r.platform, r.hardware): (r.window_end, r.build_count, r.success_rate, r.avg_duration_seconds)
        for r in live_rows.collect()
    }
    assert got == {
        ("iOS", "A17"): ("2024-01-10 10:01:00", 1, 0.0, 200.0),
        ("macOS", "M1"): ("2024-01-10 10:02:00", 2, 0.5, 300.0),
        ("macOS", "M2"): ("2024-01-10 10:02:00", 1, 1.0, 600.0),
    }


def test_worst_first_orders_by_rate(live_rows):
    order = [(r.platform, r.hardware, r.band) for r in live.worst_first(live_rows).collect()]
    assert order == [("iOS", "A17", "bad"), ("macOS", "M1", "bad"), ("macOS", "M2", "good")]


def test_summary_weights_success_but_not_duration(live_rows):
    row = live.fleet_summary(live_rows).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_builds == 4
    assert r.success_rate == pytest.approx(0.5)
    assert r.band == "bad"
    assert r.avg_duration_seconds == pytest.approx(1100 / 3)
    assert (r.active_combos, r.platform_count) == (3, 2)


def test_platform_breakdown_is_build_weighted(live_rows):
    got = [(r.platform, r.success_rate) for r in live.platform_breakdown(live_rows).collect()]
    assert got[0] == ("iOS", 0.0)
    assert got[1][0] == "macOS" and got[1][1] == pytest.approx(2 / 3)


def test_empty_live_view_gives_one_row_of_zeros(spark):
    empty = windows.live_from_events(events(spark, []), GOLDEN_AS_OF)
    rows = live.fleet_summary(empty).collect()
    assert [tuple(r) for r in rows] == [(0, 0.0, 0.0, 0, 0, "bad")]
    bands = live.live_health_bands(empty).collect()
    assert [(r.level, r.success_rate, r.band) for r in bands] == [("overall", 0.0, "bad")]


def test_band_boundaries(spark):
    from pyspark.sql import functions as F

    from fleetlens.functions import health_band

    df = spark.createDataFrame([(0.95,), (0.85,), (0.8499,)], "r double")
    assert [r.b for r in df.select(health_band(F.col("r")).alias("b")).collect()] == ["good", "warn", "bad"]


def test_event_type_matches_exactly(spark):
    rows = [
        build("a", "2024-01-10 10:00:00", "macOS", "M1", 1.0, True),
        dict(build("b", "2024-01-10 10:00:01", "macOS", "M1", 2.0, True), event_type="Build"),
        dict(build("c", "2024-01-10 10:00:02", "macOS", "M1", 3.0, True), event_type="BUILD"),
    ]
    assert staging.stage_builds(events(spark, rows)).count() == 1
