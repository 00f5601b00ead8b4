"""The live view over a hand-made write log of the key-value store."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import changelog, live
from fleetlens.schema import LIVE_WRITE_SCHEMA

T = dt.datetime


@pytest.fixture(scope="module")
def writes(spark):
    rows = [
        # Pair macOS/M1: a late event rewrites an older window after the newer one.
        (1, T(2024, 1, 10, 10, 0, 30), "live:build_health:macOS:M1", "2024-01-10 10:01:00", "1", "1.0", "400.0"),
        (2, T(2024, 1, 10, 10, 1, 30), "live:build_health:macOS:M1", "2024-01-10 10:02:00", "2", "0.5", "300.0"),
        (3, T(2024, 1, 10, 10, 2, 0), "live:build_health:macOS:M1", "2024-01-10 10:01:00", "2", "1.0", "450.0"),
        # The same batch replayed later: same values, later write time.
        (2, T(2024, 1, 10, 10, 2, 10), "live:build_health:macOS:M1", "2024-01-10 10:02:00", "2", "0.5", "300.0"),
        # Expired pair: last written more than an hour before as_of.
        (0, T(2024, 1, 10, 8, 0, 0), "live:build_health:tvOS:A15", "2024-01-10 08:01:00", "1", "1.0", "100.0"),
        # A NULL platform stored as the text 'None'; NULL fields read as 0 / ''.
        (2, T(2024, 1, 10, 10, 1, 0), "live:build_health:None:C17", None, None, "1.0", None),
        # A ':' inside the hardware part, and a key of another kind.
        (3, T(2024, 1, 10, 10, 2, 5), "live:build_health:DeskOS:K2:pro", "2024-01-10 10:02:00", "3", "1.0", "500.0"),
        (3, T(2024, 1, 10, 10, 2, 6), "live:queue_health:DeskOS:K1", "2024-01-10 10:02:00", "9", "1.0", "1.0"),
        # Written after as_of: must not count.
        (4, T(2024, 1, 10, 10, 6, 0), "live:build_health:macOS:M1", "2024-01-10 10:07:00", "1", "0.0", "1.0"),
    ]
    return spark.createDataFrame(rows, LIVE_WRITE_SCHEMA)


AS_OF = "2024-01-10 10:05:00"


def test_live_rows_take_the_newest_window(writes):
    got = {(r.platform, r.hardware): tuple(r)[2:] for r in live.live_build_health(writes, AS_OF).collect()}
    assert got == {
        ("macOS", "M1"): ("2024-01-10 10:02:00", 2, 0.5, 300.0),
        ("None", "C17"): ("", 0, 1.0, 0.0),
        ("DeskOS", "K2:pro"): ("2024-01-10 10:02:00", 3, 1.0, 500.0),
    }


def test_default_as_of_is_the_latest_write(writes):
    got = {(r.platform, r.hardware): r.window_end for r in live.live_build_health(writes).collect()}
    assert got[("macOS", "M1")] == "2024-01-10 10:07:00"


def test_lookup_hits_and_misses(writes):
    hit = live.live_health_for(writes, "macOS", "M1", AS_OF).collect()
    assert [(r.window_end, r.build_count) for r in hit] == [("2024-01-10 10:02:00", 2)]
    assert live.live_health_for(writes, "tvOS", "A15", AS_OF).count() == 0
    assert live.live_health_for(writes, "macos", "M1", AS_OF).count() == 0


def test_compaction_keeps_one_write_per_live_key(writes):
    kept = {r.redis_key: (r.batch_id, r.window_end) for r in changelog.live_changelog_compaction(writes, AS_OF).collect()}
    assert kept == {
        "live:build_health:macOS:M1": (2, "2024-01-10 10:02:00"),
        "live:build_health:None:C17": (2, None),
        "live:build_health:DeskOS:K2:pro": (3, "2024-01-10 10:02:00"),
        "live:queue_health:DeskOS:K1": (3, "2024-01-10 10:02:00"),
    }


def test_key_parse_flags_odd_keys(writes):
    got = {r.redis_key: (r.writes, r.parts, r.is_build_health, r.platform, r.hardware, r.well_formed)
           for r in changelog.live_key_parse(writes).collect()}
    assert got["live:build_health:macOS:M1"] == (5, 4, True, "macOS", "M1", True)
    assert got["live:build_health:None:C17"] == (1, 4, True, "None", "C17", False)
    assert got["live:build_health:DeskOS:K2:pro"] == (1, 5, True, "DeskOS", "K2:pro", False)
    assert got["live:queue_health:DeskOS:K1"] == (1, 4, False, None, None, False)


def test_window_history_counts_replays(writes):
    got = {(r.platform, r.hardware, r.window_end): (r.writes, r.build_count, r.success_rate)
           for r in changelog.live_window_history(writes).collect()}
    assert got[("macOS", "M1", "2024-01-10 10:02:00")] == (2, 2, 0.5)
    assert got[("macOS", "M1", "2024-01-10 10:01:00")] == (2, 2, 1.0)
    assert ("None", "C17", None) not in got


def test_roll_ups_over_the_live_rows(writes):
    rows = live.live_build_health(writes, AS_OF)
    s = live.fleet_summary(rows).first()
    assert (s.total_builds, s.active_combos, s.platform_count) == (5, 3, 3)
    assert s.success_rate == pytest.approx((2 * 0.5 + 3 * 1.0) / 5)
    assert s.avg_duration_seconds == pytest.approx((300.0 + 0.0 + 500.0) / 3)
    bands = {(r.level, r.platform, r.hardware): r.band for r in live.live_health_bands(rows).collect()}
    assert bands[("pair", "macOS", "M1")] == "bad"
    assert bands[("platform", "DeskOS", None)] == "good"
    assert bands[("overall", None, None)] == "bad"
