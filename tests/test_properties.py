"""Brute-force and property checks of operators with no plain SQL statement."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import analytics, changelog, live, windows
from fleetlens.sources.lake import read_lake, read_live_writes
from tests.events import build, events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} is missing")
    return path


def _streaks(rows):
    builds = sorted(
        rows,
        key=lambda r: (r["timestamp"], r["event_id"] is not None, r["event_id"] or "", r["success"] is True),
    )
    longest = run = 0
    for r in builds:
        run = 0 if r["success"] is True else run + 1
        longest = max(longest, run)
    return len(builds), longest, run


@pytest.mark.parametrize("bucket", ["hour", "day", "minute"])
def test_failure_streaks_match_brute_force(spark, data_dir, bucket):
    raw = pq.read_table(os.path.join(data_dir, "fleet_lake.parquet")).to_pylist()
    by_pair = defaultdict(list)
    for r in raw:
        if r["event_type"] == "build" and r["timestamp"] is not None:
            by_pair[(r["platform"], r["hardware"])].append(r)
    want = {k: _streaks(v) for k, v in by_pair.items()}
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    got = {
        (r.platform, r.hardware): (r.builds, r.longest_failure_streak, r.current_failure_streak)
        for r in analytics.failure_streaks(lake, bucket).collect()
    }
    assert got == want


def test_failure_streaks_cross_buckets(spark):
    rows = [build(f"e{i}", f"2024-01-10 {h:02d}:{m:02d}:00", "p", "h", 1.0, ok) for i, (h, m, ok) in enumerate([
        (1, 0, True), (1, 50, False), (2, 10, False), (3, 5, False), (3, 30, True), (4, 0, False), (5, 0, None), (5, 1, False),
    ])]
    got = analytics.failure_streaks(events(spark, rows)).collect()
    assert [(r.builds, r.longest_failure_streak, r.current_failure_streak) for r in got] == [(8, 3, 3)]


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_p95_stays_within_rank_error(spark, data_dir):
    raw = pq.read_table(os.path.join(data_dir, "fleet_lake.parquet")).to_pylist()
    groups = defaultdict(list)
    counts = defaultdict(int)
    for r in raw:
        if r["event_type"] == "build":
            key = (r["timestamp"].date() if r["timestamp"] else None, r["platform"])
            counts[key] += 1
            if r["duration_seconds"] is not None:
                groups[key].append(r["duration_seconds"])
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    rows = analytics.approx_p95_duration(lake).collect()
    assert len(rows) == len(counts)
    for r in rows:
        key = (r.build_date, r.platform)
        assert r.build_count == counts[key]
        if groups[key]:
            assert _rank_ok(groups[key], r.p95_duration_seconds, 0.95)
        else:
            assert r.p95_duration_seconds is None


def test_approximate_deciles_stay_within_rank_error(spark, data_dir):
    raw = pq.read_table(os.path.join(data_dir, "fleet_lake.parquet")).to_pylist()
    groups = defaultdict(list)
    for r in raw:
        if r["event_type"] == "build" and r["duration_seconds"] is not None:
            groups[r["platform"]].append(r["duration_seconds"])
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    rows = analytics.approx_duration_quantiles(lake).collect()
    assert len(rows) == 9 * len(groups)
    last = {}
    for r in sorted(rows, key=lambda r: (str(r.platform), r.quantile)):
        assert _rank_ok(groups[r.platform], r.duration_seconds, r.quantile)
        assert r.duration_seconds >= last.get(r.platform, -math.inf)
        last[r.platform] = r.duration_seconds


def test_approximate_distinct_commits_within_five_percent(spark, data_dir):
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    approx = {(r.build_date, r.platform): r.distinct_commits for r in analytics.approx_distinct_commits(lake).collect()}
    exact = (
        lake.where("event_type = 'build'")
        .groupBy(F.to_date("timestamp").alias("d"), "platform")
        .agg(F.count_distinct("commit_sha").alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(approx[(r.d, r.platform)] - r.n) <= 0.05 * r.n


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    one = analytics.failure_streaks(lake.coalesce(1)).collect()
    many = analytics.failure_streaks(lake.repartition(13)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_window_counts_sum_to_timed_builds(spark, data_dir):
    lake = read_lake(spark, os.path.join(data_dir, "fleet_lake.parquet"))
    total = windows.windowed_build_health(lake).agg(F.sum("build_count")).first()[0]
    assert total == lake.where("event_type = 'build' AND timestamp IS NOT NULL").count()


def test_weighted_rollups_equal_direct_aggregation(spark, data_dir):
    writes = read_live_writes(spark, os.path.join(data_dir, "live_writes.parquet"))
    rows = live.live_build_health(writes).collect()
    summary = live.fleet_summary(live.live_build_health(writes)).first()
    total = sum(r.build_count for r in rows)
    assert summary.total_builds == total
    want = sum(r.build_count * r.success_rate for r in rows) / total if total else 0.0
    assert summary.success_rate == pytest.approx(want)


def _live_at(writes, as_of, ttl=3600):
    seen = [w for w in writes if w["written_at"] <= as_of and w["redis_key"].startswith("live:build_health:")]
    keys = defaultdict(list)
    for w in seen:
        keys[w["redis_key"]].append(w)
    live_rows = []
    for key, ws in keys.items():
        if not (as_of.timestamp() < max(w["written_at"] for w in ws).timestamp() + ttl):
            continue
        best = max(ws, key=lambda w: (w["window_end"] is not None, w["window_end"] or "", w["written_at"]))
        live_rows.append(best)
    return live_rows


@pytest.mark.parametrize("ttl", [1800, 3600, 9000])
def test_timeline_matches_replaying_every_hour(spark, data_dir, ttl):
    import datetime as dt

    raw = pq.read_table(os.path.join(data_dir, "live_writes.parquet")).to_pylist()
    first = min(w["written_at"] for w in raw)
    last = max(w["written_at"] for w in raw)

    def next_hour(t):
        floor = t.replace(minute=0, second=0, microsecond=0)
        return floor if floor == t else floor + dt.timedelta(hours=1)

    want = {}
    h = next_hour(first)
    while h <= next_hour(last):
        rows = _live_at(raw, h, ttl)
        bc = [int(w["build_count"]) if w["build_count"] is not None else 0 for w in rows]
        sr = [float(w["success_rate"]) if w["success_rate"] is not None else 0.0 for w in rows]
        total = sum(bc)
        rate = sum(b * s for b, s in zip(bc, sr)) / total if total else 0.0
        want[h.astimezone(dt.timezone.utc).replace(tzinfo=None)] = (total, rate, len(rows))
        h += dt.timedelta(hours=1)
    writes = read_live_writes(spark, os.path.join(data_dir, "live_writes.parquet"))
    got = {
        r.as_of: (r.total_builds, r.success_rate, r.active_combos)
        for r in changelog.fleet_summary_timeline(writes, ttl).collect()
    }
    assert got.keys() == want.keys()
    for k, (total, rate, n) in want.items():
        assert got[k][0] == total and got[k][2] == n
        assert got[k][1] == pytest.approx(rate)
