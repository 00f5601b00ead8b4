"""Breakages, the effect of a change, contradictory test outcomes and served marts, computed by hand."""

from __future__ import annotations

import pytest

from fleetlens.operators import regressions
from tests.events import build, events, run_event, ts


def test_breakages_span_hours_and_skip_failures_before_the_first_success(spark):
    outcomes = [("09:00", False), ("09:10", True), ("09:50", False), ("10:10", None), ("11:00", True), ("11:05", True), ("12:00", False)]
    rows = [
        build(f"b{i}", f"2024-01-10 {at}:00", None, "M1", success=ok, branch="main", commit_sha=f"c{i}")
        for i, (at, ok) in enumerate(outcomes)
    ]
    rows.append(build("b3", "2024-01-10 10:10:00", None, "M1", branch="main", commit_sha="c3"))  # repeated row
    rows.append(build("x", None, None, "M1", success=False, branch="main"))
    found = regressions.breaking_commits(events(spark, rows)).orderBy("broken_at").collect()
    assert [tuple(r)[:3] for r in found] == [("main", None, "M1")] * 2
    assert [(r.event_id, r.broken_by, r.failed_builds, r.fixed_by) for r in found] == [("b2", "c2", 3, "c4"), ("b6", "c6", 1, None)]
    assert [r.fixed_at for r in found] == [ts("2024-01-10 11:00:00"), None]


def test_change_impact_bounds_and_missing_periods(spark):
    rows = [
        build("a", "2024-01-08 00:00:00", "iOS", "A", success=True, queue_seconds=10.0),
        build("b", "2024-01-09 23:59:59", "iOS", "A", success=None, queue_seconds=None),
        build("c", "2024-01-10 00:00:00", "iOS", "A", success=True, queue_seconds=-4.0),
        build("d", "2024-01-12 00:00:00", "iOS", "A", success=False, queue_seconds=99.0),
        build("e", "2024-01-11 00:00:00", None, "A", success=False),
    ]
    found = {r.platform: tuple(r)[1:] for r in regressions.change_impact(events(spark, rows), "2024-01-10 00:00:00", 2).collect()}
    assert found == {"iOS": (2, 1, 10.0, -4.0, -14.0, 0.5, 1.0, 0.5), None: (0, 1, None, None, None, None, 0.0, None)}


def test_contradictory_outcomes_need_two_runs_of_one_commit(spark):
    rows = [build("b1", None, "iOS", "A", commit_sha="c1"), build("b2", None, "iOS", "A", commit_sha="c1"), build("b3", None, "iOS", "A", commit_sha="c2")]
    at = "2024-01-10 00:00:00"
    rows += [
        run_event("t1", at, None, "A", "UI", passed=True, build_event_id="b1"),
        run_event("t2", at, None, "A", "UI", passed=False, build_event_id="b2"),
        run_event("t3", at, None, "A", "UI", passed=True, build_event_id="b3"),
        run_event("t4", at, None, "A", "UI", passed=True, flaky=True, build_event_id="gone"),
    ]
    once = [tuple(r) for r in regressions.flaky_by_outcome(events(spark, rows)).collect()]
    assert once == [("UI", None, "A", 1, 1, 1, 1.0)]
    assert [tuple(r) for r in regressions.flaky_by_outcome(events(spark, rows * 2)).collect()] == once
