"""Failure streaks on many generated device pairs, against a plain Python scan."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.operators import analytics
from tests.events import build, events


def _sequence(rng: random.Random, pair: int) -> list[dict]:
    """A made-up build history: clustered times (many ties), NULL ids and outcomes."""
    start = dt.datetime(2024, 1, 10, 0, 0) + dt.timedelta(minutes=rng.randrange(0, 300))
    rows = []
    for i in range(rng.randrange(1, 40)):
        when = start + dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 3599, 3600, 7200]) * rng.randrange(0, 4))
        event_id = None if rng.random() < 0.15 else f"e{rng.randrange(0, 6)}"
        outcome = rng.choice([True, False, False, None])
        rows.append(build(event_id, when, f"p{pair % 7}", f"h{pair}", 1.0, outcome))
    if rng.random() < 0.2:
        rows.append(dict(rows[0]))
    return rows


def _brute(rows: list[dict]) -> tuple[int, int, int]:
    ordered = sorted(
        rows,
        key=lambda r: (r["timestamp"], r["event_id"] is not None, r["event_id"] or "", r["success"] is True),
    )
    longest = run = 0
    for r in ordered:
        run = 0 if r["success"] is True else run + 1
        longest = max(longest, run)
    return len(ordered), longest, run


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_streaks_on_generated_pairs(spark, bucket):
    rng = random.Random(7)
    by_pair = {}
    for pair in range(300):
        seq = _sequence(rng, pair)
        by_pair[(f"p{pair % 7}", f"h{pair}")] = seq
    rows = [r for seq in by_pair.values() for r in seq]
    got = {
        (r.platform, r.hardware): (r.builds, r.longest_failure_streak, r.current_failure_streak)
        for r in analytics.failure_streaks(events(spark, rows), bucket).collect()
    }
    assert got == {k: _brute(v) for k, v in by_pair.items()}
