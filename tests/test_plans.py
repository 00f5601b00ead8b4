"""Plan shape: filters and projections reach the scan, no Python evaluation, exact p95."""

from __future__ import annotations

import pytest

from fleetlens import jobs
from fleetlens.operators import live, windows
from fleetlens.sources.lake import read_lake, read_live_writes, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    "stage_builds", "stage_tests", "platform_trends", "daily_overall_trend", "trend_labels",
    "flaky_leaderboard", "flaky_labels", "check_contracts", "pair_daily_build_health",
    "hourly_build_health", "branch_build_health", "queue_time_trend", "signing_failure_rate",
    "commit_build_outcomes", "failure_streaks", "unhealthy_pairs", "duration_outliers",
    "weekly_duration_change", "test_pass_rate", "crash_rate_by_suite", "flake_rate_trend",
    "suite_duration_percentiles", "build_test_rollup", "approx_p95_duration",
    "approx_distinct_commits", "approx_duration_quantiles", "windowed_build_health",
    "live_from_events", "live_key_format", "duplicate_event_report", "orphan_test_runs",
    "lake_quality_report", "decode_events", "validate_records", "misrouted_records",
    "event_lateness", "live_build_health", "live_health_for", "fleet_summary",
    "platform_breakdown", "worst_first", "live_health_bands", "display_labels",
    "live_key_parse", "live_window_history", "fleet_summary_timeline", "live_write_freshness",
    "test_duration_outliers", "retry_recovery", "test_start_delay", "time_to_green",
]


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    text = plan(getattr(jobs, name)(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_live_view_reads_only_the_last_hour(spark, sf_dir):
    lake = read_lake(spark, table_path(sf_dir, "fleet_lake"))
    text = plan(windows.live_from_events(lake, "2026-04-20 12:00:00"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThanOrEqual(timestamp" in pushed


def test_pair_lookup_reads_only_its_key(spark, sf_dir):
    writes = read_live_writes(spark, table_path(sf_dir, "live_writes"))
    text = plan(live.live_health_for(writes, "PhoneOS", "C18"))
    assert "EqualTo(redis_key,live:build_health:PhoneOS:C18)" in text


def test_leaderboard_is_a_top_k(spark, sf_dir):
    text = plan(jobs.flaky_leaderboard(spark, sf_dir))
    assert "TakeOrderedAndProject" in text
