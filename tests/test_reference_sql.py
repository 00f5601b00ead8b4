"""Every job with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from fleetlens import jobs
from fleetlens.sql import reference_sql
from tests.compare import diff_rows
from tests.conftest import data_root, duckdb_views

# Jobs whose result order is part of what they return.
ORDERED = {
    "platform_trends",
    "daily_overall_trend",
    "trend_labels",
    "flaky_leaderboard",
    "flaky_labels",
    "unhealthy_pairs",
    "platform_breakdown",
    "worst_first",
}

CASES = sorted(name for name in reference_sql() if hasattr(jobs, name))


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} is missing")
    con = duckdb_views(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    data_dir, duck = folder
    result = getattr(jobs, name)(spark, data_dir)
    actual = [tuple(r) for r in result.collect()]
    cursor = duck.execute(reference_sql()[name])
    expected = cursor.fetchall()
    columns = [d[0] for d in cursor.description]
    assert result.columns == columns
    assert diff_rows(actual, expected, ordered=name in ORDERED) == []
