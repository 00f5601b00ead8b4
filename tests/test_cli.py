"""The command-line runner lists every job and writes results."""

from __future__ import annotations

import os

from fleetlens import jobs
from fleetlens.__main__ import job_names, main
from fleetlens.session import work_dir


def test_every_job_is_offered():
    names = job_names()
    assert "daily_build_health" in names and "stream_to_lake" in names
    assert "latest_trusted_time" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runner_writes_a_result(spark, small_dir):
    out = work_dir(spark, "cli") + "/result"
    main(["hourly_build_health", small_dir, "--output", out])
    written = spark.read.parquet(out)
    assert written.count() == jobs.hourly_build_health(spark, small_dir).count()
    assert os.path.basename(out) == "result"
