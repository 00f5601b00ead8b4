"""Compaction of the hot path's changelog while the hot query runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from fleetlens.schema import RECORD_SCHEMA
from fleetlens.session import work_dir
from fleetlens.streaming import hot, job, live_log
from fleetlens.streaming.batches import write_batch_partition
from fleetlens.streaming.source import read_record_files
from fleetlens.sources import lake as lake_io


def _pieces(spark, data_dir, folder, pieces=6):
    """The records as files of their own, which the stream reads one by one."""
    records = lake_io.read_records(spark, lake_io.table_path(data_dir, "fleet_records")).orderBy("timestamp").collect()
    size = -(-len(records) // pieces)
    for i in range(pieces):
        part = spark.createDataFrame(records[i * size : (i + 1) * size], RECORD_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(folder)


def _view(log):
    return sorted(map(tuple, hot.live_snapshot(log).collect()), key=repr)


def _batches(path):
    return sorted(int(x.split("=")[1]) for x in os.listdir(path.removeprefix("file:")) if x.startswith("batch_id="))


def _run(spark, root, name, sinks):
    log, session = f"{root}/{name}", hot.hot_session(spark)
    records = read_record_files(session, f"{root}/records", max_files_per_trigger=1)
    job.await_pipeline([hot.start_live_health(records, log, f"{root}/{name}_checkpoint", {"availableNow": True}, extra_sinks=sinks(log))])
    return log


def test_log_shrinks_and_the_view_stays(spark, small_dir):
    root = work_dir(spark, "live_log")
    _pieces(spark, small_dir, f"{root}/records")
    plain = _run(spark, root, "plain", lambda log: [])
    log = _run(spark, root, "compacted", lambda log: [live_log.compacting_sink(log, f"{log}_base", every=2, retention_seconds=0)])
    assert len(_batches(log)) <= 1 < 5 < len(_batches(plain))
    whole = hot.read_changelog(spark, plain)
    kept = live_log.read_live_log(spark, log, f"{log}_base")
    assert _view(kept) == _view(whole) != []
    assert kept.count() < whole.count()


def test_failed_compaction_changes_nothing_and_can_be_repeated(spark, small_dir, monkeypatch):
    root = work_dir(spark, "live_log")
    _pieces(spark, small_dir, f"{root}/records", 4)
    log = _run(spark, root, "log", lambda log: [])
    base, last = f"{log}_base", _batches(log)[-1]
    before = _view(live_log.read_live_log(spark, log, base))
    # A compaction that ends before its writer marks the base as complete.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert live_log.compact_live_log(spark, log, base, last)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert live_log.newest_base(spark, base) == (-1, None)
    assert _view(live_log.read_live_log(spark, log, base)) == before
    assert live_log.compact_live_log(spark, log, base, last - 1)
    assert _view(live_log.read_live_log(spark, log, base)) == before
    assert live_log.compact_live_log(spark, log, base, last)
    assert live_log.compact_live_log(spark, log, base, last) is None
    assert _view(live_log.read_live_log(spark, log, base)) == before
    # A batch repeated after a restart, though the base has it already.
    repeated = hot.read_changelog(spark, log).where(f"batch_id = {last}").drop("batch_id").collect()
    write_batch_partition(spark.createDataFrame(repeated, StructType([f for f in hot.CHANGELOG_SCHEMA if f.name != "batch_id"])), log, last)
    assert _view(live_log.read_live_log(spark, log, base)) == before


@pytest.mark.parametrize("config", [{"cold_sink": "queue", "lake_path": "x"}, {"cold_sink": "table", "lake_path": "x"}, {}])
def test_configuration_without_a_known_sink_is_refused(spark, config):
    with pytest.raises(ValueError, match="cold"):
        job.start_from_config(spark, {"source": {"folder": "/nowhere"}, "changelog_path": "y", "checkpoint_root": "z", **config})
