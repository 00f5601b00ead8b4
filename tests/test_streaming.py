"""Streaming jobs: equal to their batch forms, late data, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import windows
from fleetlens.schema import EVENT_COLUMNS
from fleetlens.session import work_dir
from fleetlens.sources.lake import read_lake, read_records, table_path
from fleetlens.sources.records import decode_events, encode_and_route
from fleetlens.streaming import cold, hot, monitor
from fleetlens.streaming.batches import write_batch_partition
from fleetlens.streaming import job
from fleetlens.streaming.job import await_pipeline
from fleetlens.streaming.source import read_record_files
from tests.events import build, events, run_event


def _records(spark, data_dir):
    return read_records(spark, table_path(data_dir, "fleet_records"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stream_dir(request, small_dir):
    path = os.path.join(os.path.dirname(small_dir), request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} is missing")
    return path


def test_cold_path_lands_every_record_decoded(spark, stream_dir):
    landed = jobs.stream_to_lake(spark, stream_dir)
    batch = decode_events(_records(spark, stream_dir)).select(*EVENT_COLUMNS)
    assert landed.count() == batch.count()
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0


def test_table_sink_gives_the_same_rows(spark, small_dir):
    table = jobs.stream_to_table(spark, small_dir)
    batch = decode_events(_records(spark, small_dir)).select(*EVENT_COLUMNS)
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0


def test_a_record_table_in_a_folder_is_streamed_like_a_single_file(spark, small_dir, tmp_path):
    _records(spark, small_dir).repartition(3).write.parquet(table_path(str(tmp_path), "fleet_records"))
    for query in (jobs.stream_ingest_rate, jobs.stream_to_lake, jobs.stream_from_config):
        one, folder = query(spark, small_dir), query(spark, str(tmp_path))
        assert one.count() > 0
        assert folder.exceptAll(one).count() == 0 and one.exceptAll(folder).count() == 0


def test_hot_path_in_one_batch_equals_batch_windows(spark, stream_dir):
    streamed = jobs.stream_live_health(spark, stream_dir)
    batch = windows.windowed_build_health(decode_events(_records(spark, stream_dir)))
    cols = streamed.columns
    assert streamed.exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed).count() == 0


def test_snapshot_is_newest_window_per_pair(spark, small_dir):
    snap = jobs.stream_live_snapshot(spark, small_dir)
    decoded = decode_events(_records(spark, small_dir))
    newest = decoded.where("event_type = 'build'").agg(F.max("timestamp")).first()[0]
    want = windows.live_from_events(decoded, newest)
    cols = snap.columns
    assert snap.exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(snap).count() == 0


def test_streaming_dedup_keeps_one_row_per_event_id(spark, small_dir):
    deduped = jobs.stream_dedup_events(spark, small_dir)
    decoded = decode_events(_records(spark, small_dir)).where("event_id IS NOT NULL AND timestamp IS NOT NULL")
    assert deduped.count() == decoded.select("event_id").distinct().count()
    assert deduped.groupBy("event_id").count().where("count > 1").count() == 0


def test_replayed_batch_replaces_only_itself(spark):
    path = work_dir(spark, "replay") + "/log"
    first = spark.createDataFrame([(1,), (2,)], "v int")
    write_batch_partition(first, path, 0)
    write_batch_partition(spark.createDataFrame([(3,)], "v int"), path, 1)
    write_batch_partition(spark.createDataFrame([(3,)], "v int"), path, 1)
    rows = sorted((r.batch_id, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]


def _write_batches(spark, folder: str, batches: list[list[dict]]) -> None:
    """One records file per micro-batch, with increasing modification times."""
    local = folder.removeprefix("file:")
    base = time.time() - 1000
    offset = 0
    for i, rows in enumerate(batches):
        enc = encode_and_route(events(spark, rows)).select(
            "topic",
            F.lit(0).alias("partition"),
            (F.monotonically_increasing_id() + offset).alias("offset"),
            F.lit(dt.datetime(2024, 1, 10, 12, 0, i)).cast("timestamp").alias("timestamp"),
            "key",
            "value",
        )
        offset += len(rows)
        out = f"{folder}/_tmp{i}"
        enc.coalesce(1).write.parquet(out)
        part = [p for p in os.listdir(out.removeprefix("file:")) if p.endswith(".parquet")][0]
        target = os.path.join(local, f"batch-{i:03d}.parquet")
        os.replace(os.path.join(out.removeprefix("file:"), part), target)
        os.utime(target, (base + i, base + i))


LATE_SEQUENCE = [
    [build("b0", "2024-01-10 10:00:10", "macOS", "M1", 100.0, True)],
    [run_event("t1", "2024-01-10 11:00:00", "macOS", "M1", "UnitTests", False)],
    [run_event("t2", "2024-01-10 11:00:01", "macOS", "M1", "UnitTests", False)],
    [build("b3", "2024-01-10 10:00:20", "macOS", "M1", 100.0, True)],
    [build("b4", "2024-01-10 10:30:00", "macOS", "M1", 100.0, True)],
    [build("b5", "2024-01-10 10:30:10", "macOS", "M1", 100.0, True)],
    [
        build("b6", "2024-01-10 10:00:30", "macOS", "M1", 100.0, True),
        build("b7", "2024-01-10 10:25:00", "macOS", "M1", 100.0, True),
    ],
]


def test_late_data_sequence(spark):
    root = work_dir(spark, "late")
    folder = f"{root}/records"
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    _write_batches(spark, folder, LATE_SEQUENCE)
    session = hot.hot_session(spark)

    def stream(s):
        return read_record_files(s, folder, "*.parquet", max_files_per_trigger=1)

    store = "late_store_" + uuid.uuid4().hex[:8]
    hot_q = hot.start_live_health(
        stream(session),
        f"{root}/changelog",
        f"{root}/hot_cp",
        {"availableNow": True},
        extra_sinks=[hot.live_store_sink(spark, f"{root}/store", store)],
    )
    cold_q = cold.stream_to_lake(stream(session), f"{root}/lake", f"{root}/cold_cp", {"availableNow": True})
    await_pipeline([hot_q, cold_q], until_all=True)

    log = hot.read_changelog(spark, f"{root}/changelog")
    emitted = {}
    for r in log.collect():
        emitted.setdefault(r.batch_id, set()).add((r.window_start.strftime("%H:%M"), r.build_count))
    assert emitted == {
        0: {("10:00", 1)},
        3: {("10:00", 2)},
        4: {("10:30", 1)},
        5: {("10:30", 2)},
        6: {("10:25", 1)},
    }
    snap = hot.live_snapshot(log).collect()
    assert [(r.window_end, r.build_count) for r in snap] == [("2024-01-10 10:31:00", 2)]
    stored = hot.read_live_store(spark, store).collect()
    assert [(r.window_end, r.build_count) for r in stored] == [("2024-01-10 10:31:00", 2)]
    assert read_lake(spark, f"{root}/lake").count() == 8
    compacted = hot.compact_changelog(spark, log, f"{root}/compacted", table="late_compacted_" + uuid.uuid4().hex[:8])
    assert [(r.window_start.strftime("%H:%M"), r.build_count, r.batch_id) for r in compacted.collect()] == [
        ("10:30", 2, 5)
    ]
    drops = monitor.late_drops(read_records(spark, folder), log).collect()
    assert [(r.window_start.strftime("%H:%M"), r.dropped_builds) for r in drops] == [("10:00", 1)]


def test_cold_path_resumes_without_loss_or_repeats(spark):
    root = work_dir(spark, "resume")
    folder = f"{root}/records"
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    batches = [[build(f"r{i}-{j}", f"2024-01-10 10:{i:02d}:{j:02d}", "macOS", "M1", 1.0, True) for j in range(3)] for i in range(6)]
    batches[2].append(batches[2][0])
    _write_batches(spark, folder, batches)
    lake, cp = f"{root}/lake", f"{root}/cp"

    def stream():
        return read_record_files(spark, folder, "*.parquet", max_files_per_trigger=1)

    for stop_after in (1, 3):
        q = cold.stream_to_lake(stream(), lake, cp, {"processingTime": "0 seconds"})
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < stop_after):
            time.sleep(0.1)
        q.stop()
    final = cold.stream_to_lake(stream(), lake, cp, {"availableNow": True})
    await_pipeline([final], until_all=True)
    landed = sorted(r.event_id for r in read_lake(spark, lake).collect())
    want = sorted(r["event_id"] for b in batches for r in b)
    assert landed == want


def test_pipeline_counts_every_record_in_both_queries(spark, small_dir):
    rows = {r.query_name: r.input_rows for r in jobs.start_streaming(spark, small_dir).collect()}
    n = _records(spark, small_dir).count()
    assert rows == {"cold": n, "hot": n}


def test_kv_write_log_has_store_layout(spark, small_dir):
    log = jobs.stream_live_to_kv(spark, small_dir)
    assert log.columns == ["batch_id", "written_at", "redis_key", "window_end", "build_count", "success_rate", "avg_duration_seconds"]
    assert log.where(~F.col("redis_key").startswith("live:build_health:")).count() == 0
    assert log.count() == jobs.stream_live_health(spark, small_dir).count()


def test_store_merge_is_idempotent_and_newest_window_wins(spark):
    cols = (
        "platform string, hardware string, window_start timestamp, window_end timestamp, "
        "build_count bigint, success_count bigint, avg_duration_seconds double, "
        "success_rate double, batch_id bigint, latest_build_ts timestamp"
    )
    t = dt.datetime
    store = spark.createDataFrame(
        [("p", "h", t(2024, 1, 10, 10, 30), t(2024, 1, 10, 10, 31), 2, 2, 1.0, 1.0, 5, t(2024, 1, 10, 10, 30, 10))], cols
    )
    older = spark.createDataFrame(
        [("p", "h", t(2024, 1, 10, 10, 25), t(2024, 1, 10, 10, 26), 1, 1, 1.0, 1.0, 6, t(2024, 1, 10, 10, 25))], cols
    )
    once = hot.merge_into_store(store, older)
    twice = hot.merge_into_store(once, older)
    assert [(r.window_end.minute, r.build_count, r.batch_id) for r in once.collect()] == [(31, 2, 5)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_table_sink_is_exactly_once_and_refuses_a_fresh_checkpoint(spark, small_dir):
    root = work_dir(spark, "table_append")
    table = "append_test_" + uuid.uuid4().hex[:8]

    def run(checkpoint):
        q = cold.stream_to_table(
            read_record_files(spark, small_dir, "fleet_records.parquet"),
            table,
            checkpoint,
            {"availableNow": True},
        )
        await_pipeline([q], until_all=True)

    run(f"{root}/checkpoint")
    run(f"{root}/checkpoint")
    n = _records(spark, small_dir).count()
    assert spark.table(table).count() == n
    assert spark.table(table).columns == EVENT_COLUMNS
    with pytest.raises(cold.SinkOwnedByAnotherCheckpoint):
        run(f"{root}/fresh_checkpoint")


def test_lake_refuses_a_fresh_checkpoint(spark, small_dir):
    root = work_dir(spark, "lake_owner")
    q = cold.stream_to_lake(
        read_record_files(spark, small_dir, "fleet_records.parquet"), f"{root}/lake", f"{root}/cp", {"availableNow": True}
    )
    await_pipeline([q], until_all=True)
    with pytest.raises(cold.SinkOwnedByAnotherCheckpoint):
        cold.stream_to_lake(
            read_record_files(spark, small_dir, "fleet_records.parquet"), f"{root}/lake", f"{root}/cp2", {"availableNow": True}
        )


def test_snapshot_at_an_earlier_instant_expires_by_event_time(spark):
    rows = [
        build("a", "2024-01-10 09:00:10", "macOS", "M1", 10.0, True),
        build("b", "2024-01-10 10:00:10", "macOS", "M1", 20.0, False),
        build("c", "2024-01-10 08:30:00", "iOS", "A17", 30.0, True),
    ]
    root = work_dir(spark, "snapshot_as_of")
    folder = f"{root}/records"
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    _write_batches(spark, folder, [rows])
    session = hot.hot_session(spark)
    q = hot.start_live_health(
        read_record_files(session, folder, "*.parquet"), f"{root}/changelog", f"{root}/cp", {"availableNow": True}
    )
    await_pipeline([q], until_all=True)
    log = hot.read_changelog(spark, f"{root}/changelog")
    at_nine = {(r.platform, r.hardware): r.window_end for r in hot.live_snapshot(log, "2024-01-10 09:05:00").collect()}
    assert at_nine == {("macOS", "M1"): "2024-01-10 09:01:00", ("iOS", "A17"): "2024-01-10 08:31:00"}
    latest = {(r.platform, r.hardware): r.window_end for r in hot.live_snapshot(log).collect()}
    assert latest == {("macOS", "M1"): "2024-01-10 10:01:00"}


def test_changelog_refuses_a_fresh_checkpoint(spark, small_dir):
    root = work_dir(spark, "changelog_owner")
    session = hot.hot_session(spark)
    q = hot.start_live_health(
        read_record_files(session, small_dir, "fleet_records.parquet"),
        f"{root}/changelog",
        f"{root}/cp",
        {"availableNow": True},
    )
    await_pipeline([q], until_all=True)
    with pytest.raises(cold.SinkOwnedByAnotherCheckpoint):
        hot.start_live_health(
            read_record_files(session, small_dir, "fleet_records.parquet"),
            f"{root}/changelog",
            f"{root}/cp2",
            {"availableNow": True},
        )


def test_builds_are_not_called_late_before_the_watermark_moves(spark):
    root = work_dir(spark, "on_time")
    folder = f"{root}/records"
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    times = ["10:00:10", "10:30:00", "10:00:20"]
    _write_batches(spark, folder, [[build(t, f"2024-01-10 {t}", "macOS", "M1", 1.0, True)] for t in times])
    session = hot.hot_session(spark)
    records = read_record_files(session, folder, "*.parquet", max_files_per_trigger=1)
    query = hot.start_live_health(records, f"{root}/changelog", f"{root}/cp", {"availableNow": True})
    await_pipeline([query], until_all=True)
    log = hot.read_changelog(spark, f"{root}/changelog")
    shown = sum(r.build_count for r in hot.latest_window_totals(log).collect())
    drops = monitor.late_drops(read_records(spark, folder), log).collect()
    assert shown + sum(r.dropped_builds for r in drops) == len(times)


def test_configured_pipeline_counts_more_batches_than_spark_remembers(spark):
    root = work_dir(spark, "configured")
    folder = f"{root}/records"
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    batches = [[build(f"c{i}", f"2024-01-10 10:{i:02d}:00", "macOS", "M1", 1.0, True)] for i in range(6)]
    _write_batches(spark, folder, batches)
    limit = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2")
    try:
        counter, name = job.InputRowCounter(), uuid.uuid4().hex[:8]
        config = {
            "source": {"folder": folder, "max_files_per_trigger": 1},
            "lake_table": f"lake_{name}",
            "live_store": f"store_{name}",
            "changelog_path": f"{root}/changelog",
            "checkpoint_root": f"{root}/checkpoints",
            "cold_trigger": {"availableNow": True},
            "hot_trigger": {"availableNow": True},
        }
        queries = job.start_from_config(spark, config | {"counter": counter})
        await_pipeline(queries, until_all=True)
        assert [counter.total(q) for q in queries] == [6, 6]
        assert spark.table(f"lake_{name}").count() == 6
        store = [(r.window_end, r.build_count) for r in hot.read_live_store(spark, f"store_{name}").collect()]
        log = hot.read_changelog(spark, f"{root}/changelog")
        assert store == [(r.window_end, r.build_count) for r in hot.live_snapshot(log).collect()] == [("2024-01-10 10:06:00", 1)]
    finally:
        spark.conf.set(limit, before)


def test_outputs_without_rows(spark, tmp_path):
    clean = [[build("q1", "2024-01-10 10:00:00", "macOS", "M1", 1.0, True)]]
    _write_batches(spark, str(tmp_path), clean)
    os.rename(next(tmp_path.glob("*.parquet")), tmp_path / "fleet_records.parquet")
    assert jobs.quarantine_bad_records(spark, str(tmp_path)).collect() == []
    heartbeat = build("h1", "2024-01-10 10:00:00", "macOS", "M1", 1.0, True) | {"event_type": "heartbeat"}
    other = tmp_path / "other"
    other.mkdir()
    _write_batches(spark, str(other), [[heartbeat]])
    os.rename(next(other.glob("*.parquet")), other / "fleet_records.parquet")
    for run in (jobs.stream_live_health, jobs.stream_live_to_kv, jobs.stream_live_snapshot):
        assert run(spark, str(other)).collect() == []
