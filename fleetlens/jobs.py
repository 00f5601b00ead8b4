"""Runnable jobs: each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` is a folder holding the three tables (``fleet_lake.parquet``,
``fleet_records.parquet``, ``live_writes.parquet``). Jobs that publish tables
or run streams write under a fresh folder in the session's shared checkpoint
folder (see :func:`fleetlens.session.work_dir`) and return what they wrote,
read back.

Jobs that need a reference instant use the newest event time of the lake
that is not later than the wall clock, so devices with clocks set in the
future do not move it; pass an explicit ``as_of`` to the operators to
report at another time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.functions import live_key
from fleetlens.operators import analytics, capacity, changelog, live, marts, quality, regressions, staging, windows
from fleetlens.plans import publication, refresh
from fleetlens.session import ensure_utc, work_dir
from fleetlens.sources import lake as lake_io
from fleetlens.sources.records import decode_events as decode_records
from fleetlens.sources.records import encode_and_route as encode_events
from fleetlens.sources.warehouse import export_full_refresh as export_jdbc
from fleetlens.sources.writers import publish_folder, replace_table, write_parquet_atomically

# Device pair looked up by the single-pair live job.
LOOKUP_PLATFORM = "PhoneOS"
LOOKUP_HARDWARE = "C18"
# Leaderboard size the dashboard asks for.
PANEL_LIMIT = 10
# Moment of the change whose effect is reported, and of the served analytics, UTC.
CHANGE_AT = "2026-04-01 00:00:00"
SERVED_AT = "2026-04-26 00:00:00"


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lake_io.read_lake(spark, lake_io.table_path(data_dir, "fleet_lake"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lake_io.read_records(spark, lake_io.table_path(data_dir, "fleet_records"))


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lake_io.read_live_writes(spark, lake_io.table_path(data_dir, "live_writes"))


def latest_trusted_time(events: DataFrame) -> Column:
    """Newest event time not later than now, as a literal.

    Time filters built on a literal reach the Parquet scan; finding it reads one column.
    """
    newest = F.date_format(F.max("timestamp"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    found = events.where(F.col("timestamp") <= F.current_timestamp()).agg(newest).first()[0]
    return F.lit(found).cast("timestamp")


# ---- staging and marts -------------------------------------------------------


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir)


def stage_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_builds(_lake(spark, data_dir))


def stage_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_tests(_lake(spark, data_dir))


def daily_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the daily build mart and publishes it as table fct_build_health."""
    mart = marts.daily_build_health(staging.stage_builds(_lake(spark, data_dir)))
    replace_table(spark, mart, refresh.BUILD_MART, work_dir(spark, "marts"))
    return spark.table(refresh.BUILD_MART)


def test_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the flakiness mart and publishes it as table fct_test_health."""
    lake = _lake(spark, data_dir)
    mart = marts.test_health(staging.stage_tests(lake), latest_trusted_time(lake))
    replace_table(spark, mart, refresh.TEST_MART, work_dir(spark, "marts"))
    return spark.table(refresh.TEST_MART)


def _trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    mart = marts.daily_build_health(staging.stage_builds(lake))
    return marts.trend_rows(mart, latest_trusted_time(lake))


def platform_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    mart = marts.daily_build_health(staging.stage_builds(lake))
    return marts.platform_trends(mart, latest_trusted_time(lake))


def daily_overall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_overall_trend(_trend_rows(spark, data_dir))


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.trend_labels(marts.daily_overall_trend(_trend_rows(spark, data_dir)))


def _test_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return marts.test_health(staging.stage_tests(lake), latest_trusted_time(lake))


def flaky_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.flaky_leaderboard(_test_mart(spark, data_dir))


def flaky_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.flaky_labels(marts.flaky_leaderboard(_test_mart(spark, data_dir), PANEL_LIMIT))


def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    build_mart = marts.daily_build_health(staging.stage_builds(lake))
    test_mart = marts.test_health(staging.stage_tests(lake), latest_trusted_time(lake))
    return refresh.check_contracts(build_mart, test_mart)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return refresh.refresh_marts(spark, lake, work_dir(spark, "marts"), latest_trusted_time(lake))


def marts_as_one_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts twice, take the second publication back, and count what a reader finds after each step."""
    lake, base_dir, steps = _lake(spark, data_dir), work_dir(spark, "marts"), []

    def found(step: str) -> None:
        read = publication.read_together(spark, [refresh.BUILD_MART, refresh.TEST_MART], refresh.MARTS)
        for name, events in ((refresh.BUILD_MART, "build_count"), (refresh.TEST_MART, "total_runs_7d")):
            counted = read[name].agg(F.count("*").alias("row_count"), F.coalesce(F.sum(events), F.lit(0)).alias("events"))
            steps.append((step, name, *counted.first()))

    refresh.refresh_marts(spark, lake.where(F.col("timestamp") < F.lit(CHANGE_AT).cast("timestamp")), base_dir, CHANGE_AT)
    found("first")
    refresh.refresh_marts(spark, lake, base_dir, SERVED_AT)
    found("second")
    publication.undo_publication(spark, refresh.MARTS)
    found("undone")
    return spark.createDataFrame(steps, "step string, table_name string, row_count bigint, events bigint")


def serve_from_marts(
    spark: SparkSession, data_dir: str, as_of: str = SERVED_AT, days: int = 30, limit: int = 20
) -> DataFrame:
    """Publish both marts, then answer the trend and flaky-test requests from them alone."""
    refresh.refresh_marts(spark, _lake(spark, data_dir), work_dir(spark, "marts"), as_of)
    return marts.served_rows(spark.table(refresh.BUILD_MART), spark.table(refresh.TEST_MART), as_of, days, limit)


def partition_lake_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.partition_lake_by_date(spark, _lake(spark, data_dir), work_dir(spark, "lake"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated rows as a new lake version; the source stays untouched."""
    path = write_parquet_atomically(
        quality.dedup_events(_lake(spark, data_dir)), work_dir(spark, "lake"), "fleet_lake_dedup"
    )
    return lake_io.read_lake(spark, path)


def export_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the lake into an embedded Derby database under the job folder.

    Derby runs inside this process only; a real warehouse takes its JDBC URL
    and driver through :func:`fleetlens.sources.warehouse.export_full_refresh`.
    """
    folder = work_dir(spark, "warehouse").removeprefix("file:")
    url = f"jdbc:derby:{folder}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return export_jdbc(spark, _lake(spark, data_dir), url, "raw.fleet_events", props)


def encode_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialises the lake for the broker and writes it to a file sink of the same shape."""
    path = write_parquet_atomically(
        encode_events(_lake(spark, data_dir)), work_dir(spark, "outbox"), "fleet_records_out"
    )
    return spark.read.parquet(path).select("topic", "key", "value")


# ---- analytics over the lake ---------------------------------------------------


def pair_daily_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pair_daily_build_health(_lake(spark, data_dir))


def hourly_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_build_health(_lake(spark, data_dir))


def branch_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.branch_build_health(_lake(spark, data_dir))


def queue_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.queue_time_trend(_lake(spark, data_dir))


def signing_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.signing_failure_rate(_lake(spark, data_dir))


def commit_build_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.commit_build_outcomes(_lake(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.failure_streaks(_lake(spark, data_dir))


def breaking_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressions.breaking_commits(_lake(spark, data_dir))


def change_impact(spark: SparkSession, data_dir: str, change_at: str = CHANGE_AT, days: int = 7) -> DataFrame:
    return regressions.change_impact(_lake(spark, data_dir), change_at, days)


def flaky_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return regressions.flaky_by_outcome(_lake(spark, data_dir))


def farm_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.farm_peak_load(_lake(spark, data_dir))


def unhealthy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return analytics.unhealthy_pairs(lake, latest_trusted_time(lake))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duration_outliers(_lake(spark, data_dir))


def weekly_duration_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_duration_change(_lake(spark, data_dir))


def test_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.test_pass_rate(_lake(spark, data_dir))


def crash_rate_by_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crash_rate_by_suite(_lake(spark, data_dir))


def flake_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flake_rate_trend(_lake(spark, data_dir))


def suite_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.suite_duration_percentiles(_lake(spark, data_dir))


def test_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.test_duration_outliers(_lake(spark, data_dir))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.retry_recovery(_lake(spark, data_dir))


def test_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.test_start_delay(_lake(spark, data_dir))


def time_to_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.time_to_green(_lake(spark, data_dir))


def build_test_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.build_test_rollup(_lake(spark, data_dir))


def approx_p95_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_p95_duration(_lake(spark, data_dir))


def approx_distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_commits(_lake(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(_lake(spark, data_dir))


def windowed_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.windowed_build_health(_lake(spark, data_dir))


def live_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return windows.live_from_events(lake, latest_trusted_time(lake))


def live_key_format(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    rows = windows.live_from_events(lake, latest_trusted_time(lake))
    return rows.select("platform", "hardware", live_key("platform", "hardware").alias("redis_key"))


# ---- data quality ----------------------------------------------------------------


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_report(_lake(spark, data_dir))


def orphan_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_test_runs(_lake(spark, data_dir))


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lake_quality_report(_lake(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(_records(spark, data_dir), keep=["topic", "partition", "offset"])


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_records(_records(spark, data_dir))


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.misrouted_records(_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_drift_report(_records(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_lateness(_records(spark, data_dir))


# ---- the live store ----------------------------------------------------------------


def live_build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_build_health(_writes(spark, data_dir))


def live_health_for(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_health_for(_writes(spark, data_dir), LOOKUP_PLATFORM, LOOKUP_HARDWARE)


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.fleet_summary(live.live_build_health(_writes(spark, data_dir)))


def platform_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.platform_breakdown(live.live_build_health(_writes(spark, data_dir)))


def worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.worst_first(live.live_build_health(_writes(spark, data_dir)))


def live_health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_health_bands(live.live_build_health(_writes(spark, data_dir)))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.display_labels(live.live_build_health(_writes(spark, data_dir)))


def live_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.live_key_parse(_writes(spark, data_dir))


def live_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.live_window_history(_writes(spark, data_dir))


def live_write_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.live_write_freshness(_writes(spark, data_dir))


def fleet_summary_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.fleet_summary_timeline(_writes(spark, data_dir))


def live_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.live_outages(_writes(spark, data_dir))


def live_changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the write log as table live_write_log, then replaces it in one step by its compacted form."""
    name = "live_write_log"
    writes = _writes(spark, data_dir)
    publish_folder(spark, lake_io.table_path(data_dir, "live_writes"), writes.schema, name)
    replace_table(spark, changelog.live_changelog_compaction(spark.table(name)), name, work_dir(spark, "live"))
    return spark.table(name)


# ---- streaming (run to completion over the record files) -------------------------


def _record_files(data_dir: str) -> dict[str, str]:
    """Where a file stream finds the record table, whether that is one file or a folder of them.

    A stream takes a single file only through a pattern, so the table's name is written as one.
    """
    return {"folder": f"{data_dir.rstrip('/')}/{{{lake_io.TABLE_FILES['fleet_records']}}}", "glob": "*"}


def _record_stream(data_dir: str):
    from fleetlens.streaming.source import read_record_files

    return lambda session: read_record_files(session, **_record_files(data_dir))


def _await(*queries) -> None:
    from fleetlens.streaming.job import await_pipeline

    await_pipeline(list(queries), until_all=True)


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.streaming import cold
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "stream_to_lake")
    query = cold.stream_to_lake(
        _record_stream(data_dir)(spark), f"{root}/lake", f"{root}/checkpoint", BACKFILL_TRIGGER
    )
    _await(query)
    return lake_io.read_lake(spark, f"{root}/lake")


def records_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the records while the marts are refreshed from the lake; returns the build mart at the end."""
    from fleetlens.streaming import cold
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "records_to_marts")
    query = cold.stream_to_lake(_record_stream(data_dir)(spark), f"{root}/lake", f"{root}/checkpoint", BACKFILL_TRIGGER)
    refresh.refresh_while_landing(spark, query, f"{root}/lake", f"{root}/marts", latest_trusted_time, every_seconds=1)
    return spark.table(refresh.BUILD_MART)


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.streaming import cold
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "stream_to_table")
    table = "fleet_events_raw_" + root.rsplit("-", 1)[-1]
    query = cold.stream_to_table(
        _record_stream(data_dir)(spark), table, f"{root}/checkpoint", BACKFILL_TRIGGER
    )
    _await(query)
    return spark.table(table)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.streaming import cold
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "stream_dedup")
    query = cold.stream_to_lake(
        _record_stream(data_dir)(spark),
        f"{root}/lake",
        f"{root}/checkpoint",
        BACKFILL_TRIGGER,
        dedup=True,
    )
    _await(query)
    return lake_io.read_lake(spark, f"{root}/lake")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.schema import RECORD_COLUMNS, RECORD_SCHEMA
    from fleetlens.streaming import cold
    from fleetlens.streaming.batches import read_or_empty
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "quarantine")
    query = cold.stream_with_quarantine(
        _record_stream(data_dir)(spark),
        f"{root}/lake",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        BACKFILL_TRIGGER,
    )
    _await(query)
    reasons = StructType([*RECORD_SCHEMA.fields, StructField("reason", StringType())])
    return read_or_empty(spark, f"{root}/quarantine", reasons).select(*RECORD_COLUMNS, "reason")


def _run_hot(spark: SparkSession, data_dir: str, name: str, sinks=None) -> tuple[str, str]:
    from fleetlens.streaming import hot
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, name)
    session = hot.hot_session(spark)
    query = hot.start_live_health(
        _record_stream(data_dir)(session),
        f"{root}/changelog",
        f"{root}/checkpoint",
        BACKFILL_TRIGGER,
        extra_sinks=sinks,
    )
    _await(query)
    return root, f"{root}/changelog"


def stream_live_health(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.streaming import hot

    _, changelog = _run_hot(spark, data_dir, "stream_live_health")
    totals = hot.latest_window_totals(hot.read_changelog(spark, changelog))
    return totals.select(
        "window_start",
        "window_end",
        "platform",
        "hardware",
        "build_count",
        "success_count",
        "avg_duration_seconds",
        "success_rate",
    )


def stream_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the hot path with the upserted live store; returns the store."""
    from fleetlens.streaming import hot

    root = work_dir(spark, "live_store")
    table = "live_store_" + root.rsplit("-", 1)[-1]
    _run_hot(spark, data_dir, "stream_live_snapshot", sinks=[hot.live_store_sink(spark, root, table)])
    return hot.read_live_store(spark, table)


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the alert stream over the records; one row per change of a pair's health band."""
    from fleetlens.streaming import alerts, hot
    from fleetlens.streaming.batches import read_or_empty
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "alerts")
    records = _record_stream(data_dir)(hot.hot_session(spark))
    _await(alerts.start_health_alerts(records, f"{root}/alerts", f"{root}/bands", f"{root}/checkpoint", BACKFILL_TRIGGER))
    return read_or_empty(spark, f"{root}/alerts", alerts.ALERT_SCHEMA).select(*alerts.ALERT_SCHEMA.names)


def stream_live_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the hot path into a write log of store hashes (the live_writes layout)."""
    from fleetlens.schema import LIVE_WRITE_COLUMNS, LIVE_WRITE_SCHEMA
    from fleetlens.streaming import hot
    from fleetlens.streaming.batches import read_or_empty

    root = work_dir(spark, "stream_live_to_kv")
    log_path = f"{root}/kv_writes"
    _run_hot(spark, data_dir, "stream_live_to_kv_hot", sinks=[hot.write_log_sink(log_path)])
    return read_or_empty(spark, log_path, LIVE_WRITE_SCHEMA).select(*LIVE_WRITE_COLUMNS)


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from fleetlens.streaming import monitor
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "ingest_rate")
    query = monitor.start_ingest_rate(
        _record_stream(data_dir)(spark), f"{root}/counts", f"{root}/checkpoint", BACKFILL_TRIGGER
    )
    _await(query)
    return monitor.ingest_rate(spark, f"{root}/counts")


def start_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the two-query job to completion; one row per query with its input rows."""
    from fleetlens.streaming import job
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    root = work_dir(spark, "pipeline")
    counter = job.InputRowCounter()
    queries = job.start_pipeline(
        spark,
        _record_stream(data_dir),
        f"{root}/lake",
        f"{root}/changelog",
        f"{root}/checkpoints",
        BACKFILL_TRIGGER,
        BACKFILL_TRIGGER,
        live_store="live_store_" + root.rsplit("-", 1)[-1],
        counter=counter,
    )
    job.await_pipeline(queries, until_all=True)
    rows = [(q.name, counter.total(q)) for q in queries]
    return spark.createDataFrame(rows, "query_name string, input_rows bigint")


def stream_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming job from configuration with each kind of lake; records read and rows stored per query."""
    from fleetlens.streaming import hot, job
    from fleetlens.streaming.source import BACKFILL_TRIGGER

    ensure_utc(spark)
    rows = []
    for kind in job.COLD_SINKS:
        root = work_dir(spark, f"config_{kind}")
        run = root.rsplit("-", 1)[-1]
        config = {
            "source": _record_files(data_dir),
            "cold_sink": kind,
            job.COLD_SINKS[kind]: f"{root}/lake" if kind == "folder" else f"fleet_events_{run}",
            "changelog_path": f"{root}/changelog",
            "checkpoint_root": f"{root}/checkpoints",
            "live_store": f"live_store_{run}",
            "cold_trigger": BACKFILL_TRIGGER,
            "hot_trigger": BACKFILL_TRIGGER,
        }
        counter = job.InputRowCounter()
        queries = job.start_from_config(spark, {**config, "counter": counter})
        job.await_pipeline(queries, until_all=True)
        landed = lake_io.read_lake(spark, config["lake_path"]) if kind == "folder" else spark.table(config["lake_table"])
        stored = {"cold": landed.count(), "hot": hot.read_live_store(spark, config["live_store"]).count()}
        rows += [(kind, query.name, counter.total(query), stored[query.name]) for query in queries]
    return spark.createDataFrame(rows, "cold_sink string, query_name string, input_rows bigint, stored_rows bigint")
