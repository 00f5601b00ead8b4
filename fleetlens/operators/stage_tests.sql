SELECT event_id, build_event_id, timezone('UTC', "timestamp") AS test_ts,
       CAST(timezone('UTC', "timestamp") AS DATE) AS test_date,
       platform, hardware, suite, duration_seconds, passed, flaky, crash_on_test
FROM fleet_lake
WHERE event_type = 'test_run'
