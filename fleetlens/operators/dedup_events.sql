SELECT DISTINCT event_type, event_id, build_event_id, timezone('UTC', "timestamp") AS "timestamp",
       platform, hardware, branch, commit_sha, suite, duration_seconds, queue_seconds,
       success, passed, flaky, signing_ok, crash_on_test
FROM fleet_lake
