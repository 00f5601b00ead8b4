SELECT event_id, timezone('UTC', "timestamp") AS build_ts,
       CAST(timezone('UTC', "timestamp") AS DATE) AS build_date,
       platform, hardware, branch, commit_sha, duration_seconds, queue_seconds, success, signing_ok
FROM fleet_lake
WHERE event_type = 'build'
