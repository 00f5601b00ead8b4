SELECT commit_sha, CAST(count(*) AS BIGINT) AS builds,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successful_builds,
       CAST(count(DISTINCT platform) AS BIGINT) AS platforms,
       timezone('UTC', min("timestamp")) AS first_build_ts,
       timezone('UTC', max("timestamp")) AS last_build_ts,
       count(*) FILTER (WHERE success) = 0 AS all_failed
FROM fleet_lake WHERE event_type = 'build' AND commit_sha IS NOT NULL
GROUP BY 1
