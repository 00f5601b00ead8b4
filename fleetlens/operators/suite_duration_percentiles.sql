SELECT suite, platform, CAST(count(*) AS BIGINT) AS runs,
       quantile_cont(duration_seconds, 0.5) AS p50_duration_seconds,
       quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM fleet_lake WHERE event_type = 'test_run'
GROUP BY 1, 2
