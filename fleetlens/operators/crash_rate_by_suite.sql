SELECT suite, platform, hardware, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE passed = false) AS BIGINT) AS failed_runs,
       CAST(count(*) FILTER (WHERE passed = false AND crash_on_test) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE passed = false AND crash_on_test) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE passed = false), 0) AS crash_rate
FROM fleet_lake WHERE event_type = 'test_run'
GROUP BY 1, 2, 3
