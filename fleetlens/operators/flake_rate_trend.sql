SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS test_date, suite,
       CAST(count(*) AS BIGINT) AS total_runs,
       CAST(count(*) FILTER (WHERE flaky) AS BIGINT) AS flaky_runs,
       CAST(count(*) FILTER (WHERE flaky) AS DOUBLE) / count(*) AS flake_rate
FROM fleet_lake WHERE event_type = 'test_run' AND "timestamp" IS NOT NULL
GROUP BY 1, 2
