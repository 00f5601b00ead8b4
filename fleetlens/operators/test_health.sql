WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now())
SELECT suite, platform, hardware,
       CAST(count(*) FILTER (WHERE flaky) AS BIGINT) AS flaky_runs_7d,
       CAST(count(*) AS BIGINT) AS total_runs_7d,
       CAST(count(*) FILTER (WHERE flaky) AS DOUBLE) / count(*) AS flake_rate
FROM fleet_lake
WHERE event_type = 'test_run'
  AND CAST(timezone('UTC', "timestamp") AS DATE) >= (SELECT CAST(timezone('UTC', t) AS DATE) - 7 FROM as_of)
GROUP BY 1, 2, 3
