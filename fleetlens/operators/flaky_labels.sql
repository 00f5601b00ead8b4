WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now()), th AS (
  SELECT suite, platform, hardware,
         count(*) FILTER (WHERE flaky) AS flaky_runs_7d, count(*) AS total_runs_7d,
         CAST(count(*) FILTER (WHERE flaky) AS DOUBLE) / count(*) AS flake_rate
  FROM fleet_lake
  WHERE event_type = 'test_run'
    AND CAST(timezone('UTC', "timestamp") AS DATE) >= (SELECT CAST(timezone('UTC', t) AS DATE) - 7 FROM as_of)
  GROUP BY 1, 2, 3
), top AS (
  SELECT * FROM th
  ORDER BY flake_rate DESC, suite NULLS FIRST, platform NULLS FIRST, hardware NULLS FIRST
  LIMIT 10
)
SELECT suite, platform, hardware,
       CAST(flaky_runs_7d AS VARCHAR) || ' / ' || CAST(total_runs_7d AS VARCHAR) AS runs_label,
       printf('%.1f%%', round(flake_rate * 100, 1)) AS rate_label,
       least(flake_rate * 100, 100.0) AS bar_percent
FROM top
ORDER BY flake_rate DESC, suite NULLS FIRST, platform NULLS FIRST, hardware NULLS FIRST
