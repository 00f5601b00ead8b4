WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now()), mart AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, platform,
         count(*) AS build_count, count(*) FILTER (WHERE success) AS success_count,
         CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
         quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
  FROM fleet_lake WHERE event_type = 'build' GROUP BY 1, 2
), trend AS (
  SELECT strftime(build_date, '%Y-%m-%d') AS date, platform, build_count, success_count,
         success_rate, p95_duration_seconds
  FROM mart
  WHERE build_date >= (SELECT CAST(timezone('UTC', t) AS DATE) - 30 FROM as_of)
), th AS (
  SELECT suite, platform, hardware,
         count(*) FILTER (WHERE flaky) AS flaky_runs_7d, count(*) AS total_runs_7d,
         CAST(count(*) FILTER (WHERE flaky) AS DOUBLE) / count(*) AS flake_rate
  FROM fleet_lake
  WHERE event_type = 'test_run'
    AND CAST(timezone('UTC', "timestamp") AS DATE) >= (SELECT CAST(timezone('UTC', t) AS DATE) - 7 FROM as_of)
  GROUP BY 1, 2, 3
)
SELECT 'fct_build_health.build_date' AS "check", CAST(count(*) FILTER (WHERE build_date IS NULL) AS BIGINT) AS violations FROM mart
UNION ALL SELECT 'fct_build_health.platform', CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'fct_build_health.build_count', CAST(count(*) FILTER (WHERE build_count IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'fct_build_health.success_rate', CAST(count(*) FILTER (WHERE success_rate IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'fct_test_health.suite', CAST(count(*) FILTER (WHERE suite IS NULL) AS BIGINT) FROM th
UNION ALL SELECT 'fct_test_health.platform', CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) FROM th
UNION ALL SELECT 'fct_test_health.hardware', CAST(count(*) FILTER (WHERE hardware IS NULL) AS BIGINT) FROM th
UNION ALL SELECT 'fct_test_health.flaky_runs_7d', CAST(count(*) FILTER (WHERE flaky_runs_7d IS NULL) AS BIGINT) FROM th
UNION ALL SELECT 'fct_test_health.total_runs_7d', CAST(count(*) FILTER (WHERE total_runs_7d IS NULL) AS BIGINT) FROM th
UNION ALL SELECT 'fct_test_health.flake_rate', CAST(count(*) FILTER (WHERE flake_rate IS NULL) AS BIGINT) FROM th
