WITH t AS (
  SELECT event_id, build_event_id, CAST(timezone('UTC', "timestamp") AS DATE) AS test_date,
         suite, platform, hardware, duration_seconds
  FROM fleet_lake WHERE event_type = 'test_run'
), p AS (
  SELECT test_date, suite, platform, hardware, quantile_cont(duration_seconds, 0.95) AS p95
  FROM t GROUP BY 1, 2, 3, 4
)
SELECT t.event_id, t.build_event_id, t.test_date, t.suite, t.platform, t.hardware,
       t.duration_seconds, p.p95 AS p95_duration_seconds
FROM t JOIN p ON t.test_date IS NOT DISTINCT FROM p.test_date AND t.suite IS NOT DISTINCT FROM p.suite
             AND t.platform IS NOT DISTINCT FROM p.platform AND t.hardware IS NOT DISTINCT FROM p.hardware
WHERE t.duration_seconds > p.p95
