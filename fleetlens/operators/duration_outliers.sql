WITH b AS (
  SELECT event_id, CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, platform, hardware,
         duration_seconds
  FROM fleet_lake WHERE event_type = 'build'
), p AS (
  SELECT build_date, platform, quantile_cont(duration_seconds, 0.95) AS p95 FROM b GROUP BY 1, 2
)
SELECT b.event_id, b.build_date, b.platform, b.hardware, b.duration_seconds,
       p.p95 AS p95_duration_seconds
FROM b JOIN p ON b.build_date IS NOT DISTINCT FROM p.build_date
             AND b.platform IS NOT DISTINCT FROM p.platform
WHERE b.duration_seconds > p.p95
