WITH w AS (
  SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start, platform,
         count(*) AS build_count, quantile_cont(duration_seconds, 0.95) AS p95
  FROM fleet_lake WHERE event_type = 'build' AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT w.week_start, w.platform, CAST(w.build_count AS BIGINT) AS build_count,
       w.p95 AS p95_duration_seconds, prev.p95 AS prev_p95_duration_seconds,
       CASE WHEN prev.p95 <> 0 THEN w.p95 / prev.p95 - 1 END AS change_ratio
FROM w LEFT JOIN w AS prev
  ON prev.week_start = w.week_start - 7 AND prev.platform IS NOT DISTINCT FROM w.platform
