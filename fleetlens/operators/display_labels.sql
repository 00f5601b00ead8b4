WITH p AS (SELECT max(written_at) AS t FROM live_writes),
w AS (
  SELECT * FROM live_writes
  WHERE written_at <= (SELECT t FROM p) AND starts_with(redis_key, 'live:build_health:')
), k AS (
  SELECT redis_key, max(written_at) AS last_write FROM w GROUP BY 1
), best AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY redis_key ORDER BY window_end DESC NULLS LAST, written_at DESC) = 1
), live AS (
  SELECT split_part(substr(b.redis_key, 19), ':', 1) AS platform,
         CASE WHEN strpos(substr(b.redis_key, 19), ':') > 0
              THEN substr(substr(b.redis_key, 19), strpos(substr(b.redis_key, 19), ':') + 1) END AS hardware,
         coalesce(b.window_end, '') AS window_end,
         coalesce(TRY_CAST(b.build_count AS BIGINT), 0) AS build_count,
         coalesce(TRY_CAST(b.success_rate AS DOUBLE), 0.0) AS success_rate,
         coalesce(TRY_CAST(b.avg_duration_seconds AS DOUBLE), 0.0) AS avg_duration_seconds
  FROM best b JOIN k ON k.redis_key = b.redis_key
  WHERE (SELECT t FROM p) < k.last_write + INTERVAL 3600 SECOND
)
SELECT platform, hardware, printf('%.1f%%', round(success_rate * 100, 1)) AS rate_label,
       CAST(CAST(round(avg_duration_seconds) AS BIGINT) AS VARCHAR) || 's' AS duration_label
FROM live
