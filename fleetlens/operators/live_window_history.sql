WITH w AS (
  SELECT * FROM live_writes
  WHERE starts_with(redis_key, 'live:build_health:') AND window_end IS NOT NULL
), g AS (
  SELECT redis_key, window_end, count(*) AS writes,
         arg_max(struct_pack(b := build_count, r := success_rate, a := avg_duration_seconds), written_at) AS last
  FROM w GROUP BY 1, 2
)
SELECT split_part(substr(redis_key, 19), ':', 1) AS platform,
       CASE WHEN strpos(substr(redis_key, 19), ':') > 0
            THEN substr(substr(redis_key, 19), strpos(substr(redis_key, 19), ':') + 1) END AS hardware,
       window_end, CAST(writes AS BIGINT) AS writes,
       TRY_CAST(last.b AS BIGINT) AS build_count, TRY_CAST(last.r AS DOUBLE) AS success_rate,
       TRY_CAST(last.a AS DOUBLE) AS avg_duration_seconds
FROM g
