WITH p AS (SELECT max(written_at) AS t FROM live_writes),
w AS (SELECT * FROM live_writes WHERE written_at <= (SELECT t FROM p)),
k AS (SELECT redis_key, max(written_at) AS last_write FROM w GROUP BY 1),
best AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY redis_key ORDER BY window_end DESC NULLS LAST, written_at DESC) = 1
)
SELECT b.batch_id, timezone('UTC', b.written_at) AS written_at, b.redis_key, b.window_end,
       b.build_count, b.success_rate, b.avg_duration_seconds
FROM best b JOIN k ON k.redis_key = b.redis_key
WHERE (SELECT t FROM p) < k.last_write + INTERVAL 3600 SECOND
