WITH w AS (
  SELECT redis_key, written_at AS last,
         lead(written_at) OVER (PARTITION BY redis_key ORDER BY written_at) AS back_at
  FROM live_writes WHERE starts_with(redis_key, 'live:build_health:')
), g AS (SELECT *, last + INTERVAL 3600 SECOND AS gone_at FROM w)
SELECT split_part(substr(redis_key, 19), ':', 1) AS platform,
       CASE WHEN strpos(substr(redis_key, 19), ':') > 0
            THEN substr(substr(redis_key, 19), strpos(substr(redis_key, 19), ':') + 1) END AS hardware,
       gone_at, back_at, epoch_us(back_at - gone_at) / 1e6 AS outage_seconds
FROM g
WHERE back_at > gone_at OR (back_at IS NULL AND gone_at <= (SELECT max(written_at) FROM live_writes))
