WITH b AS (
  SELECT event_id, timestamp AS begins, platform, hardware, max(duration_seconds) AS seconds
  FROM fleet_lake
  WHERE event_type = 'build' AND event_id IS NOT NULL AND timestamp IS NOT NULL
    AND duration_seconds > 0 AND isfinite(duration_seconds)
  GROUP BY ALL
), e AS (SELECT *, begins + to_microseconds(CAST(round(seconds * 1e6) AS BIGINT)) AS ends FROM b
), r AS (
  SELECT x.begins, x.platform, x.hardware, x.event_id, count(*) AS running
  FROM e x JOIN e y ON x.platform IS NOT DISTINCT FROM y.platform AND x.hardware IS NOT DISTINCT FROM y.hardware
                   AND y.begins <= x.begins AND y.ends > x.begins
  GROUP BY ALL
)
SELECT CAST(timezone('UTC', begins) AS DATE) AS build_date, platform, hardware, count(*) AS builds,
       max(running) AS peak_running, arg_max(begins, (running, -epoch_us(begins))) AS peak_at
FROM r GROUP BY ALL
