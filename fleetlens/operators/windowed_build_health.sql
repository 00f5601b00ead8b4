SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS window_start,
       date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE AS window_end,
       platform, hardware,
       CAST(count(*) AS BIGINT) AS build_count,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       avg(duration_seconds) AS avg_duration_seconds,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate
FROM fleet_lake WHERE event_type = 'build' AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3, 4
