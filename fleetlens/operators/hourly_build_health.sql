SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start, platform,
       CAST(count(*) AS BIGINT) AS build_count,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
       avg(duration_seconds) AS avg_duration_seconds
FROM fleet_lake WHERE event_type = 'build' AND "timestamp" IS NOT NULL
GROUP BY 1, 2
