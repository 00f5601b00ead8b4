SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, platform, hardware,
       CAST(count(*) AS BIGINT) AS build_count,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
       avg(duration_seconds) AS avg_duration_seconds,
       quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM fleet_lake WHERE event_type = 'build'
GROUP BY 1, 2, 3
