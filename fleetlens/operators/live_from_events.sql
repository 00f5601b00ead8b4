WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now()), w AS (
  SELECT date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE AS window_end,
         platform, hardware, count(*) AS build_count,
         count(*) FILTER (WHERE success) AS success_count,
         CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
         avg(duration_seconds) AS avg_duration_seconds
  FROM fleet_lake
  WHERE event_type = 'build' AND "timestamp" IS NOT NULL AND "timestamp" <= (SELECT t FROM as_of)
  GROUP BY 1, 2, 3
), newest AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY platform, hardware ORDER BY window_end DESC) = 1
), live AS (
  SELECT * FROM newest
  WHERE window_end > (SELECT timezone('UTC', t) FROM as_of) - INTERVAL 3600 SECOND
)
SELECT platform, hardware, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       CAST(build_count AS BIGINT) AS build_count, CAST(success_count AS BIGINT) AS success_count,
       success_rate, coalesce(avg_duration_seconds, 0.0) AS avg_duration_seconds
FROM live
