WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now()), p AS (
  SELECT platform, hardware, count(*) AS build_count,
         CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate
  FROM fleet_lake
  WHERE event_type = 'build'
    AND CAST(timezone('UTC', "timestamp") AS DATE) >= (SELECT CAST(timezone('UTC', t) AS DATE) - 7 FROM as_of)
  GROUP BY 1, 2
)
SELECT platform, hardware, CAST(build_count AS BIGINT) AS build_count, success_rate,
       CASE WHEN success_rate >= 0.95 THEN 'good' WHEN success_rate >= 0.85 THEN 'warn' ELSE 'bad' END AS band
FROM p WHERE success_rate < 0.95
ORDER BY success_rate, platform NULLS FIRST, hardware NULLS FIRST
