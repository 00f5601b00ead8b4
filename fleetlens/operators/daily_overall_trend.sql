WITH as_of AS (SELECT max("timestamp") AS t FROM fleet_lake WHERE "timestamp" <= now()), mart AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, platform,
         count(*) AS build_count, count(*) FILTER (WHERE success) AS success_count,
         CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate,
         quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
  FROM fleet_lake WHERE event_type = 'build' GROUP BY 1, 2
), trend AS (
  SELECT strftime(build_date, '%Y-%m-%d') AS date, platform, build_count, success_count,
         success_rate, p95_duration_seconds
  FROM mart
  WHERE build_date >= (SELECT CAST(timezone('UTC', t) AS DATE) - 30 FROM as_of)
), overall AS (
  SELECT date, CAST(sum(success_count) AS DOUBLE) / sum(build_count) AS success_rate
  FROM trend GROUP BY date
)
SELECT date, success_rate FROM overall ORDER BY date
