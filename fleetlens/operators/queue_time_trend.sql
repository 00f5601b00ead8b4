WITH b AS (
  SELECT platform, CAST(timezone('UTC', "timestamp") AS DATE) AS d, queue_seconds
  FROM fleet_lake
  WHERE event_type = 'build' AND "timestamp" IS NOT NULL AND queue_seconds IS NOT NULL
), daily AS (
  SELECT platform, d, sum(queue_seconds) AS s, count(*) AS n FROM b GROUP BY 1, 2
)
SELECT platform, CAST(count(*) AS BIGINT) AS days, sum(s) / sum(n) AS mean_queue_seconds,
       regr_slope(s / n, CAST(d - DATE '1970-01-01' AS DOUBLE)) AS slope_seconds_per_day
FROM daily GROUP BY 1
