WITH c AS (
  SELECT platform, commit_sha, min("timestamp") AS first_build,
         min("timestamp") FILTER (WHERE success) AS first_success
  FROM fleet_lake
  WHERE event_type = 'build' AND commit_sha IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT platform, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE first_success IS NOT NULL) AS BIGINT) AS green_commits,
       CAST(count(*) FILTER (WHERE first_success = first_build) AS BIGINT) AS green_first_time,
       CAST(count(*) FILTER (WHERE first_success IS NULL) AS BIGINT) AS never_green,
       quantile_cont((epoch_us(first_success) - epoch_us(first_build)) / 1000000.0, 0.5) AS p50_seconds_to_green,
       quantile_cont((epoch_us(first_success) - epoch_us(first_build)) / 1000000.0, 0.95) AS p95_seconds_to_green
FROM c GROUP BY 1
