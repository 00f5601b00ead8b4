WITH c AS (
  SELECT platform, commit_sha, count(*) AS n,
         min("timestamp") FILTER (WHERE success IS NOT TRUE) AS first_failure,
         max("timestamp") FILTER (WHERE success) AS last_success
  FROM fleet_lake
  WHERE event_type = 'build' AND commit_sha IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT platform, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS retried_commits,
       CAST(count(*) FILTER (WHERE first_failure IS NOT NULL) AS BIGINT) AS failed_commits,
       CAST(count(*) FILTER (WHERE last_success > first_failure) AS BIGINT) AS recovered_commits,
       CAST(count(*) FILTER (WHERE last_success > first_failure) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE first_failure IS NOT NULL), 0) AS recovery_rate
FROM c GROUP BY 1
