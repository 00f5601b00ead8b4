WITH lw AS (SELECT *, timezone('UTC', written_at) AS wa FROM live_writes),
span AS (
  SELECT CASE WHEN date_trunc('hour', min(wa)) = min(wa) THEN min(wa) ELSE date_trunc('hour', min(wa)) + INTERVAL 1 HOUR END AS first,
         CASE WHEN date_trunc('hour', max(wa)) = max(wa) THEN max(wa) ELSE date_trunc('hour', max(wa)) + INTERVAL 1 HOUR END AS last
  FROM lw
), hours AS (
  SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS as_of FROM span
), w AS (
  SELECT * FROM lw WHERE starts_with(redis_key, 'live:build_health:')
), seen AS (
  SELECT h.as_of, w.* FROM hours h JOIN w ON w.wa <= h.as_of
), k AS (
  SELECT as_of, redis_key, max(wa) AS last_write FROM seen GROUP BY 1, 2
), best AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY as_of, redis_key ORDER BY window_end DESC NULLS LAST, wa DESC) = 1
), live AS (
  SELECT b.as_of, coalesce(TRY_CAST(b.build_count AS BIGINT), 0) AS bc,
         coalesce(TRY_CAST(b.success_rate AS DOUBLE), 0.0) AS sr
  FROM best b JOIN k ON k.as_of = b.as_of AND k.redis_key = b.redis_key
  WHERE b.as_of < k.last_write + INTERVAL 3600 SECOND
), agg AS (
  SELECT as_of, sum(bc) AS total_builds, sum(bc * sr) AS ok, count(*) AS active_combos FROM live GROUP BY 1
)
SELECT h.as_of, CAST(coalesce(a.total_builds, 0) AS BIGINT) AS total_builds,
       CASE WHEN coalesce(a.total_builds, 0) = 0 THEN 0.0 ELSE a.ok / a.total_builds END AS success_rate,
       CAST(coalesce(a.active_combos, 0) AS BIGINT) AS active_combos
FROM hours h LEFT JOIN agg a ON a.as_of = h.as_of
