WITH k AS (SELECT redis_key, count(*) AS writes FROM live_writes GROUP BY 1),
parsed AS (
  SELECT redis_key, writes, len(string_split(redis_key, ':')) AS parts,
         starts_with(redis_key, 'live:build_health:') AS is_build_health,
         CASE WHEN starts_with(redis_key, 'live:build_health:')
              THEN split_part(substr(redis_key, 19), ':', 1) END AS platform,
         CASE WHEN starts_with(redis_key, 'live:build_health:') AND strpos(substr(redis_key, 19), ':') > 0
              THEN substr(substr(redis_key, 19), strpos(substr(redis_key, 19), ':') + 1) END AS hardware
  FROM k
)
SELECT redis_key, CAST(writes AS BIGINT) AS writes, CAST(parts AS INTEGER) AS parts, is_build_health,
       platform, hardware,
       coalesce(is_build_health AND parts = 4 AND platform NOT IN ('', 'None')
                AND hardware NOT IN ('', 'None'), false) AS well_formed
FROM parsed
