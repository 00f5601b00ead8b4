WITH b AS (
    SELECT *, row_number() OVER (PARTITION BY branch, platform, hardware
                                 ORDER BY "timestamp", event_id NULLS FIRST, ok, commit_sha NULLS FIRST) AS rn
    FROM (SELECT *, coalesce(success, false) AS ok FROM fleet_lake
          WHERE event_type = 'build' AND "timestamp" IS NOT NULL)
), p AS (
    SELECT *, max(CASE WHEN ok THEN rn END) OVER (PARTITION BY branch, platform, hardware ORDER BY rn) AS last_ok,
           min(CASE WHEN ok THEN rn END) OVER (PARTITION BY branch, platform, hardware ORDER BY rn
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_ok
    FROM b
)
SELECT f.branch, f.platform, f.hardware, timezone('UTC', f."timestamp") AS broken_at, f.event_id,
       f.commit_sha AS broken_by,
       (SELECT count(*) FROM p q WHERE q.branch IS NOT DISTINCT FROM f.branch
          AND q.platform IS NOT DISTINCT FROM f.platform AND q.hardware IS NOT DISTINCT FROM f.hardware
          AND NOT q.ok AND q.last_ok = f.last_ok) AS failed_builds,
       timezone('UTC', s."timestamp") AS fixed_at, s.commit_sha AS fixed_by
FROM p f LEFT JOIN p s ON s.branch IS NOT DISTINCT FROM f.branch AND s.platform IS NOT DISTINCT FROM f.platform
    AND s.hardware IS NOT DISTINCT FROM f.hardware AND s.rn = f.next_ok
WHERE NOT f.ok AND f.rn = f.last_ok + 1
