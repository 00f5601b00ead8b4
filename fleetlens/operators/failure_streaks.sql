WITH b AS (
  SELECT platform, hardware, "timestamp" AS ts, event_id, success IS NOT TRUE AS failed
  FROM fleet_lake WHERE event_type = 'build' AND "timestamp" IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (
    PARTITION BY platform, hardware ORDER BY ts, event_id NULLS FIRST, failed DESC) AS rn
  FROM b
), g AS (
  SELECT *, coalesce(max(CASE WHEN NOT failed THEN rn END) OVER (
    PARTITION BY platform, hardware ORDER BY rn ROWS UNBOUNDED PRECEDING), 0) AS grp
  FROM o
), runs AS (
  SELECT platform, hardware, grp, count(*) FILTER (WHERE failed) AS fails FROM g GROUP BY 1, 2, 3
), longest AS (
  SELECT platform, hardware, max(fails) AS longest FROM runs GROUP BY 1, 2
), agg AS (
  SELECT platform, hardware, count(*) AS builds, max(rn) FILTER (WHERE NOT failed) AS last_ok
  FROM o GROUP BY 1, 2
)
SELECT a.platform, a.hardware, CAST(a.builds AS BIGINT) AS builds,
       CAST(l.longest AS BIGINT) AS longest_failure_streak,
       CAST(a.builds - coalesce(a.last_ok, 0) AS BIGINT) AS current_failure_streak
FROM agg a JOIN longest l
  ON a.platform IS NOT DISTINCT FROM l.platform AND a.hardware IS NOT DISTINCT FROM l.hardware
