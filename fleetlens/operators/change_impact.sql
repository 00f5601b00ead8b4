WITH b AS (
    SELECT platform, queue_seconds, coalesce(success, false) AS ok,
           "timestamp" >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS late
    FROM fleet_lake
    WHERE event_type = 'build' AND "timestamp" >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
      AND "timestamp" < TIMESTAMPTZ '2026-04-08 00:00:00+00'
), s AS (
    SELECT platform, count(*) FILTER (WHERE NOT late) AS n0, count(*) FILTER (WHERE late) AS n1,
           avg(queue_seconds) FILTER (WHERE NOT late) AS q0, avg(queue_seconds) FILTER (WHERE late) AS q1,
           avg(ok::INT) FILTER (WHERE NOT late) AS r0, avg(ok::INT) FILTER (WHERE late) AS r1
    FROM b GROUP BY platform
)
SELECT platform, n0 AS builds_before, n1 AS builds_after, q0 AS mean_queue_seconds_before,
       q1 AS mean_queue_seconds_after, q1 - q0 AS queue_change_seconds, r0 AS success_rate_before,
       r1 AS success_rate_after, r1 - r0 AS success_rate_change
FROM s
