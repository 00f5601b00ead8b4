WITH v AS (
  SELECT *, count(*) AS c FROM fleet_lake WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT event_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY event_id HAVING sum(c) >= 2
