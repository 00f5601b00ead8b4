WITH b AS (
  SELECT event_id, min("timestamp") AS built
  FROM fleet_lake
  WHERE event_type = 'build' AND event_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1
), t AS (
  SELECT t.platform, t.hardware, (epoch_us(t."timestamp") - epoch_us(b.built)) / 1000000.0 AS delay
  FROM fleet_lake t JOIN b ON b.event_id = t.build_event_id
  WHERE t.event_type = 'test_run' AND t."timestamp" IS NOT NULL
)
SELECT platform, hardware, CAST(count(*) AS BIGINT) AS test_runs,
       quantile_cont(delay, 0.5) AS p50_delay_seconds, quantile_cont(delay, 0.95) AS p95_delay_seconds,
       max(delay) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS negative_delays
FROM t GROUP BY 1, 2
