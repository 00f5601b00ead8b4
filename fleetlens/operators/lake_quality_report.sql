WITH known AS (
  SELECT *, coalesce(event_type IN ('build', 'test_run'), false) AS k FROM fleet_lake
), d AS (
  SELECT *, count(*) AS c FROM fleet_lake GROUP BY ALL
)
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS violations FROM fleet_lake
UNION ALL SELECT 'all_null_row', CAST(count(*) FILTER (WHERE event_type IS NULL AND event_id IS NULL
  AND build_event_id IS NULL AND "timestamp" IS NULL AND platform IS NULL AND hardware IS NULL
  AND branch IS NULL AND commit_sha IS NULL AND suite IS NULL AND duration_seconds IS NULL
  AND queue_seconds IS NULL AND success IS NULL AND passed IS NULL AND flaky IS NULL
  AND signing_ok IS NULL AND crash_on_test IS NULL) AS BIGINT) FROM fleet_lake
UNION ALL SELECT 'unknown_event_type', CAST(count(*) FILTER (WHERE event_type IS NOT NULL AND NOT k) AS BIGINT) FROM known
UNION ALL SELECT 'null_timestamp', CAST(count(*) FILTER (WHERE k AND "timestamp" IS NULL) AS BIGINT) FROM known
UNION ALL SELECT 'negative_duration', CAST(count(*) FILTER (WHERE duration_seconds < 0) AS BIGINT) FROM fleet_lake
UNION ALL SELECT 'null_device', CAST(count(*) FILTER (WHERE k AND (platform IS NULL OR hardware IS NULL)) AS BIGINT) FROM known
UNION ALL SELECT 'build_null_success', CAST(count(*) FILTER (WHERE event_type = 'build' AND success IS NULL) AS BIGINT) FROM fleet_lake
UNION ALL SELECT 'test_null_flaky', CAST(count(*) FILTER (WHERE event_type = 'test_run' AND flaky IS NULL) AS BIGINT) FROM fleet_lake
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM d
UNION ALL SELECT 'conflicting_event_id', CAST(count(*) AS BIGINT) FROM (
  SELECT event_id FROM d WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2)
UNION ALL SELECT 'orphan_test', CAST(count(*) AS BIGINT) FROM fleet_lake t
  WHERE t.event_type = 'test_run' AND t.build_event_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fleet_lake b WHERE b.event_type = 'build' AND b.event_id = t.build_event_id)
