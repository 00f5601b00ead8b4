SELECT t.event_id, t.build_event_id, timezone('UTC', t."timestamp") AS test_ts,
       t.platform, t.hardware, t.suite
FROM fleet_lake t
WHERE t.event_type = 'test_run'
  AND NOT EXISTS (
    SELECT 1 FROM fleet_lake b WHERE b.event_type = 'build' AND b.event_id = t.build_event_id)
