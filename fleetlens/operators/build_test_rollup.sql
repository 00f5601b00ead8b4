WITH b AS (
  SELECT event_id, count(*) AS build_copies, min(struct_pack(np := platform IS NULL, nh := hardware IS NULL, platform := platform, hardware := hardware)) AS dev
  FROM fleet_lake WHERE event_type = 'build' AND event_id IS NOT NULL GROUP BY 1
), t AS (
  SELECT build_event_id, count(*) AS test_runs,
         count(*) FILTER (WHERE passed = false) AS failed_tests,
         count(*) FILTER (WHERE flaky) AS flaky_tests
  FROM fleet_lake WHERE event_type = 'test_run' AND build_event_id IS NOT NULL GROUP BY 1
)
SELECT b.event_id AS build_event_id, b.dev.platform AS platform, b.dev.hardware AS hardware,
       CAST(b.build_copies AS BIGINT) AS build_copies,
       CAST(coalesce(t.test_runs, 0) AS BIGINT) AS test_runs,
       CAST(coalesce(t.failed_tests, 0) AS BIGINT) AS failed_tests,
       CAST(coalesce(t.flaky_tests, 0) AS BIGINT) AS flaky_tests
FROM b LEFT JOIN t ON t.build_event_id = b.event_id
