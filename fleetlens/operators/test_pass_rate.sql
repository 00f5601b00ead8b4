SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS test_date, platform, hardware,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_runs,
       CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / count(*) AS pass_rate
FROM fleet_lake WHERE event_type = 'test_run'
GROUP BY 1, 2, 3
