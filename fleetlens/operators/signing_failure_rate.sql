SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, platform,
       CAST(count(*) AS BIGINT) AS successful_builds,
       CAST(count(*) FILTER (WHERE signing_ok IS NOT TRUE) AS BIGINT) AS signing_failures,
       CAST(count(*) FILTER (WHERE signing_ok IS NOT TRUE) AS DOUBLE) / count(*) AS signing_failure_rate
FROM fleet_lake WHERE event_type = 'build' AND success
GROUP BY 1, 2
