SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS build_date, branch,
       CAST(count(*) AS BIGINT) AS build_count,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE success) AS DOUBLE) / count(*) AS success_rate
FROM fleet_lake WHERE event_type = 'build'
GROUP BY 1, 2
