SELECT topic, date_trunc('minute', timezone('UTC', "timestamp")) AS window_start,
       date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes
FROM fleet_records
GROUP BY 1, 2, 3
