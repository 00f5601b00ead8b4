SELECT 'cold' AS query_name, CAST(count(*) AS BIGINT) AS input_rows FROM fleet_records
UNION ALL
SELECT 'hot', CAST(count(*) AS BIGINT) FROM fleet_records
