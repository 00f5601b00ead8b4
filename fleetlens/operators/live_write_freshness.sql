WITH l AS (
  SELECT CAST(timezone('UTC', written_at) AS DATE) AS write_date,
         (epoch_us(written_at) - epoch_us(TRY_STRPTIME(window_end, '%Y-%m-%d %H:%M:%S'))) / 1000000.0 AS lag
  FROM live_writes WHERE starts_with(redis_key, 'live:build_health:')
)
SELECT write_date, CAST(count(*) AS BIGINT) AS writes,
       CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS unparsed_windows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS open_window_writes,
       CAST(count(*) FILTER (WHERE lag > 600) AS BIGINT) AS late_writes,
       quantile_cont(lag, 0.5) AS p50_lag_seconds, quantile_cont(lag, 0.95) AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM l GROUP BY 1
