WITH lagged AS (
    SELECT CASE
             WHEN rated_at IS NULL THEN 'no_event_time'
             WHEN epoch_us(received_at) - epoch_us(rated_at) < 0 THEN 'clock_skew'
             WHEN epoch_us(received_at) - epoch_us(rated_at) < 3600000000 THEN 'under_1h'
             WHEN epoch_us(received_at) - epoch_us(rated_at) < 86400000000 THEN '1h_to_1d'
             WHEN epoch_us(received_at) - epoch_us(rated_at) < 2592000000000 THEN '1d_to_30d'
             ELSE 'over_30d' END AS bucket,
           floor((epoch_us(received_at) - epoch_us(rated_at)) / 1000000.0)::BIGINT AS lag_s
    FROM ratings
)
SELECT bucket, count(*) AS n_rows,
       CASE WHEN bucket = 'clock_skew' THEN min(lag_s) ELSE max(lag_s) END AS max_lag_seconds
FROM lagged GROUP BY bucket
